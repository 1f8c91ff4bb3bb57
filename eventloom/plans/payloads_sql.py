"""Reference SQL for the jobs in ``payloads`` whose field paths can be hard-coded."""

NESTED_FIELDS = """
SELECT DISTINCT partition_no, msg_offset,
       coalesce(payload.header.name,
                [line.name FOR line IN payload.body.lines IF line.name IS NOT NULL][1])
           AS event_name,
       coalesce([ref.bpiId FOR ref IN payload.refs IF ref.bpiId IS NOT NULL][1],
                payload.bpiId) AS bpi_id,
       payload.header.timestamp AS payload_timestamp
FROM nested_events
"""
