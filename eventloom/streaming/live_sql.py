"""Reference SQL for the final output of the jobs in ``live``."""

from eventloom.plans.shared_sql import ON_TIME, pairs, records, writes

# Replace the consumer's receive time with the stream time of the record's partition.
_EVENTS_WITH_STREAM_TIME = """(
    SELECT * REPLACE (
        max(event_time) OVER (PARTITION BY partition_no ORDER BY msg_offset) AS received_at)
    FROM flat_events)"""
_WITH_BACKLOG = (
    f"WITH {records(_EVENTS_WITH_STREAM_TIME)}, {pairs(ON_TIME)}, {writes()}"
)

BACKLOG_INDEX = f"""{_WITH_BACKLOG}
SELECT 'aggregated-info2025-04-07' AS index_name, doc_id, latest_update_timestamp, w.partition_no,
       w.msg_offset, count(*) FILTER (followup) OVER (PARTITION BY doc_id) AS pair_count
FROM writes
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY write_no DESC) = 1
"""

BACKLOG_METRICS = f"""{_WITH_BACKLOG}
SELECT count(*) AS read_count, count(*) FILTER (NOT on_time) AS late_count,
       count(*) FILTER (is_start) AS start_count, (SELECT count(*) FROM pairs) AS pair_count
FROM records
"""
