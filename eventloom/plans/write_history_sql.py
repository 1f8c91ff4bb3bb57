"""Reference SQL for the expected results of the jobs in ``write_history``."""

from eventloom.plans.shared_sql import WITH_WRITES

WRITE_LOG = f"""{WITH_WRITES}
SELECT doc_id, write_no, if(followup, 'followup', 'start') AS write_kind, index_name,
       epoch_ms(cause.ms) AS trigger_time, w.partition_no, w.msg_offset,
       s.partition_no AS start_partition, s.msg_offset AS start_offset, latest_update_timestamp
FROM writes
"""

OVERWRITTEN_EVENTS = f"""{WITH_WRITES},
followed AS (
    SELECT *, lead(cause.ms) OVER later AS next_ms, lead(index_name) OVER later AS next_index
    FROM writes WINDOW later AS (PARTITION BY doc_id ORDER BY write_no))
SELECT w.partition_no, w.msg_offset, w.bpi_id, w.is_start, count(*) AS write_count,
       epoch_ms(last(next_ms ORDER BY write_no)) AS replaced_at
FROM followed GROUP BY ALL
HAVING bool_and(index_name IS NOT DISTINCT FROM next_index)
"""
