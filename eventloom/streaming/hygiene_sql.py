"""Reference SQL for the expected output of the ``hygiene`` jobs at end of input."""

from eventloom.plans.shared_sql import WINDOW_MS, WITH_RECORDS

LATE_RECORDS = f"""{WITH_RECORDS}
SELECT partition_no, msg_offset, bpi_id, max(event_time) OVER earlier AS stream_time,
       max(t) OVER earlier - t AS behind_ms
FROM records
WINDOW earlier AS (PARTITION BY partition_no ORDER BY msg_offset
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
QUALIFY behind_ms > {WINDOW_MS}
"""

DEDUPLICATED_RECORDS = f"""{WITH_RECORDS}
SELECT partition_no, msg_offset, event_id, bpi_id, event_time FROM records
QUALIFY event_id IS NULL
        OR (r - lag(r) OVER (PARTITION BY event_id ORDER BY by_arrival) <= {2 * WINDOW_MS})
           IS NOT TRUE
"""
