"""Reference SQL for the final output of the exact (non-approximate) jobs in ``monitoring``."""

from eventloom.plans.shared_sql import WINDOW_MS, WITH_RECORDS, is_start

BRANCH_RATES = f"""
WITH windowed AS (
    SELECT *, {is_start()} AS is_start,
           (epoch_ms(received_at) // 600000 - unnest([0, 1, 2, 3])) * 600000 AS start_ms
    FROM flat_events)
SELECT epoch_ms(start_ms) AS window_start, producer, count(*) FILTER (is_start) AS start_count,
       count(*) FILTER (NOT is_start) AS other_count,
       count(*) FILTER (bpi_id IS NULL) AS no_id_count,
       count(*) FILTER (epoch_ms(received_at) - epoch_ms(event_time) > {WINDOW_MS}) AS late_count
FROM windowed GROUP BY ALL
"""

PROCESS_STATUSES = f"""{WITH_RECORDS},
changes AS (
    SELECT *, CASE WHEN is_start THEN 'running'
                   WHEN event_name = 'process_completed' THEN 'completed'
                   WHEN event_name = 'process_failed' THEN 'failed'
                   WHEN event_name = 'process_cancelled' THEN 'cancelled' END AS state
    FROM records WHERE bpi_id IS NOT NULL)
SELECT bpi_id,
       coalesce(last(state ORDER BY by_event) FILTER (state IS NOT NULL), 'unknown')
           AS process_state,
       count(*) AS event_count, min(event_time) FILTER (is_start) AS first_start_time,
       max(event_time) AS last_event_time, last(event_name ORDER BY by_event) AS last_event_name
FROM changes GROUP BY bpi_id
"""
