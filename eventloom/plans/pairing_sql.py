"""Reference SQL for the expected output of the jobs in ``pairing``."""

from eventloom.plans.shared_sql import (
    PAIR_KEY,
    WINDOW_MS,
    WITH_PAIRS,
    WITH_RECORDS,
    is_start,
    ascii_lower_sql,
)

PAIRS = f"{WITH_PAIRS} SELECT {PAIR_KEY}, o.t - s.t AS delay_ms FROM pairs"

NEAREST_STARTS = f"""{WITH_PAIRS}
SELECT {PAIR_KEY}, o.t - s.t AS delay_ms, count(*) OVER (PARTITION BY o.by_event) AS candidate_count
FROM pairs
QUALIFY row_number() OVER (PARTITION BY o.by_event ORDER BY abs(o.t - s.t), s.by_event) = 1
"""

ORPHANS = f"""{WITH_RECORDS}
SELECT o.partition_no, o.msg_offset, o.bpi_id,
       CASE WHEN o.bpi_id IS NULL THEN 'no_id' WHEN count(s.t) = 0 THEN 'no_start'
            WHEN o.t < min(s.t) THEN 'too_early' WHEN o.t > max(s.t) THEN 'too_late'
            ELSE 'between_starts' END AS reason,
       min(abs(o.t - s.t)) AS distance_ms
FROM records o LEFT JOIN (FROM records WHERE is_start) s ON o.bpi_id = s.bpi_id
WHERE NOT o.is_start
GROUP BY o.partition_no, o.msg_offset, o.bpi_id, o.t
HAVING distance_ms IS NULL OR distance_ms > {WINDOW_MS}
"""

START_SUMMARIES = f"""{WITH_PAIRS}
SELECT a.partition_no AS start_partition, a.msg_offset AS start_offset, a.bpi_id,
       a.event_time AS start_time,
       count(*) FILTER (o.t < a.t) AS before_count, count(*) FILTER (o.t >= a.t) AS after_count,
       count(DISTINCT o.event_name) AS name_count,
       last(o.event_name ORDER BY o.by_event) AS last_event_name,
       max(o.event_time) AS last_event_time
FROM records a LEFT JOIN pairs ON a.by_event = s.by_event
WHERE a.is_start GROUP BY ALL
"""

_WHITESPACE = "' ' || chr(9) || chr(10) || chr(13)"

NEAR_MISSES = f"""{WITH_PAIRS},
loose AS (
    SELECT *, {ascii_lower_sql(f"trim(bpi_id, {_WHITESPACE})")} AS loose_id,
           {is_start(f"trim(event_name, {_WHITESPACE})")} AS loose_start
    FROM records)
SELECT producer, count(*) AS record_count,
       count(*) FILTER (loose_start AND NOT is_start) AS missed_starts,
       count(*) FILTER (
           NOT loose_start AND NOT is_start
           AND NOT EXISTS (FROM pairs WHERE o.by_event = a.by_event)
           AND EXISTS (FROM loose b WHERE b.loose_start AND b.loose_id = a.loose_id
                                          AND abs(a.t - b.t) <= {WINDOW_MS})) AS missed_followups
FROM loose a GROUP BY producer
"""
