"""Reference SQL for the expected output of the jobs in ``processes``."""

from eventloom.plans.shared_sql import (
    WINDOW_MS,
    WITH_PAIRS,
    WITH_RECORDS,
    date_sql,
    ascii_lower_sql,
)

OUTCOMES_BY_DAY = f"""{WITH_RECORDS},
started AS (
    FROM records WHERE is_start
    QUALIFY row_number() OVER (PARTITION BY bpi_id ORDER BY by_event) = 1),
endings AS (
    FROM records WHERE event_name IN ('process_completed', 'process_failed', 'process_cancelled')),
ended AS (
    SELECT s.t, s.channel, e.event_name AS ending, e.t - s.t AS duration
    FROM started s LEFT JOIN endings e ON s.bpi_id = e.bpi_id AND e.by_event > s.by_event
    QUALIFY row_number() OVER (PARTITION BY s.bpi_id ORDER BY e.by_event) = 1)
SELECT {date_sql("t")} AS start_day, channel, count(*) AS process_count,
       count(*) FILTER (ending = 'process_completed') AS completed_count,
       count(*) FILTER (ending = 'process_failed') AS failed_count,
       count(*) FILTER (ending = 'process_cancelled') AS cancelled_count,
       count(*) FILTER (ending IS NULL) AS open_count,
       count(*) FILTER (duration > {WINDOW_MS}) AS beyond_window_count,
       avg(duration) FILTER (ending = 'process_completed') AS mean_completion_ms
FROM ended GROUP BY ALL
"""

WITH_TRANSITIONS = f"""{WITH_RECORDS},
steps AS (
    SELECT bpi_id, {ascii_lower_sql("event_name")} AS to_name, lag(to_name) OVER in_order AS from_name,
           t - lag(t) OVER in_order AS gap, min(t) OVER in_order AS first_ms
    FROM records WHERE bpi_id IS NOT NULL AND event_name IS NOT NULL
    WINDOW in_order AS (PARTITION BY bpi_id ORDER BY by_event))"""

TRANSITIONS = f"""{WITH_TRANSITIONS}
SELECT from_name, to_name, count(*) AS transition_count, count(DISTINCT bpi_id) AS process_count,
       avg(gap) AS mean_gap_ms, max(gap) AS max_gap_ms,
       count(*) / sum(count(*)) OVER (PARTITION BY from_name) AS share
FROM steps WHERE from_name IS NOT NULL GROUP BY from_name, to_name
"""

ROUTES = f"""{WITH_PAIRS},
firsts AS (
    SELECT s.by_event, {ascii_lower_sql("o.event_name")} AS step, min(o.by_event) AS position
    FROM pairs WHERE o.t >= s.t AND o.event_name IS NOT NULL GROUP BY ALL),
routes AS (
    SELECT bpi_id, coalesce(string_agg(step, '>' ORDER BY position), '') AS route
    FROM records LEFT JOIN firsts USING (by_event) WHERE is_start GROUP BY bpi_id, by_event)
SELECT route, count(*) AS start_count, count(DISTINCT bpi_id) AS process_count
FROM routes GROUP BY route
"""

DEBOUNCED_STARTS = f"""{WITH_RECORDS},
starts AS (
    SELECT partition_no, msg_offset, bpi_id, t,
           row_number() OVER (PARTITION BY bpi_id ORDER BY by_event) AS n
    FROM records WHERE is_start),
walk AS (
    SELECT *, true AS kept, 1::BIGINT AS run_no, t AS run_ms FROM starts WHERE n = 1
    UNION ALL
    SELECT s.*, s.t - run_ms > {WINDOW_MS} AS counts, run_no + counts::INT, if(counts, s.t, run_ms)
    FROM walk JOIN starts s ON s.bpi_id = walk.bpi_id AND s.n = walk.n + 1)
SELECT partition_no AS start_partition, msg_offset AS start_offset, bpi_id, kept, run_no,
       epoch_ms(run_ms) AS run_start
FROM walk
"""

_ISO_TIMESTAMP_PATTERN = r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):[0-5]\d:[0-5]\d\.\d{3}(Z|[+-]([01]\d|2[0-3]):[0-5]\d)"

CLOCK_SKEW = f"""{WITH_RECORDS},
skews AS (
    SELECT *, CASE WHEN regexp_full_match(payload_timestamp, '[0-9]{{13}}')
                   THEN TRY_CAST(payload_timestamp AS BIGINT)
                   WHEN regexp_full_match(payload_timestamp, '{_ISO_TIMESTAMP_PATTERN}')
                   THEN epoch_ms(TRY_CAST(payload_timestamp AS TIMESTAMPTZ)) END - t AS skew
    FROM records)
SELECT producer, {date_sql("t")} AS event_day,
       count(*) - count(payload_timestamp) AS null_count, count(skew) AS readable_count,
       count(payload_timestamp) - count(skew) AS unreadable_count, min(skew) AS min_skew_ms,
       list(skew ORDER BY skew NULLS LAST)[(count(skew) + 1) // 2] AS median_skew_ms,
       max(skew) AS max_skew_ms
FROM skews GROUP BY producer, event_day
"""
