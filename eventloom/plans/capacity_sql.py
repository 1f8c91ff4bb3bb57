"""DuckDB reference queries for the ``capacity`` jobs that return exact results."""

from eventloom.plans.shared_sql import WINDOW_MS, WITH_PAIRS, WITH_RECORDS

WINDOW_COMPARISON = f"""{WITH_RECORDS},
tried AS (
    SELECT *, unnest([1, 5, 10, 20, 40, 80, 160]) AS window_minutes
    FROM records WHERE bpi_id IS NOT NULL),
counted AS (
    SELECT window_minutes, a.by_event, a.is_start, count(b.t) AS partners
    FROM tried a LEFT JOIN records b
    ON a.bpi_id = b.bpi_id AND a.is_start = (NOT b.is_start)
       AND abs(a.t - b.t) <= window_minutes * 60000
    GROUP BY ALL)
SELECT window_minutes,
       coalesce(sum(partners) FILTER (is_start), 0)::BIGINT AS pair_count,
       count(*) FILTER (NOT is_start AND partners >= 1) AS matched_others,
       count(*) FILTER (NOT is_start AND partners >= 2) AS multi_matched_others,
       count(*) FILTER (NOT is_start AND partners = 0) AS unmatched_others,
       count(*) FILTER (is_start AND partners = 0) AS lone_starts
FROM (SELECT unnest([1, 5, 10, 20, 40, 80, 160]) AS window_minutes)
LEFT JOIN counted USING (window_minutes) GROUP BY ALL
"""

HOTTEST_IDS = f"""{WITH_PAIRS},
counted AS (
    SELECT bpi_id, count(*) AS record_count, count(*) FILTER (is_start) AS start_count,
           (SELECT count(*) FROM pairs WHERE o.bpi_id = a.bpi_id) AS pair_count
    FROM records a WHERE bpi_id IS NOT NULL GROUP BY bpi_id)
SELECT *, start_count + pair_count AS write_count,
       row_number() OVER (ORDER BY write_count DESC, record_count DESC, bpi_id)::INT AS rank_no
FROM counted QUALIFY rank_no <= 100
"""

OPEN_WINDOWS = f"""{WITH_RECORDS},
minutes AS (
    SELECT bpi_id, t, (t // 60000 + unnest(range(-41, 42))) * 60000 AS ms
    FROM records WHERE is_start)
SELECT epoch_ms(ms) AS at_time, count(*) AS open_starts, count(DISTINCT bpi_id) AS open_processes
FROM minutes WHERE abs(ms - t) <= {WINDOW_MS} GROUP BY ms
"""

LATENESS_COMPARISON = f"""{WITH_PAIRS},
bounds AS (SELECT unnest([1, 10, 40, 160, 1440]) AS lateness_minutes),
delays AS (SELECT greatest(o.r - o.t, s.r - s.t) AS ms FROM pairs)
SELECT lateness_minutes,
       (SELECT count(bpi_id) FROM records WHERE r - t > lateness_minutes * 60000) AS late_records,
       (SELECT count(*) FROM delays WHERE ms <= lateness_minutes * 60000) AS kept_pairs,
       (SELECT count(*) FROM delays WHERE ms > lateness_minutes * 60000) AS lost_pairs
FROM bounds
"""

HELD_RECORDS = f"""{WITH_RECORDS},
minutes AS (
    SELECT is_start, r, unnest(generate_series(r - r % 60000, t + {2 * WINDOW_MS}, 60000)) AS ms
    FROM records WHERE on_time AND bpi_id IS NOT NULL)
SELECT epoch_ms(ms) AS at_time, count(*) FILTER (is_start) AS held_starts,
       count(*) FILTER (NOT is_start) AS held_others
FROM minutes WHERE ms >= r GROUP BY ms
"""
