"""Reference SQL for the expected output of the ``learning`` jobs with closed-form models."""

from eventloom.plans.processes_sql import WITH_TRANSITIONS
from eventloom.plans.shared_sql import WITH_RECORDS

_TRAIN_UNTIL_MS = "epoch_ms(TIMESTAMP '2025-04-02')"

LEARNED_WINDOWS = f"""{WITH_RECORDS},
distances AS (
    SELECT o.by_event, o.event_name, o.t < {_TRAIN_UNTIL_MS} AS trains,
           min(abs(o.t - s.t)) // 1000 AS d
    FROM records o JOIN records s ON o.bpi_id = s.bpi_id AND s.is_start AND NOT o.is_start
    WHERE o.event_name IS NOT NULL GROUP BY ALL),
learned AS (
    SELECT event_name, count(*) AS train_count, avg(ln(1 + d)) AS log_mean,
           stddev_pop(ln(1 + d)) AS log_sd,
           round(exp(log_mean + 2 * log_sd) - 1)::BIGINT AS window_seconds
    FROM distances WHERE trains GROUP BY event_name HAVING count(*) >= 5)
SELECT learned.*, count(d) AS test_count, avg((d <= window_seconds)::INT) AS test_coverage
FROM learned LEFT JOIN (FROM distances WHERE NOT trains) USING (event_name) GROUP BY ALL
"""

TRACE_SURPRISES = f"""{WITH_TRANSITIONS},
training AS (FROM steps WHERE first_ms < {_TRAIN_UNTIL_MS}),
scored AS (
    SELECT bpi_id, (SELECT count(DISTINCT to_name) FROM training) AS vocabulary,
           coalesce(seen, 0) AS seen, coalesce(seen_from, 0) AS seen_from
    FROM steps
    LEFT JOIN (SELECT from_name, to_name, count(*) AS seen FROM training GROUP BY ALL)
        USING (from_name, to_name)
    LEFT JOIN (SELECT from_name, count(*) AS seen_from FROM training GROUP BY ALL) USING (from_name)
    WHERE first_ms >= {_TRAIN_UNTIL_MS} AND from_name IS NOT NULL),
surprises AS (SELECT *, -ln((seen + 1) / (seen_from + vocabulary + 1)) AS surprise FROM scored)
SELECT bpi_id, count(*) AS transition_count, avg(surprise) AS mean_surprise,
       max(surprise) AS max_surprise
FROM surprises GROUP BY bpi_id
"""
