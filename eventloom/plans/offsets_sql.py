"""Reference SQL for the expected output of the ``offsets`` jobs."""

from eventloom.plans.shared_sql import date_sql

RECORDS_TO_RESUME = """
WITH last_commits AS (
    SELECT * FROM consumer_commits
    QUALIFY row_number() OVER (PARTITION BY application_id, partition_no
                               ORDER BY committed_at DESC, next_offset DESC NULLS LAST) = 1)
SELECT application_id, partition_no, msg_offset,
       if(next_offset IS NULL, 'latest', 'commit') AS resumed_from
FROM topic_frames JOIN app_settings ON application_id IS NOT NULL
LEFT JOIN last_commits USING (application_id, partition_no)
WHERE if(next_offset IS NULL, received_at >= started_at, msg_offset >= next_offset)
"""

DAILY_LAG = f"""
WITH lags AS (
    SELECT *, greatest(0, (SELECT max(msg_offset) + 1 FROM topic_frames f
                           WHERE f.partition_no = c.partition_no AND received_at <= committed_at)
                          - next_offset) AS behind
    FROM (SELECT DISTINCT * FROM consumer_commits WHERE next_offset IS NOT NULL) c)
SELECT application_id, partition_no, {date_sql("epoch_ms(committed_at)")} AS commit_day,
       count(*) AS commit_count, max(behind) AS max_lag,
       last(behind ORDER BY committed_at, next_offset) AS last_lag
FROM lags GROUP BY ALL
"""

OFFSET_ANOMALIES = """
WITH offsets AS (SELECT partition_no, msg_offset, count(*) AS copies FROM flat_events GROUP BY ALL),
runs AS (
    SELECT *, msg_offset - row_number() OVER (PARTITION BY partition_no ORDER BY msg_offset) AS run
    FROM offsets WHERE copies > 1)
SELECT partition_no, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
       'repeated' AS finding, sum(copies)::BIGINT AS row_count
FROM runs GROUP BY partition_no, run
UNION ALL
SELECT partition_no,
       lag(msg_offset) OVER (PARTITION BY partition_no ORDER BY msg_offset) + 1 AS gap,
       msg_offset - 1, 'missing', 0
FROM offsets QUALIFY gap < msg_offset
"""
