"""Reference SQL for the expected output of the jobs in ``repairs``."""

from eventloom.plans.shared_sql import (
    ON_TIME,
    PAIR_KEY,
    WINDOW_MS,
    WITH_PAIRS,
    WITH_WRITES,
    pairs,
    writes,
)

INDEXES_WITH_REBUILT_DAY = f"""{WITH_WRITES}
SELECT index_name, doc_id, latest_update_timestamp, w.partition_no, w.msg_offset
FROM documents WHERE index_name = 'aggregated-info2025-03-31'
UNION ALL
SELECT index_name, doc_id, latest_update_timestamp, NULL, NULL
FROM index_documents WHERE index_name <> 'aggregated-info2025-03-31'
"""

LIVE_INDEX_CORRECTIONS = f"""{WITH_WRITES},
{pairs(ON_TIME, "live_pairs")},
{writes("by_arrival", "live_pairs", "live_")}
SELECT index_name, doc_id,
       CASE WHEN l.w IS NULL THEN 'insert' WHEN d.w IS NULL THEN 'delete' ELSE 'replace' END
           AS repair,
       l.w.partition_no AS live_partition, l.w.msg_offset AS live_offset,
       d.w.partition_no, d.w.msg_offset
FROM documents d FULL JOIN live_documents l USING (index_name, doc_id)
WHERE d.w.by_event IS DISTINCT FROM l.w.by_event
"""

INDEX_FINDINGS = f"""{WITH_WRITES},
due AS (
    SELECT index_name, doc_id, max(cause.ms) AS due_ms FROM writes
    WHERE index_name IN (SELECT index_name FROM index_documents) GROUP BY ALL)
SELECT index_name, doc_id,
       CASE WHEN written_at IS NULL THEN 'missing' WHEN due_ms IS NULL THEN 'unexplained'
            WHEN epoch_ms(written_at) < due_ms THEN 'stale' ELSE 'current' END AS finding,
       epoch_ms(due_ms) AS due_at, written_at
FROM due FULL JOIN index_documents USING (index_name, doc_id)
"""

LOST_PAIRS = f"""{WITH_PAIRS},
clock AS (SELECT by_arrival, max(t) OVER (ORDER BY by_arrival) AS stream_ms FROM records)
SELECT {PAIR_KEY}, epoch_ms(stream_ms) AS stream_time,
       if(s.by_arrival < o.by_arrival, 'start', 'other') AS expired_member
FROM pairs JOIN clock ON clock.by_arrival = greatest(o.by_arrival, s.by_arrival)
WHERE stream_ms - if(s.by_arrival < o.by_arrival, s.t, o.t) > {2 * WINDOW_MS}
"""
