"""Reference SQL for the expected output of the ``indexing`` jobs at end of input."""

from eventloom.plans.shared_sql import (
    WINDOW_MS,
    WITH_QUEUE,
    WITH_RECORDS,
    index_name_sql,
)

LATEST_DOCUMENTS = f"""{WITH_QUEUE}
SELECT index_name, doc_id, write_id, written_at, latest_update_timestamp, start_event_added,
       related_events
FROM (FROM queue UNION ALL BY NAME FROM index_documents)
QUALIFY row_number() OVER (PARTITION BY index_name, doc_id
                           ORDER BY written_at DESC, write_id DESC NULLS LAST) = 1
"""

EVENT_SESSIONS = f"""{WITH_RECORDS},
gaps AS (
    SELECT *, t - lag(t) OVER (PARTITION BY bpi_id ORDER BY by_event) AS gap
    FROM records WHERE on_time AND bpi_id IS NOT NULL),
numbered AS (
    SELECT *, sum(if(gap > {WINDOW_MS}, 1, 0)) OVER (PARTITION BY bpi_id ORDER BY by_event) AS n
    FROM gaps)
SELECT bpi_id AS doc_id, min(event_time) AS window_start, max(event_time) AS window_end,
       count(*) AS event_count, bool_or(is_start) AS start_event_added,
       first(payload_timestamp ORDER BY by_event) AS latest_update_timestamp
FROM numbered GROUP BY bpi_id, n
"""

FLUSHES = f"""{WITH_QUEUE},
buffered AS (
    SELECT * EXCLUDE (index_name), (epoch_ms(written_at) // 30000 + 1) * 30000 AS flush_ms
    FROM queue)
SELECT epoch_ms(flush_ms) AS flush_time, doc_id, {index_name_sql("flush_ms")} AS index_name,
       count(*) AS document_count,
       first(latest_update_timestamp ORDER BY written_at, write_id) AS latest_update_timestamp,
       bool_or(start_event_added IS TRUE) AS start_event_added,
       flatten(list(coalesce(related_events, []) ORDER BY written_at, write_id)) AS related_events
FROM buffered GROUP BY ALL
"""
