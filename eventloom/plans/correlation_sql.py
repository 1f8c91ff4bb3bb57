"""DuckDB reference queries for the ``correlation`` jobs."""

from eventloom.plans.shared_sql import (
    WINDOW_MS,
    WITH_RECORDS,
    WITH_WRITES,
    date_sql,
    index_name_sql,
)

BACKFILLED_INDEXES = f"""{WITH_WRITES}
SELECT index_name, doc_id,
       if(wins, d.latest_update_timestamp, stamp) AS latest_update_timestamp,
       CASE WHEN NOT wins THEN 'kept' WHEN stored THEN 'replaced' ELSE 'inserted' END AS outcome,
       if(wins, w.partition_no, NULL) AS partition_no, if(wins, w.msg_offset, NULL) AS msg_offset
FROM (SELECT index_name, doc_id, w, d.latest_update_timestamp, i.latest_update_timestamp AS stamp,
             written_at IS NOT NULL AS stored,
             cause IS NOT NULL AND (NOT stored OR epoch_ms(written_at) <= cause.ms) AS wins
      FROM documents d FULL JOIN index_documents i USING (index_name, doc_id)) d
"""

INDEXED_SESSIONS = f"""{WITH_WRITES},
gaps AS (
    SELECT *, cause.ms - lag(cause.ms) OVER (PARTITION BY doc_id ORDER BY write_no) AS gap
    FROM writes),
numbered AS (
    SELECT *, sum(if(gap > {WINDOW_MS}, 1, 0)) OVER (PARTITION BY doc_id ORDER BY write_no) AS n
    FROM gaps),
sessions AS (
    SELECT {index_name_sql("max(cause.ms)")} AS index_name, doc_id,
           epoch_ms(min(cause.ms)) AS window_start, epoch_ms(max(cause.ms)) AS window_end,
           count(*) AS event_count, bool_or(NOT followup) AS start_event_added,
           arg_max(w.partition_no, write_no) AS last_partition,
           arg_max(w.msg_offset, write_no) AS last_offset
    FROM numbered GROUP BY doc_id, n)
SELECT * FROM sessions
QUALIFY row_number() OVER (PARTITION BY index_name, doc_id ORDER BY window_end DESC) = 1
"""

INDEXES_PER_APPLICATION = f"""{WITH_RECORDS},
seen AS (
    SELECT *, coalesce(lower(replace(event_name, 'ſ', 's')) = lower(start_name), false) AS starts
    FROM records JOIN app_settings ON bpi_id IS NOT NULL),
writes AS (
    SELECT s AS w, false AS followup, by_event AS cause, by_event AS earlier
    FROM seen s WHERE starts
    UNION ALL
    SELECT o, true, greatest(o.by_event, s.by_event), least(o.by_event, s.by_event)
    FROM seen o JOIN seen s USING (application_id, bpi_id)
    WHERE s.starts AND NOT o.starts AND abs(o.t - s.t) <= o.window_minutes * 60000::BIGINT)
SELECT w.application_id, w.index_prefix || {date_sql("cause.ms")} AS index_name, w.bpi_id AS doc_id,
       if(followup, w.payload_timestamp, NULL) AS latest_update_timestamp,
       w.partition_no, w.msg_offset
FROM writes
QUALIFY row_number() OVER (PARTITION BY w.application_id, index_name, doc_id
                           ORDER BY cause DESC, followup DESC, earlier DESC) = 1
"""
