"""Reference SQL for the expected results of the jobs in ``sessions``."""

from eventloom.plans.shared_sql import WINDOW_MS, WITH_QUEUE


def _build_sessions_cte(fragments_sql: str) -> str:
    return f"""{WITH_QUEUE},
    ordered AS (
        SELECT *, row_number() OVER in_order AS n,
               epoch_ms(window_start) - epoch_ms(max(window_end) OVER in_order) AS gap
        FROM ({fragments_sql})
        WINDOW in_order AS (PARTITION BY doc_id
                            ORDER BY window_start, window_end, write_id NULLS FIRST
                            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)),
    numbered AS (
        SELECT *, sum(if(gap > {WINDOW_MS}, 1, 0)) OVER (PARTITION BY doc_id ORDER BY n) AS session
        FROM ordered),
    sessions AS (
        SELECT doc_id, min(window_start) AS window_start, max(window_end) AS window_end,
               count(*) - count(write_id) AS stored_count, count(write_id) AS pending_count,
               flatten(list(coalesce(related_events, []) ORDER BY n)) AS entries,
               bool_or(start_event_added IS TRUE) AS start_event_added,
               first(latest_update_timestamp ORDER BY n) AS latest_update_timestamp
        FROM numbered GROUP BY doc_id, session)"""


_PENDING = "SELECT *, written_at AS window_start, written_at AS window_end FROM queue"
_STORED = "FROM stored_sessions WHERE window_start <= window_end"

SESSION_LISTS = f"{_build_sessions_cte(_PENDING)} SELECT doc_id, window_start, entries FROM sessions"

SESSION_SUMMARIES = f"""{_build_sessions_cte(_PENDING)}
SELECT doc_id, window_start, window_end, pending_count AS document_count,
       len(entries) AS event_count, entries[1] AS first_entry, entries[-1] AS last_entry,
       start_event_added, latest_update_timestamp
FROM sessions
"""

_WITH_EXTENDED = _build_sessions_cte(f"{_PENDING} UNION ALL BY NAME {_STORED}")

EXTENDED_SESSION_LISTS = (
    f"{_WITH_EXTENDED} SELECT doc_id, window_start, entries FROM sessions"
)

EXTENDED_SESSIONS = f"""{_WITH_EXTENDED}
SELECT * EXCLUDE (entries), len(entries) AS event_count FROM sessions
"""

UNPROCESSED_SESSIONS = """
SELECT * FROM stored_sessions
WHERE doc_id NOT IN (SELECT doc_id FROM processed_keys WHERE processed)
"""

FLUSHED_INDEX = f"""
SELECT 'aggregated-info2025-04-07' AS index_name, *,
       count(*) OVER (PARTITION BY doc_id) AS sessions_written
FROM ({UNPROCESSED_SESSIONS})
QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY window_end DESC, window_start DESC) = 1
"""
