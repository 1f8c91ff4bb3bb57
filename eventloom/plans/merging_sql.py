"""Reference SQL for the expected output of the ``merging`` jobs."""

from eventloom.plans.shared_sql import WITH_PAIRS, WITH_QUEUE

MERGED_ENTRIES = f"""{WITH_QUEUE},
merged AS (
    SELECT doc_id, first(latest_update_timestamp ORDER BY write_id) AS latest_update_timestamp,
           bool_or(start_event_added IS TRUE) AS start_event_added,
           flatten(list(coalesce(related_events, []) ORDER BY write_id)) AS entries
    FROM queue GROUP BY doc_id)
SELECT * EXCLUDE (entries), generate_subscripts(entries, 1) AS entry_no,
       unnest(entries) AS entry_text
FROM merged
UNION ALL
SELECT * EXCLUDE (entries), 0, NULL FROM merged WHERE len(entries) = 0
"""

PROCESS_DOCUMENTS = f"""{WITH_PAIRS}
SELECT bpi_id AS doc_id, count(*) AS event_count, count(*) FILTER (is_start) AS start_count,
       min(event_time) AS first_time, max(event_time) AS last_time,
       last(payload_timestamp ORDER BY by_event)
           FILTER (NOT is_start AND payload_timestamp IS NOT NULL) AS latest_update_timestamp,
       true AS start_event_added
FROM records WHERE is_start OR by_event IN (SELECT o.by_event FROM pairs) GROUP BY bpi_id
"""
