"""Reference SQL for the expected output of the ``indexing`` jobs."""

from eventloom.plans.shared_sql import WITH_QUEUE

ROUTED_DOCUMENTS = """
SELECT DISTINCT write_id, doc_id,
       'aggregated-info' || CAST(timezone('Europe/Berlin', written_at) AS DATE) AS index_name
FROM pending_documents
"""

UPSERTED_INDEXES = f"""{WITH_QUEUE}
SELECT index_name, doc_id, write_id, written_at, latest_update_timestamp, start_event_added,
       related_events
FROM (FROM queue UNION ALL BY NAME FROM index_documents)
QUALIFY row_number() OVER (PARTITION BY index_name, doc_id ORDER BY write_id DESC NULLS LAST) = 1
"""

ACCUMULATED_INDEXES = f"""{WITH_QUEUE}
SELECT index_name, doc_id,
       first(latest_update_timestamp ORDER BY write_id NULLS FIRST) AS latest_update_timestamp,
       bool_or(start_event_added IS TRUE) AS start_event_added,
       flatten(list(coalesce(related_events, []) ORDER BY write_id NULLS FIRST)) AS related_events,
       count(write_id) AS merged_count
FROM (FROM queue UNION ALL BY NAME FROM index_documents) GROUP BY ALL
"""

CURRENT_DOCUMENTS = """
SELECT doc_id, index_name, latest_update_timestamp, start_event_added, related_events,
       count(*) OVER same_id AS index_count, min(index_name) OVER same_id AS first_index
FROM index_documents WINDOW same_id AS (PARTITION BY doc_id)
QUALIFY index_name = max(index_name) OVER same_id
"""

EVENTS_BY_NAME = """
WITH entries AS (SELECT index_name, doc_id, unnest(related_events) AS entry FROM index_documents),
parsed AS (SELECT *, if(json_valid(entry), entry, 'null')::JSON AS event FROM entries)
SELECT index_name,
       CASE WHEN json_type(event, '$.name') = 'VARCHAR' THEN event ->> '$.name'
            WHEN json_type(event, '$.header.name') = 'VARCHAR' THEN event ->> '$.header.name'
       END AS event_name,
       count(*) AS event_count, count(DISTINCT doc_id) AS document_count
FROM parsed WHERE json_type(event) = 'OBJECT' GROUP BY ALL
"""
