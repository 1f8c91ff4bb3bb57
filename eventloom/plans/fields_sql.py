"""DuckDB reference queries for the ``fields`` jobs that do not require Avro decoding."""

SCHEMA_CENSUS = """
WITH headers AS (
    SELECT TRY_CAST('0x' || hex(msg_value)[3:10] AS BIGINT)::VARCHAR AS schema_id, received_at
    FROM topic_frames WHERE octet_length(msg_value) >= 5 AND hex(msg_value)[1:2] = '00')
SELECT schema_id, subject, version_no, count(received_at) AS frame_count,
       count(*) FILTER (received_at < registered_at) AS early_count,
       min(received_at) AS first_received, max(received_at) AS last_received,
       CASE WHEN subject IS NULL THEN 'unregistered' WHEN frame_count = 0 THEN 'unused'
            ELSE 'used' END AS status
FROM headers FULL JOIN schema_registry USING (schema_id) GROUP BY schema_id, subject, version_no
"""
