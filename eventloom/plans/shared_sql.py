"""Common table expressions (CTEs) shared by the jobs' reference SQL queries.

The queries run on DuckDB, against views named after the stored tables. They implement each
definition literally, enumerating every pair and every write. This makes them an independent check
on the Spark plans, which avoid that enumeration.
"""

WINDOW_MS = 40 * 60 * 1000


def is_start(name: str = "event_name", process_id: str = "bpi_id") -> str:
    casefolded_name = f"lower(replace({name}, 'ſ', 's'))"
    return f"coalesce({process_id} IS NOT NULL AND {casefolded_name} = 'process_started', false)"


def ascii_lower_sql(text: str) -> str:
    return (
        f"translate({text}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
    )


def date_sql(epoch_ms: str) -> str:
    return f"CAST(epoch_ms({epoch_ms}) AS DATE)"


def index_name_sql(epoch_ms: str) -> str:
    return f"'aggregated-info' || {date_sql(epoch_ms)}"


def records(source: str = "flat_events") -> str:
    """Build the deduplicated ``records`` CTE, with event time ``t`` and arrival time ``r`` in ms."""
    return f"""records AS (
        SELECT *, epoch_ms(event_time) AS t, epoch_ms(received_at) AS r, {is_start()} AS is_start,
               r - t <= {WINDOW_MS} AS on_time,
               {{'ms': t, 'partition_no': partition_no, 'msg_offset': msg_offset}} AS by_event,
               {{'ms': r, 'partition_no': partition_no, 'msg_offset': msg_offset}} AS by_arrival
        FROM (SELECT DISTINCT * FROM {source}))"""


def pairs(condition: str = "true", name: str = "pairs") -> str:
    """Build a CTE joining each non-start event ``o`` to its process's starts ``s`` in the window."""
    return f"""{name} AS (
        SELECT o, s FROM records o JOIN records s
        ON o.bpi_id = s.bpi_id AND s.is_start AND NOT o.is_start
           AND abs(o.t - s.t) <= {WINDOW_MS} AND {condition})"""


def writes(order_by: str = "by_event", source: str = "pairs", prefix: str = "") -> str:
    """Build the ``writes`` and ``documents`` CTEs.

    ``writes`` holds each written record ``w`` with its start event ``s``. ``documents`` keeps the
    latest write per index and id.
    """
    return f"""{prefix}writes AS (
        SELECT *, w.bpi_id AS doc_id, {index_name_sql("cause.ms")} AS index_name,
               if(followup, w.payload_timestamp, NULL) AS latest_update_timestamp,
               row_number() OVER (PARTITION BY w.bpi_id ORDER BY cause, followup, earlier)
                   AS write_no
        FROM (SELECT s AS w, s, false AS followup, s.{order_by} AS cause, s.{order_by} AS earlier
              FROM records s WHERE is_start
              UNION ALL
              SELECT o, s, true, greatest(o.{order_by}, s.{order_by}), least(o.{order_by}, s.{order_by})
              FROM {source})),
    {prefix}documents AS (
        SELECT * FROM {prefix}writes
        QUALIFY row_number() OVER (PARTITION BY index_name, doc_id ORDER BY write_no DESC) = 1)"""


ON_TIME = "o.on_time AND s.on_time"
WITH_RECORDS = f"WITH RECURSIVE {records()}"
WITH_PAIRS = f"{WITH_RECORDS}, {pairs()}"
WITH_WRITES = f"{WITH_PAIRS}, {writes()}"

PAIR_KEY = """
    o.partition_no, o.msg_offset, s.partition_no AS start_partition, s.msg_offset AS start_offset,
    o.bpi_id
"""

WITH_QUEUE = f"""WITH queue AS (
    SELECT DISTINCT *, {index_name_sql("epoch_ms(written_at)")} AS index_name
    FROM pending_documents WHERE doc_id IS NOT NULL)"""
