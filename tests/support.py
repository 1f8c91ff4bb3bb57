"""Helpers for building expected results and comparing them with DataFrames."""

import json
import math
from collections import Counter
from contextlib import contextmanager, suppress
from datetime import UTC, datetime, timedelta
from functools import cache
from pathlib import Path
from random import Random
from tempfile import TemporaryDirectory

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from eventloom.operators.documents import PAGE_BYTES
from eventloom.operators.skew import ROWS_PER_TASK_CONF
from eventloom.sources.datasets import SCHEMAS
from eventloom.sources.replay import MIN_REPLAY_BATCHES

# Forces small tables through the large-table code paths, with a session time zone far from UTC.
STRESS_CONF = {
    ROWS_PER_TASK_CONF: "15",
    PAGE_BYTES: "300",
    MIN_REPLAY_BATCHES: "5",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Pacific/Chatham",
}

JSON_COLUMNS = {"event_json", "action_line", "source_line"}


@contextmanager
def session_conf(spark, conf):
    original_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@cache
def table_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def flat_event(offset, time_str, process_id, name, received=None, **columns):
    """Build a flat archive row. Times are ``HH:MM[:SS]`` offsets from 2024-01-01 00:00 UTC."""

    def parse_time(text):
        parts = dict(zip(("hours", "minutes", "seconds"), map(float, text.split(":"))))
        return datetime(2024, 1, 1, tzinfo=UTC) + timedelta(**parts)

    return {
        "partition_no": 0,
        "msg_offset": offset,
        "event_time": parse_time(time_str),
        "received_at": parse_time(received or time_str),
        "bpi_id": process_id,
        "event_name": name,
        "payload_timestamp": time_str,
        **columns,
    }


def generate_incompressible_text(seed, length):
    """Generate random text that resists compression, so every copy shows up in byte counts."""
    return Random(seed).randbytes(length // 2).hex()


def measure_bytes_written(spark, action):
    """Count the bytes ``action`` writes to shuffle files and tables, including scratch tables."""
    local_dirs = list(
        spark._jsc.sc().env().blockManager().diskBlockManager().localDirsString()
    )
    file_system = getattr(spark._jvm, "org.apache.hadoop.fs.FileSystem")

    def get_fs_bytes_written():
        return sum(stats.getBytesWritten() for stats in file_system.getAllStatistics())

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    existing_files = list_shuffle_files()
    bytes_delta = -get_fs_bytes_written()
    action()
    for file in list_shuffle_files() - existing_files:
        with suppress(FileNotFoundError):
            bytes_delta += file.stat().st_size
    return bytes_delta + get_fs_bytes_written()


def capture_spark_events(spark, action):
    """Return the Spark event log entries written while ``action`` runs."""
    sc, jvm = spark._jsc.sc(), spark._jvm
    conf = sc.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    with TemporaryDirectory() as log_dir:
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log",
            jvm.scala.Option.empty(),
            jvm.java.net.URI(Path(log_dir).as_uri()),
            conf,
        )
        listener.start()
        sc.listenerBus().waitUntilEmpty()
        sc.addSparkListener(listener)
        try:
            action()
            sc.listenerBus().waitUntilEmpty()
        finally:
            sc.removeSparkListener(listener)
            listener.stop()
        with Path(log_dir, "log").open() as log_file:
            return [json.loads(line) for line in log_file]


def count_rows_scanned(spark, action):
    """Count the rows ``action`` reads from files and cached DataFrames."""

    def iter_scan_accumulator_ids(node):
        if node["nodeName"].startswith(("Scan parquet", "InMemoryTableScan")):
            ids_by_metric = {
                metric["name"]: metric["accumulatorId"] for metric in node["metrics"]
            }
            yield ids_by_metric["number of output rows"]
        for child in node["children"]:
            yield from iter_scan_accumulator_ids(child)

    events = capture_spark_events(spark, action)
    plans = (event["sparkPlanInfo"] for event in events if "sparkPlanInfo" in event)
    accumulator_ids = {
        acc_id for plan in plans for acc_id in iter_scan_accumulator_ids(plan)
    }
    tasks = (
        event["Task Info"]
        for event in events
        if event["Event"] == "SparkListenerTaskEnd"
    )
    updates = (update for task in tasks for update in task["Accumulables"])
    return sum(
        int(update["Update"]) for update in updates if update["ID"] in accumulator_ids
    )


def write_rows(path, table_name, rows):
    """Write rows to Parquet with the named table's schema. Requires an active Spark session."""
    schema = to_arrow_schema(StructType.fromDDL(SCHEMAS[table_name]))
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def query_duckdb(data_dir, query):
    """Run a DuckDB query against the tables in ``data_dir`` and return the rows as dicts."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        result = connection.execute(query)
        column_names = [column[0] for column in result.description]
        return [dict(zip(column_names, row)) for row in result.fetchall()]


def collect_rows(df):
    return df.toArrow().to_pylist()


def assert_same_rows(actual, expected):
    """Compare rows as multisets, parsing JSON and rounding floats to ten significant digits."""
    actual_counts, expected_counts = (
        Counter(
            map(_normalize_row, rows if isinstance(rows, list) else collect_rows(rows))
        )
        for rows in (actual, expected)
    )
    extra = sorted(actual_counts - expected_counts, key=repr)
    missing = sorted(expected_counts - actual_counts, key=repr)
    assert (
        not extra and not missing
    ), f"{len(extra)} surplus: {extra[:3]}\n{len(missing)} missing: {missing[:3]}"


def _normalize_row(row):
    return tuple(
        (
            name,
            _normalize_value(
                json.loads(value) if name in JSON_COLUMNS and value else value
            ),
        )
        for name, value in sorted(row.items())
    )


def _normalize_value(value):
    if isinstance(value, dict):
        return (
            "object",
            *sorted((key, _normalize_value(item)) for key, item in value.items()),
        )
    if isinstance(value, (list, tuple)):
        return ("list", *map(_normalize_value, value))
    if isinstance(value, bool):
        return ("flag", value)
    if isinstance(value, float):
        return (
            float(f"{round(value, 12):.10g}")
            if math.isfinite(value)
            else ("float", repr(value))
        )
    if isinstance(value, datetime):
        return (
            value.replace(tzinfo=UTC) if value.tzinfo is None else value.astimezone(UTC)
        )
    return value
