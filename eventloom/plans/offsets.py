"""Jobs that use offsets to track consumer progress and audit archive completeness."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    collect_list,
    count,
    expr,
    inline,
    max_by,
    struct,
)

from eventloom.catalog import job
from eventloom.functions.times import to_local_date
from eventloom.operators.envelopes import RECORD_KEY
from eventloom.operators.latest import last_per_key
from eventloom.operators.sequences import Sequences, before, following, previous
from eventloom.operators.skew import lookup_join
from eventloom.sources.datasets import read_dataset
from eventloom.workspace import materialize


@job
def resume_from_committed_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the backlog that each deployment would consume if it were restarted now."""
    tables = ("topic_frames", "app_settings", "consumer_commits")
    return find_unread_records(
        *(read_dataset(spark, data_dir, name) for name in tables)
    )


def find_unread_records(
    records: DataFrame, applications: DataFrame, commits: DataFrame
) -> DataFrame:
    """Return one row per application and unread record.

    In each partition, an application resumes from its most recent ``commit``, even if that rewinds
    the offset. Without a commit, it falls back to ``latest``: the records received since its first
    launch. There is one application per deployment, so the list is small enough to replicate to
    every partition.
    """
    commit_key = ["application_id", "partition_no"]
    last_commits = last_per_key(commits, commit_key, ["committed_at", "next_offset"])
    subscribers = applications.agg(collect_list(struct("application_id", "started_at")))
    resume_points = (
        records.select("partition_no")
        .distinct()
        .select("partition_no", subscribers.scalar().alias("subscribers"))
        .select("partition_no", inline("subscribers"))
        .join(last_commits, commit_key, "left")
    )
    return (
        lookup_join(
            records.select(*RECORD_KEY, "received_at"), resume_points, ["partition_no"]
        )
        .where("coalesce(msg_offset >= next_offset, received_at >= started_at)")
        .selectExpr(
            "application_id",
            *RECORD_KEY,
            "if(next_offset IS NULL, 'latest', 'commit') AS resumed_from",
        )
    )


@job
def consumer_lag_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each deployment's daily consumer lag, measured in offsets."""
    frames = read_dataset(spark, data_dir, "topic_frames")
    return compute_daily_lag(frames, read_dataset(spark, data_dir, "consumer_commits"))


def compute_daily_lag(records: DataFrame, commits: DataFrame) -> DataFrame:
    """Compute the commit count, maximum lag and last lag per application, partition and UTC day.

    Lag is the partition's log end offset at commit time minus the committed offset, floored at 0.
    """
    arrivals = records.selectExpr(
        "partition_no", "received_at AS instant", "false AS is_commit", "msg_offset"
    )
    committed_offsets = (
        commits.where("next_offset IS NOT NULL")
        .distinct()
        .selectExpr(
            "partition_no",
            "committed_at AS instant",
            "true AS is_commit",
            "next_offset AS msg_offset",
            "application_id",
        )
    )
    timeline = arrivals.unionByName(committed_offsets, allowMissingColumns=True)
    return (
        Sequences.of(timeline, ["partition_no"], ["instant", "is_commit", "msg_offset"])
        .running(last_arrived=before("max", expr("if(is_commit, NULL, msg_offset)")))
        .rows.where("is_commit")
        .withColumn("lag", expr("greatest(last_arrived + 1 - msg_offset, 0)"))
        .groupBy(
            "application_id",
            "partition_no",
            to_local_date("instant").alias("commit_day"),
        )
        .agg(
            count("*").alias("commit_count"),
            F.max("lag").alias("max_lag"),
            max_by("lag", struct("instant", "msg_offset")).alias("last_lag"),
        )
    )


@job
def archive_offset_audit(
    spark: SparkSession, data_dir: str, archive: str = "flat_events"
) -> DataFrame:
    """Audit an archive for missing or duplicate offsets."""
    return find_offset_anomalies(read_dataset(spark, data_dir, archive))


def find_offset_anomalies(records: DataFrame) -> DataFrame:
    """Return each partition's maximal contiguous ranges of ``missing`` or ``repeated`` offsets."""
    offset_counts = materialize(
        records.groupBy(*RECORD_KEY).agg(count("*").alias("copies"))
    )
    duplicate_offset = expr("if(copies > 1, msg_offset, NULL)")
    is_run_start = "copies > 1 AND NOT last_repeated <=> msg_offset - 1"
    run_start = expr(f"if({is_run_start}, struct(msg_offset, rows_before), NULL)")
    anomalies_expr = """
        inline(array_compact(array(
            if(last_offset + 1 < msg_offset,
               struct(last_offset + 1 AS first_offset, msg_offset - 1 AS last_offset,
                      'missing' AS finding, 0L AS row_count),
               NULL),
            if(copies > 1 AND NOT next_repeated <=> msg_offset + 1,
               struct(run.msg_offset AS first_offset, msg_offset AS last_offset,
                      'repeated' AS finding, rows_before + copies - run.rows_before AS row_count),
               NULL))))
    """
    return (
        Sequences.of(offset_counts, ["partition_no"], ["msg_offset"])
        .running(
            last_offset=previous("msg_offset"),
            last_repeated=previous(duplicate_offset),
            next_repeated=following(duplicate_offset),
            rows_before=before("sum", "copies"),
        )
        .running(earlier_run=previous(run_start))
        .rows.withColumn("run", coalesce(run_start, "earlier_run"))
        .selectExpr("partition_no", anomalies_expr)
    )
