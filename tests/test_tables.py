"""Tests that table and daily index writes are atomic, idempotent and limited to affected data."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest
from pyspark.errors import PySparkException

from eventloom.operators.latest import last_per_key
from eventloom.sinks.daily_index import DailyIndex
from eventloom.sinks.table import BatchId, Table
from eventloom.workspace import materialize, scratch_scope, get_shared_folder


@pytest.fixture
def documents(spark):
    def make_documents(*rows):
        values = ", ".join(map(repr, rows))
        return spark.sql(
            f"SELECT * FROM VALUES {values} AS t(index_name, doc_id, written_at)"
        )

    return make_documents


@pytest.fixture
def index(spark, tmp_path, documents):
    return DailyIndex(spark, str(tmp_path)).overwrite(
        documents(("d1", "a", 5), ("d2", "a", 5))
    )


def content(table):
    return sorted(map(tuple, table.read().collect()))


def test_save_overwrites_newer_document_without_rewriting_other_partitions(
    index, documents
):
    original_files = index.read({"d2"}).inputFiles()
    index.save(documents(("d1", "a", 1), ("d3", "b", 1)))
    assert content(index) == [("d1", "a", 1), ("d2", "a", 5), ("d3", "b", 1)]
    assert index.read({"d2"}).inputFiles() == original_files


def test_save_if_newer_ignores_stale_writes(spark, tmp_path, index, documents):
    index.save_if_newer(documents(("d1", "a", 4), ("d2", "a", 6), ("d2", "a", 7)))
    expected = [("d1", "a", 5), ("d2", "a", 7)]
    assert content(DailyIndex(spark, str(tmp_path))) == expected
    assert content(index.compact()) == expected
    assert len(index.read().inputFiles()) == 2


def test_upserting_shorter_document_removes_stale_pages(spark, tmp_path, documents):
    def make_pages(doc_id, written_at, page_count):
        document_df = documents(("d", doc_id, written_at))
        return document_df.selectExpr(
            "*", f"explode(sequence(1, {page_count})) AS page_no"
        )

    index = DailyIndex(spark, f"{tmp_path}/index").overwrite(make_pages("a", 5, 3))
    index.save_if_newer(make_pages("a", 5, 2)).save_if_newer(
        make_pages("a", 4, 9)
    ).save(make_pages("b", 1, 1))
    assert content(index) == [("d", "a", 5, 1), ("d", "a", 5, 2), ("d", "b", 1, 1)]
    index.export(f"{tmp_path}/plain")
    assert spark.read.parquet(f"{tmp_path}/plain/index_name=d").count() == 3


def test_deleting_last_document_drops_its_partition(index, documents):
    index.amend(documents(("d1", "a", 0)).selectExpr("*", "true AS deleted"))
    assert index.partitions() == {"d2"}


def test_failed_write_leaves_table_unchanged(index, documents):
    original_rows = content(index)
    valid_df = documents(("d1", "a", 9), ("d1", "b", 9)).repartition(2)
    failing_expr = (
        "if(doc_id = 'b', raise_error('lost executor'), written_at) AS written_at"
    )
    with pytest.raises(PySparkException):
        index.save(valid_df.selectExpr("index_name", "doc_id", failing_expr))
    assert content(index) == original_rows
    assert content(index.save(valid_df)) == [
        ("d1", "a", 9),
        ("d1", "b", 9),
        ("d2", "a", 5),
    ]


def test_reads_have_snapshot_isolation(index, documents):
    snapshot_df = index.read()
    index.overwrite(documents(("d9", "z", 1)))
    assert snapshot_df.count() == 2 and content(index) == [("d9", "z", 1)]


def test_append_is_idempotent_per_query_and_batch(spark, tmp_path, documents):
    for batch_id in (
        BatchId("q", 0),
        BatchId("q", 1),
        BatchId("q", 1),
        BatchId("other", 0),
    ):
        table = Table(spark, str(tmp_path)).append(documents(("d", "a", 1)), batch_id)
    assert table.read().count() == 3


def test_partition_values_support_arbitrary_strings(spark, tmp_path, documents):
    index_names = ["", "007", "2025-03-31", "a/b=c", "*{x}% é"]
    table = Table(spark, str(tmp_path), ["index_name"])
    table.overwrite(documents(*((name, "a", 1) for name in index_names)))
    assert table.partitions() == set(index_names)
    assert content(table) == sorted((name, "a", 1) for name in index_names)


def test_prune_removes_only_superseded_directories_from_current_run(
    spark, tmp_path, index, documents
):
    previous_run_dirs = set(tmp_path.glob("data/*"))
    table = DailyIndex(spark, str(tmp_path))
    for written_at in range(3):
        table.overwrite(documents(("d1", "a", written_at))).prune(keep=2)
    assert previous_run_dirs < set(tmp_path.glob("data/*"))
    assert len(list(tmp_path.glob("data/*"))) == 3
    assert content(table) == [("d1", "a", 2)]


def test_compacting_upserts_limits_directory_count_and_keeps_latest_values(
    spark, tmp_path
):
    table = Table(
        spark, str(tmp_path), merge=lambda df: last_per_key(df, ["key"], ["commit"])
    )
    for step in range(7):
        updates_df = spark.sql(
            f"SELECT explode(array(-1, {step})) AS key, {-step} AS value"
        )
        table.append(updates_df).compact_recent(fan_in=2).prune(keep=1)
    assert content(table) == [(-1, -6), *((step, -step) for step in range(7))]
    assert (
        len(list(tmp_path.glob("data/*")))
        == len(list(tmp_path.glob("manifests/*.json")))
        == 3
    )


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope():
        (file_uri,) = materialize(spark.range(0, 3, numPartitions=1)).inputFiles()
        file_path = Path(urlsplit(file_uri).path)
        assert file_path.exists() and file_path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not file_path.exists()


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
