"""Check that a stream restarted after new rows are appended matches an uninterrupted run."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from inspect import signature

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from eventloom.catalog import all_jobs
from eventloom.sinks.target import Target
from eventloom.sources.replay import MIN_REPLAY_BATCHES, InputClosedError, replay
from eventloom.streaming.live_sql import BACKLOG_METRICS
from tests.support import (
    assert_same_rows,
    flat_event,
    collect_rows,
    query_duckdb,
    write_rows,
)
from tests.test_jobs_against_sql import REFERENCE_QUERIES

BY_ARRIVAL = ("flat_events", "received_at")
# Each job's source table and the column that defines its append order.
REPLAY_INPUTS = {
    "correlate_and_index_stream": ("topic_frames", "received_at"),
    "live_join_figures_stream": ("topic_frames", "received_at"),
    "correlate_backlog_after_outage": ("flat_events", "msg_offset"),
    "late_records_stream": ("flat_events", "msg_offset"),
    "periodic_flush_stream": ("pending_documents", "written_at"),
    "correlate_resume_after_stop": BY_ARRIVAL,
    "interval_join_stream": BY_ARRIVAL,
    "stream_cutover_from_archive": BY_ARRIVAL,
    "start_timeouts_stream": BY_ARRIVAL,
    "drop_producer_retries_stream": BY_ARRIVAL,
    "session_documents_stream": BY_ARRIVAL,
    "branch_rates_stream": BY_ARRIVAL,
    "approx_arrival_delay_stream": BY_ARRIVAL,
    "approx_heavy_ids_stream": BY_ARRIVAL,
    "start_documents_stream": ("nested_events", "received_at"),
}


@pytest.fixture(scope="module")
def results(request, spark, awkward_dir, tmp_path_factory):
    """Run the selected jobs in a thread pool, restarting each halfway through its input."""

    def run_with_restart(name, work_dir):
        session, job, (table, column) = (
            spark.newSession(),
            jobs[name],
            REPLAY_INPUTS[name],
        )
        session.conf.set(MIN_REPLAY_BATCHES, "1")
        session.conf.set("spark.sql.shuffle.partitions", "2")
        rows = pq.read_table(f"{awkward_dir}/{table}.parquet").sort_by(column)
        is_first_half = pc.field(column) < rows[column][len(rows) // 2]
        shutil.copy(f"{awkward_dir}/schema_registry.parquet", work_dir)
        (work_dir / f"{table}.parquet").mkdir()
        for is_last, predicate in ((False, is_first_half), (True, ~is_first_half)):
            pq.write_table(
                rows.filter(predicate),
                work_dir / f"{table}.parquet" / f"{is_last}.parquet",
            )
            job_kwargs = (
                {"input_ended": is_last}
                if "input_ended" in signature(job).parameters
                else {}
            )
            actual = collect_rows(
                job(session, str(work_dir), f"{work_dir}/target", **job_kwargs)
            )
        if name in REFERENCE_QUERIES:
            return actual, query_duckdb(awkward_dir, REFERENCE_QUERIES[name]), work_dir
        return actual, collect_rows(job(session, awkward_dir)), work_dir

    jobs = all_jobs()
    cases = [item for item in request.session.items if item.module is request.module]
    names = {
        item.callspec.params["name"] for item in cases if hasattr(item, "callspec")
    }
    with ThreadPoolExecutor(6) as pool:
        yield {
            name: pool.submit(run_with_restart, name, tmp_path_factory.mktemp(name))
            for name in names
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REPLAY_INPUTS)
def test_restart_matches_uninterrupted_run(results, name):
    actual, expected, _ = results[name].result()
    assert expected
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", ["correlate_backlog_after_outage"])
def test_restart_does_not_double_count_metrics(spark, awkward_dir, results, name):
    metrics_df = (
        Target(spark, f"{results[name].result()[2]}/target").table("figures").read()
    )
    (expected,) = query_duckdb(awkward_dir, BACKLOG_METRICS)
    assert_same_rows(
        metrics_df.selectExpr(*(f"sum({metric}) AS {metric}" for metric in expected)),
        [expected],
    )


def test_replay_of_rewritten_file_emits_only_new_rows_until_input_is_closed(
    spark, tmp_path
):
    def replay_and_count(num_rows, ends):
        rows = (flat_event(offset, "1:00", "A", "view") for offset in range(num_rows))
        write_rows(tmp_path / "rows.parquet", "flat_events", rows)
        source_df = spark.read.parquet(f"{tmp_path}/rows.parquet")
        replay(source_df, ["msg_offset"], f"{tmp_path}/in", ends=ends)
        return spark.read.parquet(
            f"{tmp_path}/in/delivery-*", recursiveFileLookup=True
        ).count()

    assert (replay_and_count(2, ends=False), replay_and_count(3, ends=False)) == (2, 3)
    assert replay_and_count(3, ends=True) == replay_and_count(3, ends=True) == 4
    with pytest.raises(InputClosedError):
        replay_and_count(4, ends=False)
