"""Check that session indexing has bounded write amplification, with or without hot keys."""

from eventloom.operators.documents import with_session_end
from eventloom.operators.skew import ROWS_PER_TASK_CONF
from eventloom.plans.correlation import correlate_sessions_to_index
from eventloom.sinks.target import Target
from tests.support import (
    assert_same_rows,
    measure_bytes_written,
    flat_event,
    generate_incompressible_text,
    session_conf,
    write_rows,
)


def test_hot_key_does_not_amplify_writes_for_other_keys(spark, tmp_path):
    rows = []
    for process_id, num_events in {
        "hot": 120,
        **{str(n): 10 for n in range(300)},
    }.items():
        for name in ["process_started", *["view"] * (num_events - 1)]:
            offset = len(rows)
            rows.append(
                flat_event(
                    offset,
                    "10:00",
                    process_id,
                    name,
                    note=generate_incompressible_text(offset, 2000),
                )
            )
    write_rows(tmp_path / "flat_events.parquet", "flat_events", rows)

    def run_job(rows_per_task):
        target_dir = f"{tmp_path}/{rows_per_task}"
        conf = {
            ROWS_PER_TASK_CONF: str(rows_per_task),
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
        with session_conf(spark, conf):
            bytes_written = measure_bytes_written(
                spark,
                lambda: correlate_sessions_to_index(spark, str(tmp_path), target_dir),
            )
        return bytes_written, Target(spark, target_dir).index().read()

    (_, baseline_df), (bytes_written, hot_key_df) = run_job(100_000), run_job(100)
    assert_same_rows(hot_key_df, baseline_df)
    assert bytes_written < 8 * 2000 * len(rows)


def test_with_session_end_adds_max_window_end_to_every_page(spark):
    pages_df = spark.createDataFrame(
        [
            ("a", 1, 0, 9),
            ("a", 1, 2, 5),
            ("a", 20, 0, 21),
            ("b", 1, 0, 2),
            ("b", 1, 1, 3),
        ],
        "doc_id STRING, window_start INT, page_no INT, window_end INT",
    )
    result = with_session_end(pages_df, "end").orderBy(
        "doc_id", "window_start", "page_no"
    )
    assert [page.end for page in result.collect()] == [9, 9, 21, 3, 3]
