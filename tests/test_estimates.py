"""Tests that estimates and samples stay within error bounds and models beat their baselines."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations
from statistics import fmean

import pytest

from eventloom.plans import capacity, learning
from eventloom.sinks.target import Target
from eventloom.sources.datasets import ARCHIVES
from eventloom.streaming import monitoring
from tests import model
from tests.support import assert_same_rows, collect_rows, table_rows


def group_by_key(pairs):
    groups = defaultdict(list)
    for key, value in pairs:
        groups[key].append(value)
    return groups


def assert_quantiles(row, values, quantiles, error):
    for quantile in quantiles:
        estimate, n = row[f"p{round(quantile * 100)}_ms"], len(values)
        assert min(values) <= estimate <= max(values)
        assert sum(value < estimate for value in values) <= (quantile + error) * n + 1
        assert sum(value <= estimate for value in values) >= (quantile - error) * n - 1


def test_distinct_processes(spark, data_dir):
    events = (e for e in table_rows(data_dir, "flat_events") if e["bpi_id"] is not None)
    ids_by_day = group_by_key(
        (event["event_time"].date(), event["bpi_id"]) for event in events
    )
    result = collect_rows(capacity.approx_distinct_processes(spark, data_dir))
    assert sorted(row["event_day"] for row in result) == sorted(ids_by_day)
    for row in result:
        trailing_week = [
            ids_by_day.get(row["event_day"] - timedelta(days_ago), [])
            for days_ago in range(7)
        ]
        assert row["day_ids"] == pytest.approx(len(set(trailing_week[0])), rel=0.02)
        assert row["week_ids"] == pytest.approx(
            len(set().union(*trailing_week)), rel=0.02
        )


def test_process_overlap(spark, data_dir):
    ids = {
        name: {e["bpi_id"] for e in model.read_archive(data_dir, name)} - {None}
        for name in ARCHIVES
    }
    result = capacity.approx_process_overlap(spark, data_dir).collect()
    assert [row[:2] for row in result] == list(combinations(sorted(ARCHIVES), 2))
    for left, right, union_ids, shared_ids in result:
        union_size = len(ids[left] | ids[right])
        assert union_ids == pytest.approx(union_size, rel=0.02)
        assert shared_ids == pytest.approx(
            len(ids[left] & ids[right]), abs=0.02 * union_size
        )


def test_followup_delay_quantiles(spark, data_dir):
    delays = group_by_key(
        (
            followup["event_name"],
            (followup["event_time"] - start["event_time"]) // timedelta(milliseconds=1),
        )
        for followup, start in model.pairs(model.read_archive(data_dir, "flat_events"))
    )
    result = collect_rows(capacity.approx_followup_delay_quantiles(spark, data_dir))
    assert len(result) == len(delays)
    for row in result:
        assert row["pair_count"] == len(delays[row["event_name"]])
        assert_quantiles(row, delays[row["event_name"]], (0.5, 0.9, 0.99), error=0.001)


def test_hot_key_quantiles_use_weights_without_materializing_pairs(spark):
    burst_df = spark.range(200_000).selectExpr(
        "'hot' AS bpi_id",
        "0L AS partition_no",
        "id AS msg_offset",
        "id % 2 = 0 AS is_start",
        "if(id % 2 = 0, 'start', 'step') AS event_name",
        "CASE WHEN id % 2 = 0 THEN 0L WHEN id % 40 = 1 THEN 900L ELSE -5L END AS event_ms",
    )
    (row,) = capacity.delay_quantiles(
        burst_df.union(burst_df), window_ms=1_000
    ).collect()
    assert tuple(row) == ("step", 10**10, -5, -5, 900)


def test_arrival_delays(spark, data_dir):
    delays = group_by_key(
        (
            (event["producer"], event["received_at"].date()),
            (event["received_at"] - event["event_time"]) // timedelta(milliseconds=1),
        )
        for event in table_rows(data_dir, "flat_events")
    )
    result = collect_rows(monitoring.approx_arrival_delay_stream(spark, data_dir))
    assert len(result) == len(delays)
    for row in result:
        values = delays[row["producer"], row["arrival_day"]]
        assert (row["row_count"], row["max_ms"]) == (len(values), max(values))
        assert_quantiles(row, values, (0.5, 0.95, 0.99), error=0.001)


def test_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark, tmp_path):
    events_df = spark.range(0, 60_000, numPartitions=2).selectExpr(
        "0L AS partition_no",
        "id AS msg_offset",
        "timestamp_seconds(id * 2) AS received_at",
        """CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 30 = 1 THEN '' WHEN id % 120 = 2 THEN 'warm'
                WHEN id % 30 = 4 THEN NULL ELSE string(id) END AS bpi_id""",
    )
    events_df.write.parquet(f"{tmp_path}/flat_events.parquet")
    rows = (row for row in collect_rows(events_df) if row["bpi_id"] is not None)
    counts_by_day = {
        day: Counter(ids)
        for day, ids in group_by_key(
            (r["received_at"].date(), r["bpi_id"]) for r in rows
        ).items()
    }

    result = monitoring.approx_heavy_ids_stream(spark, str(tmp_path)).collect()
    assert sorted(row[:2] for row in result) == [
        (day, i) for day in sorted(counts_by_day) for i in ("", "hot")
    ]
    for day, process_id, day_rows, estimated_rows in result:
        assert day_rows == counts_by_day[day].total()
        assert estimated_rows == pytest.approx(
            counts_by_day[day][process_id], abs=0.002 * day_rows
        )


def test_sampling_keeps_whole_processes_and_is_deterministic_per_id(
    spark, sample_dir, tmp_path
):
    events = model.read_archive(sample_dir, "flat_events")
    sample = collect_rows(capacity.sample_whole_processes(spark, sample_dir))
    sampled_ids = {row["bpi_id"] for row in sample}
    all_ids = {e["bpi_id"] for e in events} - {None}
    assert len(sampled_ids) == pytest.approx(
        len(all_ids) / 10, abs=math.sqrt(len(all_ids))
    )
    assert_same_rows(
        sample, model.pick([e for e in events if e["bpi_id"] in sampled_ids], sample[0])
    )

    deduplicated_df = spark.read.parquet(
        f"{sample_dir}/flat_events.parquet"
    ).dropDuplicates(["bpi_id"])
    deduplicated_df.write.parquet(f"{tmp_path}/flat_events.parquet")
    second_sample = capacity.sample_whole_processes(spark, str(tmp_path)).collect()
    assert {row.bpi_id for row in second_sample} == sampled_ids


def labelled_first_starts(data_dir):
    events = model.read_archive(data_dir, "flat_events")
    events.sort(
        key=lambda e: (e["event_time"], e["partition_no"], e["msg_offset"]),
        reverse=True,
    )
    end_times = group_by_key(
        (e["bpi_id"], e["event_time"])
        for e in events
        if e["event_name"] == "process_completed"
    )
    for start in {
        event["bpi_id"]: event for event in events if event["is_start"]
    }.values():
        durations = (
            end_time - start["event_time"] for end_time in end_times[start["bpi_id"]]
        )
        yield {
            **start,
            "unfinished": not any(timedelta(0) <= d <= model.WINDOW for d in durations),
        }


def test_unfinished_process_model_beats_channel_baseline(spark, sample_dir, tmp_path):
    starts = group_by_key(
        (s["event_time"] < learning.TRAIN_UNTIL, s)
        for s in labelled_first_starts(sample_dir)
    )
    training, holdout = starts[True], starts[False]
    result = collect_rows(
        learning.predict_unfinished_processes(spark, sample_dir, str(tmp_path))
    )
    assert_same_rows(
        *(model.pick(rows, ["bpi_id", "unfinished"]) for rows in (result, holdout))
    )

    labels_by_channel = group_by_key(
        (start["channel"], start["unfinished"]) for start in training
    )
    baseline_brier = fmean(
        (fmean(labels_by_channel[s["channel"]]) - s["unfinished"]) ** 2 for s in holdout
    )
    model_brier = fmean((row["probability"] - row["unfinished"]) ** 2 for row in result)
    assert model_brier < baseline_brier
    (report,) = Target(spark, str(tmp_path)).table("model_error").read().collect()
    assert tuple(report) == pytest.approx((len(holdout), model_brier, baseline_brier))


def test_every_process_is_scored_despite_edge_case_features(spark, awkward_dir):
    holdout = [
        s
        for s in labelled_first_starts(awkward_dir)
        if s["event_time"] >= learning.TRAIN_UNTIL
    ]
    result = collect_rows(learning.predict_unfinished_processes(spark, awkward_dir))
    assert_same_rows(
        *(model.pick(rows, ["bpi_id", "unfinished"]) for rows in (result, holdout))
    )
    assert holdout and all(0 <= row["probability"] <= 1 for row in result)


def test_suggestions_recover_masked_ids(spark, sample_dir, tmp_path):
    events_df = spark.read.parquet(f"{sample_dir}/flat_events.parquet")
    mask_condition = (
        "bpi_id IS NOT NULL AND pmod(hash(partition_no, msg_offset), 20) = 0"
    )
    masked_df = events_df.selectExpr(
        "* EXCEPT (bpi_id)", f"if({mask_condition}, NULL, bpi_id) AS bpi_id"
    )
    masked_df.write.parquet(f"{tmp_path}/flat_events.parquet")
    true_ids = {
        (e.partition_no, e.msg_offset): e.bpi_id
        for e in events_df.where(mask_condition).collect()
    }

    result = learning.suggest_ids_for_unkeyed_events(
        spark, str(tmp_path), f"{tmp_path}/out"
    ).collect()
    assert len(result) == masked_df.where("bpi_id IS NULL").distinct().count()
    outcomes = [
        (row.confidence or 0, row.suggested_id == true_ids[row[:2]])
        for row in result
        if row[:2] in true_ids
    ]
    accuracy = fmean(is_correct for _, is_correct in outcomes)
    assert accuracy > 0.9
    assert fmean(confidence for confidence, _ in outcomes) == pytest.approx(
        accuracy, abs=0.05
    )
    (report,) = (
        Target(spark, f"{tmp_path}/out").table("held_out_accuracy").read().collect()
    )
    assert report.right_count / report.event_count == pytest.approx(accuracy, abs=0.05)
