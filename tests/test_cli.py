"""Tests for the command-line interface."""

import json
from datetime import timedelta
from pathlib import Path

import pytest

from eventloom import cli
from eventloom.catalog import all_jobs
from eventloom.endpoint import HttpResponse
from eventloom.sinks.target import Target
from eventloom.sources.datasets import stream_dataset
from eventloom.streaming.runtime import drain
from tests import java_avro, model
from tests.support import assert_same_rows, table_rows


def test_every_job_is_listed_and_has_help_text(capsys):
    for command in ([], *([name] for name in all_jobs())):
        with pytest.raises(SystemExit, match="0"):
            cli.main([*command, "--help"])
        help_text = capsys.readouterr().out
        assert all(name in help_text for name in command or all_jobs())


def test_docs_list_every_job():
    text = (Path(__file__).parent.parent / "docs" / "jobs.md").read_text()
    assert [name for name in all_jobs() if f"`{name}`" not in text] == []


def test_options_are_passed_to_job(spark, awkward_dir, tmp_path):
    options = [
        "--index-prefix=x-",
        f"--target={tmp_path}/out",
        f"--result={tmp_path}/rows",
    ]
    cli.main(["daily_index_routing", awkward_dir, *options])
    index_names = {
        row.index_name for row in spark.read.parquet(f"{tmp_path}/rows").collect()
    }
    assert "x-2025-03-31" in index_names
    assert (
        Target(spark, f"{tmp_path}/out").table("routed", ["index_name"]).partitions()
        == index_names
    )


@pytest.mark.parametrize("pace", ["arrival", "topic"])
def test_live_command_populates_indexes(
    spark, awkward_dir, tmp_path, monkeypatch, pace
):
    frames = java_avro.topic(spark, awkward_dir)
    schemas = {
        row["schema_id"]: row for row in table_rows(awkward_dir, "schema_registry")
    }

    class StubRegistry:
        """Serves schemas by id only, as if they were all registered after the job started."""

        def __init__(self, *args):
            pass

        def call(self, path, lines=None):
            row = schemas.get(path.removeprefix("/schemas/ids/"))
            return HttpResponse(
                200 if row else 404, json.dumps({"schema": row and row["schema_json"]})
            )

    def drain_all(streams):
        queries = sorted(
            streams.active, key=lambda query: not query.name.endswith("intake")
        )
        drain(*queries)
        if pace == "arrival":
            read_count, rejected_count, _ = (
                queries[0].recentProgress[0].observedMetrics["stages"]
            )
        else:
            read_count, rejected_count = (
                target.table(name).read().count() for name in ("audit", "quarantine")
            )
        assert (read_count, rejected_count) == (
            len(frames),
            len(frames) - len(model.accepted(frames)),
        )

    target = Target(spark, str(tmp_path))
    topic_df = stream_dataset(spark, awkward_dir, "topic_frames")
    monkeypatch.setattr(cli, "read_topic", lambda *_: topic_df)
    monkeypatch.setattr(cli, "Endpoint", StubRegistry)
    monkeypatch.setattr(type(spark.streams), "awaitAnyTermination", drain_all)
    # These addresses are placeholders.
    addresses = [
        "--bootstrap-servers=broker.invalid",
        "--registry-url=https://registry.invalid",
    ]
    options = [
        "--topic=events",
        "--trigger=0s",
        f"--pace={pace}",
        f"--target={tmp_path}",
    ]
    cli.main(["live", *addresses, *options])

    documents_by_arrival = model.indexes(frames, "received_at").values()
    expected = (
        documents_by_arrival if pace == "arrival" else model.build_backlog_index(frames)
    )
    documents_df = target.index().read().select("index_name", "msg_offset")
    assert_same_rows(documents_df, model.pick(expected, documents_df.columns))


def test_parses_durations():
    assert cli.duration("500ms") == timedelta(seconds=0.5)
    assert cli.duration("40m") == timedelta(minutes=40)
    with pytest.raises(ValueError):
        cli.duration("40")
