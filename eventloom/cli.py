"""Command-line interface: list jobs, run a job on stored tables, or start the live job."""

import argparse
import inspect
import os
import re
from collections.abc import Callable, Sequence
from dataclasses import asdict, replace
from datetime import UTC, date, datetime, timedelta
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from eventloom.catalog import all_jobs
from eventloom.endpoint import Endpoint
from eventloom.session import build_session
from eventloom.settings import Settings
from eventloom.sinks.search import BulkWriter
from eventloom.sinks.target import Target
from eventloom.sources.kafka import Topic, read_topic
from eventloom.sources.registry import LiveRegistry
from eventloom.streaming.correlation import start_correlation
from eventloom.streaming.lanes import SaltBuckets
from eventloom.streaming.live import start_live_correlation

_DURATION_UNITS = {
    "ms": "milliseconds",
    "s": "seconds",
    "m": "minutes",
    "h": "hours",
    "d": "days",
}

_LIVE_DESCRIPTION = """Correlate a live Kafka topic into daily indexes, until stopped.

At the pace "topic", a record is late only behind its own partition, so a backlog pairs in full. At
the pace "arrival", it is late by the consumer's clock, and --lanes and --busy-id spread the join.
Without --search-url, the indexes are kept in the target.

Logins are read from the environment: EVENTLOOM_REGISTRY_USER, EVENTLOOM_REGISTRY_PASSWORD,
EVENTLOOM_SEARCH_USER and EVENTLOOM_SEARCH_PASSWORD.
"""


def main(arguments: Sequence[str] | None = None) -> None:
    jobs = all_jobs()
    options = _build_parser(jobs).parse_args(arguments)
    spark = build_session(f"eventloom {options.command}")
    if options.command == "live":
        _run_live(spark, options)
        return
    job_func = jobs[options.command]
    kwargs = {
        name: _value(name, default, options)
        for name, default in _get_parameter_defaults(job_func).items()
    }
    result_df = job_func(spark, options.data_dir, **kwargs)
    if options.result:
        result_df.write.parquet(options.result)
    else:
        result_df.show(truncate=60)


def duration(text: str) -> timedelta:
    """Parse a duration such as ``500ms``, ``30s``, ``40m``, ``2h`` or ``1d``."""
    match = re.fullmatch(rf"(\d+)({'|'.join(_DURATION_UNITS)})", text)
    if not match:
        raise ValueError(text)
    return timedelta(**{_DURATION_UNITS[match[2]]: int(match[1])})


def instant(text: str) -> datetime:
    """Parse an ISO 8601 timestamp, defaulting to UTC if it has no offset."""
    parsed = datetime.fromisoformat(text)
    return parsed if parsed.tzinfo else parsed.replace(tzinfo=UTC)


def _run_live(spark: SparkSession, options: argparse.Namespace) -> None:
    registry = LiveRegistry(_build_endpoint("REGISTRY", options.registry_url, options))
    kafka_options = dict(pair.split("=", 1) for pair in options.kafka_option)
    start_stream = start_live_correlation
    if options.pace == "arrival":
        hot_key_buckets = dict.fromkeys(
            options.busy_id, spark.sparkContext.defaultParallelism
        )
        start_stream = partial(
            start_correlation, lanes=SaltBuckets(options.lanes, hot_key_buckets)
        )
    start_stream(
        read_topic(
            spark,
            Topic(options.bootstrap_servers, options.topic, options=kafka_options),
        ),
        registry.table(spark),
        Target(spark, options.target),
        _value("settings", Settings(), options),
        search=_value("search", None, options),
        trigger=options.trigger,
        new_schemas=registry.schema_of,
    )
    spark.streams.awaitAnyTermination()


def _build_endpoint(service: str, url: str, options: argparse.Namespace) -> Endpoint:
    user = os.environ.get(f"EVENTLOOM_{service}_USER")
    password = os.environ.get(f"EVENTLOOM_{service}_PASSWORD", "")
    return Endpoint(url, user, password, options.ca_file)


def _build_parser(jobs: dict[str, Callable[..., DataFrame]]) -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser("eventloom", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="COMMAND")

    def add_command(name: str, description: str) -> argparse.ArgumentParser:
        return subparsers.add_parser(
            name,
            help=description.splitlines()[0].replace("%", "%%"),
            description=description,
            formatter_class=argparse.RawDescriptionHelpFormatter,
        )

    live_parser = add_command("live", _LIVE_DESCRIPTION)
    live_parser.add_argument("--bootstrap-servers", required=True)
    live_parser.add_argument("--topic", required=True)
    live_parser.add_argument(
        "--kafka-option", action="append", default=[], metavar="KEY=VALUE"
    )
    live_parser.add_argument("--registry-url", required=True)
    _add_option(live_parser, "search", None)
    live_parser.add_argument("--pace", choices=("topic", "arrival"), default="topic")
    live_parser.add_argument(
        "--target", required=True, help="the folder for tables and checkpoints"
    )
    live_parser.add_argument(
        "--busy-id", action="append", default=[], help="gets one lane per core"
    )
    _add_option(live_parser, "lanes", SaltBuckets().usual)
    _add_option(live_parser, "trigger", timedelta(seconds=10))
    _add_option(live_parser, "settings", Settings())

    for name, job_func in jobs.items():
        job_parser = add_command(name, inspect.getdoc(job_func))
        job_parser.add_argument(
            "data_dir", help="the folder that holds the input tables"
        )
        job_parser.add_argument(
            "--result", help="write the result to this new folder, not the screen"
        )
        for parameter, default in _get_parameter_defaults(job_func).items():
            _add_option(job_parser, parameter, default)
    return parser


def _get_parameter_defaults(job_func: Callable[..., DataFrame]) -> dict[str, Any]:
    parameters = inspect.signature(job_func).parameters.values()
    return {p.name: p.default for p in parameters if p.default is not p.empty}


def _add_option(parser: argparse.ArgumentParser, name: str, default: Any) -> None:
    """Add a CLI option for a parameter, inferring its type from the default value."""
    if isinstance(default, Settings):
        for field, value in asdict(default).items():
            _add_option(parser, field, value)
        return
    if name == "search":
        parser.add_argument(
            "--search-url", help="a search cluster to save the documents in"
        )
        parser.add_argument(
            "--ca-file", help="certificates to trust instead of the system's"
        )
        return
    converters = {datetime: instant, date: date.fromisoformat, type(None): str}
    if isinstance(default, bool):
        kwargs = {"action": argparse.BooleanOptionalAction}
    elif isinstance(default, timedelta):
        seconds = int(default.total_seconds())
        kwargs = {"type": duration}
        default = f"{seconds}s" if seconds % 60 else f"{seconds // 60}m"
    elif isinstance(default, tuple):
        kwargs = {"type": type(default[0]), "nargs": "+"}
    else:
        kwargs = {"type": converters.get(type(default), type(default))}
    # Date options are required because no default suits every deployment.
    kwargs |= (
        {"required": True}
        if isinstance(default, date)
        else {"help": "default: %(default)s"}
    )
    parser.add_argument(f"--{name.replace('_', '-')}", default=default, **kwargs)


def _value(name: str, default: Any, options: argparse.Namespace) -> Any:
    if isinstance(default, Settings):
        return replace(
            default, **{field: getattr(options, field) for field in asdict(default)}
        )
    if name == "search":
        url = options.search_url
        return BulkWriter(_build_endpoint("SEARCH", url, options)) if url else None
    return getattr(options, name)
