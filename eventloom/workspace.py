"""Folders for intermediate and final results.

All data is stored under ``spark.checkpoint.dir``, which is shared by all executors, so written
data survives executor loss.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if

from eventloom.filesystem import SharedPath

_scratch_folders: dict[str, str] = {}
_scoped_paths: ContextVar[list[SharedPath] | None] = ContextVar(
    "made_in_scope", default=None
)


@cache
def _get_local_folder() -> str:
    return tempfile.mkdtemp(prefix="eventloom-")


def get_shared_folder(spark: SparkSession) -> str:
    """Return the cluster's shared folder. Falls back to a temporary folder in local mode only."""
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if spark.sparkContext.master.split("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_folder()


def resolve_output_folder(spark: SparkSession, target: str | None) -> str:
    """Return the job's output folder: ``target`` if given, otherwise a new shared folder."""
    return (
        target.rstrip("/")
        if target
        else f"{get_shared_folder(spark)}/output-{uuid4().hex}"
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Return a new shared path, deleted when the :func:`scratch_scope` or the application exits."""
    root = get_shared_folder(spark)
    if root not in _scratch_folders:
        scratch_folder = SharedPath(spark, f"{root}/scratch-{uuid4().hex}")
        scratch_folder.create_until_exit()
        _scratch_folders[root] = scratch_folder.location
    path = f"{_scratch_folders[root]}/{uuid4().hex}"
    if (tracked_paths := _scoped_paths.get()) is not None:
        tracked_paths.append(SharedPath(spark, path))
    return path


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to Parquet at a :func:`new_scratch_path` and read it back.

    This truncates the lineage and enables column pruning in later scans.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_and_count(df: DataFrame, flag_col: str) -> tuple[DataFrame, int]:
    """Run :func:`materialize` and count the rows where ``flag_col`` is true in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, count_if(flag_col).alias("flagged"))
    )
    return materialized_df, observation.get["flagged"]


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete this scope's scratch tables on exit so they do not accumulate in a streaming job."""
    tracked_paths: list[SharedPath] = []
    token = _scoped_paths.set(tracked_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in tracked_paths:
            path.remove()
