"""Running numpy and Arrow code in tasks, a bounded number of bytes at a time."""

import pickle
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

ARROW_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_ARROW_BATCH_BYTES = 2 * 1024 * 1024


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Have Spark hand rows to Python in small batches, unless the session names a size itself."""
    if spark.conf.get(ARROW_BATCH_BYTES, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES, str(DEFAULT_ARROW_BATCH_BYTES))


def share(spark: SparkSession, model: Any) -> Broadcast:
    """Broadcast a model of bounded size. A worker keeps it, with its caches, from task to task."""
    return spark.sparkContext.broadcast(_ModelPickleWrapper(model))


def batch_function(
    spark: SparkSession, function: Callable[..., pa.Array], result: pa.DataType
) -> Callable[..., Column]:
    """Turn a function of Arrow arrays, such as a method of a model, into a function of columns."""
    limit_arrow_batch_size(spark)
    shared = share(spark, function)

    def call(*columns: pa.Array) -> pa.Array:
        return shared.value(*columns)

    call.__name__ = function.__name__
    # Marked this way, the call is not copied into each filter and column that uses its result.
    return arrow_udf(call, from_arrow_type(result)).asNondeterministic()


class _ModelPickleWrapper:
    """Unpickles as the model itself. A broadcast alone would only name the model's class."""

    def __init__(self, model: Any):
        self._model = model

    def __reduce__(self) -> tuple:
        return pickle.loads, (cloudpickle.dumps(self._model),)
