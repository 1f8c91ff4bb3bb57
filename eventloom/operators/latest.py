"""Deduplicate rows by key, using an ordering to choose which to keep."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import max_by, min_by, struct


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row for each key by ``order``, with nulls sorted first.

    Uses an aggregation rather than a window, so a hot key is reduced to one row per task before the
    shuffle. Rows that tie on ``order`` should be exact duplicates.
    """
    return _select_row_per_key(rows, keys, order, max_by)


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row for each key by ``order``; see :func:`last_per_key`."""
    return _select_row_per_key(rows, keys, order, min_by)


def latest_version_per_key(
    rows: DataFrame, keys: Sequence[str], version_col: str, order: Sequence[str] = ()
) -> DataFrame:
    """Return all rows of each key's latest version, ranked by ``order`` and then ``version_col``."""
    latest_df = rows.groupBy(*keys).agg(
        max_by(version_col, struct(*order, version_col)).alias(version_col)
    )
    return rows.join(latest_df, [*keys, version_col], "left_semi").select(*rows.columns)


def _select_row_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    agg_func: Callable[..., Column],
) -> DataFrame:
    value_cols = [name for name in rows.columns if name not in keys]
    deduped_df = rows.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order)).alias("_row")
    )
    return deduped_df.select(
        *(name if name in keys else f"_row.{name}" for name in rows.columns)
    )
