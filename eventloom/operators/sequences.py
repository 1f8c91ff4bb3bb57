"""Running values over ordered groups of any size.

A window function sorts a whole group in one task. Here a hot group is first cut into consecutive
ranges of its order. Each range gets its own window, and a summary of one row per range carries the
running value across the cuts. The result is exactly that of one window over the whole group,
wherever the cuts fall. All other groups keep the plain window, so cutting costs only the hot rows.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    expr,
    get,
    greatest,
    lag,
    least,
    lit,
    max_by,
    min_by,
    sort_array,
    struct,
    when,
)

from eventloom.operators.skew import (
    HotKey,
    build_hot_key_table,
    find_hot_keys,
    with_hot_key_columns,
)
from eventloom.workspace import materialize, materialize_and_count

_SAMPLES_PER_RANGE = 20
_AGGREGATES = {"sum": F.sum, "min": F.min, "max": F.max}

AggregateKind = Literal["sum", "min", "max", "nearest"]


@dataclass(frozen=True)
class RunningAggregate:
    """A value folded over the rows before a row, the rows after it, or its whole group.

    Nulls are skipped. A sum over nothing is 0; any other fold over nothing is null.
    """

    fold: AggregateKind
    reach: Literal["before", "after", "overall"]
    value: Column | str

    def over(self, name: str, keys: Sequence[str], order: Sequence[str]) -> Column:
        """The fold of column ``name`` as a window function."""
        group = Window.partitionBy(*keys)
        if self.fold == "nearest":
            neighbour = "lag" if self.reach == "before" else "lead"
            return expr(f"{neighbour}({name}) IGNORE NULLS").over(group.orderBy(*order))
        if self.reach != "overall":
            # A frame that runs to the end is computed anew for each row; a reversed sort is not.
            direction = asc if self.reach == "before" else desc
            group = group.orderBy(*map(direction, order)).rowsBetween(
                Window.unboundedPreceding, -1
            )
        return _AGGREGATES[self.fold](name).over(group)

    def summary(self, name: str, order: Sequence[str]) -> Column:
        """What a whole range passes on to the other ranges, as an aggregate."""
        if self.fold != "nearest":
            return _AGGREGATES[self.fold](name)
        outermost = max_by if self.reach == "before" else min_by
        return outermost(name, when(col(name).isNotNull(), struct(*order)))

    def combine(self, own_range: Column, carried: Column | None) -> Column:
        """The fold within a row's own range, joined with that over the summaries of ranges."""
        if carried is None:
            folded = own_range
        elif self.reach == "overall":
            folded = coalesce(carried, own_range)
        elif self.fold == "sum":
            folded = coalesce(own_range + carried, own_range, carried)
        else:
            choose = {"min": least, "max": greatest, "nearest": coalesce}[self.fold]
            folded = choose(own_range, carried)
        return coalesce(folded, lit(0)) if self.fold == "sum" else folded


def before(fold: AggregateKind, value: Column | str) -> RunningAggregate:
    """The sum, least or greatest value among the earlier rows."""
    return RunningAggregate(fold, "before", value)


def after(fold: AggregateKind, value: Column | str) -> RunningAggregate:
    """The sum, least or greatest value among the later rows."""
    return RunningAggregate(fold, "after", value)


def overall(fold: AggregateKind, value: Column | str) -> RunningAggregate:
    """The sum, least or greatest value of the whole group."""
    return RunningAggregate(fold, "overall", value)


def previous(value: Column | str) -> RunningAggregate:
    """The nearest non-null value among the earlier rows."""
    return RunningAggregate("nearest", "before", value)


def following(value: Column | str) -> RunningAggregate:
    """The nearest non-null value among the later rows."""
    return RunningAggregate("nearest", "after", value)


@dataclass(frozen=True)
class Sequences:
    """Rows grouped by ``keys`` and ordered by ``order``, with hot groups cut into ranges.

    Calls to :meth:`running` can be chained. For the groups that are not hot, they share a shuffle::

        Sequences.of(events, ["bpi_id"], ["event_ms"]).running(last=previous("event_ms")).rows
    """

    keys: tuple[str, ...]
    order: tuple[str, ...]
    _whole: DataFrame
    _cut: DataFrame | None

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        keys: Sequence[str],
        order: Sequence[str],
        distinct: bool = False,
    ) -> Sequences:
        """Measure the groups of ``rows`` and cut the hot ones.

        ``rows`` is read more than once, so materialize it first if it is costly to compute. With
        ``distinct``, rows that are equal in keys and order count once.
        """
        whole, cut = rows, None
        if hot := find_hot_keys(rows, keys):
            cuts, has_mass_of_copies = _choose_range_boundaries(rows, keys, order, hot)
            whole, cut = _split_into_ranges(
                rows, keys, order, cuts, max(key.pieces for key in hot)
            )
            if distinct and has_mass_of_copies:
                # No cut can part copies, so these have to be merged before they are shuffled.
                cut = cut.dropDuplicates([*keys, *order])
            elif distinct:
                cut = _drop_adjacent_duplicates(cut, [*keys, "_range"], order)
        if distinct:
            whole = _drop_adjacent_duplicates(whole, keys, order)
        return cls(tuple(keys), tuple(order), whole, cut)

    @property
    def is_cut(self) -> bool:
        return self._cut is not None

    @property
    def rows(self) -> DataFrame:
        return self.within_groups(lambda rows: rows)

    def within_groups(self, step: Callable[[DataFrame], DataFrame]) -> DataFrame:
        """The result of ``step(rows)``, for a step that never combines rows of different groups.

        A group that is not cut lies in one task already, so aggregating it takes no new shuffle.
        """
        whole = step(self._whole)
        return (
            whole.unionByName(step(self._cut.drop("_range"))) if self.is_cut else whole
        )

    def where(self, condition: Column | str) -> Sequences:
        """Keep only some rows. Running values that were added before still count the others."""
        cut = self._cut.where(condition) if self.is_cut else None
        return replace(self, _whole=self._whole.where(condition), _cut=cut)

    def running(self, **columns: RunningAggregate) -> Sequences:
        """Add one column per running value."""
        inputs = {
            name: col(spec.value) if isinstance(spec.value, str) else spec.value
            for name, spec in columns.items()
        }

        def folded(rows: DataFrame, in_ranges: bool) -> DataFrame:
            rows = rows.withColumns(inputs)
            names = rows.columns
            window_keys = self.keys
            if in_ranges:
                # The rows are needed twice, for the summaries and for the windows.
                rows = self._with_carried(materialize(rows), columns)
                window_keys = (*self.keys, "_range")
            results = {
                name: spec.combine(
                    spec.over(name, window_keys, self.order),
                    col(f"_carried_{name}") if in_ranges else None,
                )
                for name, spec in columns.items()
            }
            return rows.withColumns(results).select(*names)

        cut = folded(self._cut, in_ranges=True) if self.is_cut else None
        return replace(self, _whole=folded(self._whole, in_ranges=False), _cut=cut)

    def _with_carried(
        self, rows: DataFrame, columns: dict[str, RunningAggregate]
    ) -> DataFrame:
        """Give each row of a hot group what the group's other ranges add to its running values.

        The broadcast table has one row per range, and ``hot_keys`` bounds the number of ranges.
        """
        place = struct(*self.keys, "_range")
        carried = (
            rows.groupBy(*self.keys, "_range")
            .agg(
                *(
                    spec.summary(name, self.order).alias(name)
                    for name, spec in columns.items()
                )
            )
            .select(
                place.alias("_place"),
                *(
                    spec.over(name, self.keys, ["_range"]).alias(f"_carried_{name}")
                    for name, spec in columns.items()
                ),
            )
        )
        placed = rows.withColumn("_place", place)
        return placed.join(broadcast(carried), "_place", "left")


def _drop_adjacent_duplicates(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Drop copies where the sort that is needed anyway has put them side by side."""
    position = struct(*order)
    before_it = lag(position).over(Window.partitionBy(*keys).orderBy(*order))
    compared = rows.withColumn("_is_copy", position.eqNullSafe(before_it))
    return compared.where("NOT _is_copy").drop("_is_copy")


def _choose_range_boundaries(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], hot: Sequence[HotKey]
) -> tuple[DataFrame, bool]:
    """The sorted positions at which each hot key's ranges begin, and whether copies fill a range.

    The positions are quantiles of a small sample of the whole order, so a burst within one
    millisecond is cut as evenly as steady traffic. The sample decides only where the cuts fall.
    """
    plan = build_hot_key_table(
        rows.sparkSession,
        hot,
        _pieces=[key.pieces for key in hot],
        _rate=[key.pieces * _SAMPLES_PER_RANGE / key.rows for key in hot],
    )
    quantiles = """
        transform(sequence(1, _pieces - 1), n -> _sample[int(n * size(_sample) DIV _pieces)])
    """
    crowded = f"size(filter(_sample, (it, n) -> it = get(_sample, n + {_SAMPLES_PER_RANGE}))) > 0"
    cuts, crowded_keys = materialize_and_count(
        with_hot_key_columns(rows, keys, plan)
        .where("_rate IS NOT NULL AND rand(0) < _rate")
        .groupBy("_key_hash", "_pieces")
        .agg(sort_array(collect_list(struct(*order))).alias("_sample"))
        .selectExpr("_key_hash", f"{quantiles} AS _cuts", f"{crowded} AS _crowded"),
        "_crowded",
    )
    return cuts.drop("_crowded"), crowded_keys > 0


def _split_into_ranges(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cuts: DataFrame,
    most_ranges: int,
) -> tuple[DataFrame, DataFrame]:
    """The rows of the groups without cuts, and those of the others with their ``_range``.

    That is the number of cuts at or before a row, found by a binary search in columns.
    """
    joined = with_hot_key_columns(rows, keys, cuts)
    searched = joined.where("_cuts IS NOT NULL").withColumn("_range", lit(0))
    so_far = col("_range")
    position = struct(*order)
    for power in reversed(range((most_ranges - 1).bit_length())):
        step = 1 << power
        passed = get("_cuts", so_far + (step - 1)) <= position
        searched = searched.withColumn(
            "_range", so_far + when(passed, step).otherwise(0)
        )
    whole = joined.where("_cuts IS NULL").select(*rows.columns)
    return whole, searched.select(*rows.columns, "_range")
