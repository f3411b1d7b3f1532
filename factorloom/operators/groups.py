"""Exact window calculations that stay distributed when a group is too large for one task.

A standard window sorts each group in a single task. ``GroupedRows`` first uses a hash sample to
detect oversized groups. The sampled rows of such a group become range boundaries that split it
into ordered slices. Each slice is windowed independently, then adjusted using a small table of
per-slice aggregates. The sample affects only the partitioning, not the results.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from factorloom.functions.numeric import as_column
from factorloom.operators.joins import join_lookup
from factorloom.settings import MAX_GROUP_ROWS
from factorloom.sources.scratch import materialize

# Expected number of sampled rows for a group at the per-task row limit.
_CUTS_PER_TASK = 8

# Limits the size of the broadcast boundaries and slice summaries. Above it, slices get larger.
_MAX_CUTS = 200_000


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation and the logic to merge its results across slices.

    ``within`` computes the local result in one slice. ``summary`` aggregates a slice, ``across``
    derives each slice's carry-over value from the group's summaries, and ``combine`` merges that
    value with a row's local result.
    """

    within: Callable[[WindowSpec], Column]
    summary: Column
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def rank() -> WindowMeasure:
    """Rank each row as one plus the number of rows that sort strictly before it."""
    return WindowMeasure(
        lambda w: F.rank().over(w).cast("long"), count("*"), _sum_preceding, _add
    )


def ties() -> WindowMeasure:
    """Count the rows with the same sort key, including the current row."""
    return WindowMeasure(
        lambda w: count("*").over(w.rangeBetween(Window.currentRow, Window.currentRow)),
        count("*"),
        lambda rows, _: when(_is_boundary_slice(), rows),
        lambda local, carried: coalesce(carried, local),
    )


def size() -> WindowMeasure:
    """Count the rows in the group."""
    return WindowMeasure(
        lambda w: count("*").over(_unbounded_frame(w)),
        count("*"),
        lambda rows, w: F.sum(rows).over(_unbounded_frame(w)),
        lambda local, carried: coalesce(carried, local),
    )


def running_sum(value: Column | str) -> WindowMeasure:
    """Sum a non-null value up to and including the current row. Sort keys must be unique."""
    return WindowMeasure(
        lambda w: F.sum(value).over(w.rowsBetween(Window.unboundedPreceding, 0)),
        F.sum(value),
        _sum_preceding,
        _add,
    )


def previous(value: Column | str) -> WindowMeasure:
    """Get a non-null value, such as a struct, from the previous row. Sort keys must be unique."""
    return WindowMeasure(
        lambda w: lag(value).over(w),
        max_by(value, "_key"),
        lambda last_value, w: lag(last_value).over(w),
        coalesce,
    )


def next_value(value: Column | str) -> WindowMeasure:
    """Get a non-null value, such as a struct, from the next row. Sort keys must be unique."""
    return WindowMeasure(
        lambda w: lead(value).over(w),
        min_by(value, "_key"),
        lambda first_value, w: lead(first_value).over(w),
        coalesce,
    )


@dataclass(frozen=True)
class GroupedRows:
    """Distinct rows grouped for window calculations, with no limit on group size.

    >>> GroupedRows.of(signals, ["date"]).ordered(["signal"], rank=rank(), n=size()).rows
    """

    rows: DataFrame
    by: list[str]
    slicer: _GroupSlicer | None

    @classmethod
    def of(
        cls, rows: DataFrame, by: Sequence[str], at_most: int | None = None
    ) -> GroupedRows:
        """Materialize ``rows`` and check for oversized groups.

        If ``at_most``, a known upper bound on group size, fits in one task, ``rows`` stays lazy.
        """
        if at_most is not None and at_most <= MAX_GROUP_ROWS.of(rows.sparkSession):
            return cls(rows, list(by), None)
        stored = materialize(rows)
        return cls(stored, list(by), _GroupSlicer.if_needed(stored, list(by)))

    def ordered(
        self, order_by: Sequence[Column | str], **measures: WindowMeasure
    ) -> GroupedRows:
        """Add a column for each measure, computed per group in ascending ``order_by`` order.

        The ordering and measures may reference only columns present when the rows were grouped.
        """
        if self.slicer is not None:
            return replace(
                self, rows=self.slicer.measure(self.rows, order_by, measures)
            )
        window = Window.partitionBy(*self.by).orderBy(*order_by)
        columns = {name: measure.within(window) for name, measure in measures.items()}
        return replace(self, rows=self.rows.withColumns(columns))

    def narrowed(self, rows: DataFrame) -> GroupedRows:
        """Regroup a subset of these rows, skipping the size check if no group was oversized."""
        return (
            replace(self, rows=rows)
            if self.slicer is None
            else GroupedRows.of(rows, self.by)
        )

    def with_totals(
        self, rows: DataFrame, *subgroup_cols: str, **aggregates: Column
    ) -> DataFrame:
        """Add per-group or per-subgroup aggregates to a subset of the grouped rows."""
        by = [*self.by, *subgroup_cols]
        if self.slicer is None:
            window = Window.partitionBy(*by)
            return rows.withColumns(
                {name: agg.over(window) for name, agg in aggregates.items()}
            )
        rows = materialize(rows)
        totals = rows.groupBy(*by).agg(
            *(agg.alias(name) for name, agg in aggregates.items())
        )
        return join_lookup(rows, totals, by)


@dataclass(frozen=True)
class _GroupSlicer:
    """Splits oversized groups of ``stored`` at boundaries hash-sampled from 1 in ``stride`` rows."""

    stored: DataFrame
    by: list[str]
    stride: int
    most_cuts: int

    @classmethod
    def if_needed(cls, stored: DataFrame, by: list[str]) -> _GroupSlicer | None:
        stride = math.ceil(MAX_GROUP_ROWS.of(stored.sparkSession) / _CUTS_PER_TASK)
        sample_sizes = (
            _sample_by_hash(stored, stride).groupBy(*by).agg(count("*").alias("_cuts"))
        )
        oversized_groups = sample_sizes.filter(col("_cuts") >= _CUTS_PER_TASK)
        total_cuts, max_group_cuts = oversized_groups.agg(
            F.sum("_cuts"), F.max("_cuts")
        ).first()
        if not total_cuts:
            return None
        return cls(
            stored, by, stride * math.ceil(total_cuts / _MAX_CUTS), max_group_cuts
        )

    def measure(
        self,
        rows: DataFrame,
        order_by: Sequence[Column | str],
        measures: dict[str, WindowMeasure],
    ) -> DataFrame:
        # Comparing a scalar is several times faster than comparing a single-field struct.
        key = struct(*order_by) if len(order_by) > 1 else as_column(order_by[0])
        boundaries = (
            _sample_by_hash(self.stored, self.stride)
            .groupBy(*self.by)
            .agg(sort_array(collect_list(key)).alias("_cuts"))
            .filter(F.size("_cuts") >= _CUTS_PER_TASK)
        )
        group_window = Window.partitionBy(*self.by).orderBy("_slice")
        carried = (
            self._locate(self.stored.join(broadcast(boundaries), self.by), key)
            .groupBy(*self.by, "_slice")
            .agg(*(measure.summary.alias(name) for name, measure in measures.items()))
            .withColumns(
                {f"_{n}": m.across(col(n), group_window) for n, m in measures.items()}
            )
            .drop(*measures)
        )
        slice_window = Window.partitionBy(*self.by, "_slice", "_salt").orderBy(
            *order_by
        )
        return (
            self._locate(rows.join(broadcast(boundaries), self.by, "left"), key)
            .withColumns(
                {
                    name: measure.within(slice_window)
                    for name, measure in measures.items()
                }
            )
            .join(broadcast(carried), [*self.by, "_slice"], "left")
            .select(
                *(name for name in rows.columns if name not in measures),
                *(
                    m.combine(col(n), col(f"_{n}")).alias(n)
                    for n, m in measures.items()
                ),
            )
        )

    def _locate(self, rows: DataFrame, key: Column) -> DataFrame:
        """Assign each row to a slice by binary search over its group's boundaries in ``_cuts``.

        Even slices lie between boundaries. Odd slices hold the rows equal to a boundary. Those rows
        all tie, so any number of them can be salted across tasks without affecting the order.
        """
        lower_bound = col("_below")
        rows = rows.withColumns({"_key": key, "_below": lit(0)})
        for bit in reversed(range(self.most_cuts.bit_length())):
            is_above = get("_cuts", lower_bound + (2**bit - 1)) < col("_key")
            rows = rows.withColumn(
                "_below", lower_bound + when(is_above, 2**bit).otherwise(0)
            )
        is_tied = coalesce(get("_cuts", lower_bound) == col("_key"), lit(False))
        salt = pmod(F.hash(*self.stored.columns), F.size("_cuts"))
        # Catalyst inlines the join key expression when pruning a join, which would double its size
        # at every search step. The explode prevents this: Catalyst does not inline past generators.
        return (
            rows.withColumn(
                "_slice", explode(array(lower_bound * 2 + is_tied.cast("int")))
            )
            .withColumn("_salt", when(_is_boundary_slice(), salt))
            .drop("_cuts", "_below")
        )


def _sample_by_hash(rows: DataFrame, stride: int) -> DataFrame:
    # Hashing the row contents keeps the sample deterministic across task retries.
    return rows.filter(xxhash64(*rows.columns) % stride == 0)


def _is_boundary_slice() -> Column:
    return col("_slice") % 2 == 1


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def _sum_preceding(value: Column, window: WindowSpec) -> Column:
    return F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1))


def _add(local: Column, carried: Column) -> Column:
    return local + coalesce(carried, lit(0))
