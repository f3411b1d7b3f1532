"""Apply user-defined pandas functions to sliding windows of trading dates.

This requires Python workers, so the built-in signals do not use it. It is intended for research
code that is easier to write against one window at a time.

Input windows are never shuffled or materialized individually. The panel is split into blocks of
about half a window of dates, each block is shuffled together with its lookback dates, and the
windows are sliced inside the task. Each row is therefore shuffled at most three times, regardless
of the width. Consecutive steps are fused into the same task, and another shuffle is only needed
when a step requires a different partitioning than the previous one.

When a step needs aggregates over whole windows, the preceding steps are recomputed and their output
is reduced to one row per window. The size of that table is bounded by the number of trading dates.
"""

from __future__ import annotations

import math
from bisect import bisect_left, bisect_right
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date
from functools import reduce
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pandas.arrays import ArrowExtensionArray
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    explode,
    lit,
    pmod,
    sequence,
    try_divide,
    xxhash64,
)
from pyspark.sql.types import StructType

from factorloom.functions.dates import within
from factorloom.functions.quantiles import DECILES
from factorloom.operators.calendar import Calendar
from factorloom.operators.deciles import has_enough_tickers
from factorloom.operators.joins import join_lookup
from factorloom.operators.rows import has_no_nulls
from factorloom.sources.local import create_local_dataframe
from factorloom.sources.schemas import BAR_KEY, DATE, INT, schema_of
from factorloom.sources.scratch import materialize, materialize_with_metrics

# Windows are always split for by-ticker steps, so that setting by_ticker incorrectly shows up even
# on small data. The number of parts grows to keep each one close to _PART_ROWS rows.
_LEAST_PARTS = 2
_PART_ROWS = 250_000

# Factor by which the number of windows grows on each attempt to find the latest result.
_SEARCH_GROWTH = 8

_WINDOWS = schema_of(_first_place=INT, window_start=DATE, window_end=DATE)


@dataclass(frozen=True)
class Transform:
    """A user-defined pandas step that receives one window's rows, sorted by ticker and date.

    ``schema`` declares the output columns to keep. ``totals`` are fixed-size aggregates that Spark
    computes over the whole window and passes in as extra columns. A step that needs no other data
    across tickers should set ``by_ticker``, which lets a window be partitioned by ticker across
    several calls. Otherwise, each call receives the whole window, and each task holds one and a
    half windows in memory. Steps are never called on an empty window.

    Like any task code, a step may be rerun, so it must be deterministic.
    """

    function: Callable[[pd.DataFrame], pd.DataFrame]
    schema: str
    totals: Mapping[str, Column] = field(default_factory=dict)
    by_ticker: bool = False


@dataclass(frozen=True)
class PortfolioBuilder:
    """A user-defined function that builds any number of portfolios from one window's rows.

    ``schema`` declares the portfolio columns to keep; ``weight`` is optional. See ``Transform``
    for ``totals`` and ``by_ticker``. With ``normalize``, the weights are treated as relative, and
    Spark scales each portfolio so that its absolute weights sum to 1.
    """

    function: Callable[[pd.DataFrame], Sequence[pd.DataFrame]]
    schema: str = "ticker string, weight double"
    totals: Mapping[str, Column] = field(default_factory=dict)
    by_ticker: bool = False
    normalize: bool = False


def window_rows(panel: DataFrame, width: int) -> DataFrame:
    """Explode each row into every full window of ``width`` trading dates that contains it."""
    _validate_width(width)
    return _explode_into_windows(panel, Calendar.of(panel), width)


@dataclass(frozen=True)
class SlidingWindows:
    """Sliding windows over a ``source``, with pending ``fused`` steps that run in a single task.

    ``is_due`` marks a minimum-size filter that is deferred until it is known whether the next step
    receives whole windows.
    """

    source: _PanelWindows | _ComputedWindows
    fused: tuple[_BoundStep, ...] = ()
    is_due: bool = False

    @classmethod
    def over(cls, panel: DataFrame, width: int, **sums: Column) -> SlidingWindows:
        """Materialize a panel (one row per ticker and date) and define windows of ``width`` dates.

        ``sums`` are aggregates that are additive across dates, such as ``sum`` and ``count``. Each
        row gets their values for its window. Unlike a step's ``totals``, they read each row once.
        """
        _validate_width(width)
        return cls(_PanelWindows.of(materialize(panel), width, sums))

    @property
    def rows(self) -> DataFrame:
        """The rows of all windows after applying the current steps, keyed by ``window_end``."""
        source = self._screened().source
        return source.run(self.fused) if self.fused else source.rows()

    @property
    def is_large(self) -> bool:
        """Whether a window may be too large for one task, so steps should prefer ``by_ticker``."""
        return _parts(self.source.size) > _LEAST_PARTS

    def ending_in(self, start: date | None, end: date | None = None) -> SlidingWindows:
        """Filter to windows that end within an inclusive date range. ``None`` means unbounded.

        The windows still look back before ``start``, but dates outside them are not shuffled or
        passed to a step. Call this first, since totals and stored steps are computed eagerly.
        """
        return replace(self, source=self.source.ending_in(start, end))

    def transform(self, *steps: Transform) -> SlidingWindows:
        """Apply the steps in order to every window. Their totals are computed eagerly.

        Each step is fused with the preceding steps, unless it needs a whole window and they are
        partitioned by ticker.
        """
        return reduce(SlidingWindows._then, steps, self)

    def without_thin_windows(self) -> SlidingWindows:
        """Filter to windows with more than ten rows that contain no nulls.

        This adds no cost before the first step, or next to a step that receives whole windows.
        Otherwise, counting the rows takes an extra aggregation, as ``totals`` do.
        """
        if self.fused and not self._is_divided():
            return self.transform(
                Transform(_empty_if_too_small, self.fused[-1].step.schema)
            )
        if not self.fused and isinstance(self.source, _PanelWindows):
            return SlidingWindows(self.source.screened())
        return replace(self, is_due=True)

    def stored(self) -> SlidingWindows:
        """Materialize the output of the pending steps so that later totals do not recompute it.

        This is worthwhile after an expensive step that returns few rows, such as a per-ticker fit.
        """
        return self._computed(store=True) if self.fused else self

    def portfolios(self, builder: PortfolioBuilder) -> DataFrame:
        """Run a builder on every window. ``portfolio_id`` is the index in the list it returns."""
        build = builder.function

        def concat_portfolios(window: pd.DataFrame) -> pd.DataFrame:
            tables = {
                index: table for index, table in enumerate(build(window)) if len(table)
            }
            if not tables:
                return pd.DataFrame()
            combined = pd.concat(tables)
            return combined.assign(portfolio_id=combined.index.get_level_values(0))

        schema = f"portfolio_id int, {builder.schema}"
        weights = self.transform(
            Transform(concat_portfolios, schema, builder.totals, builder.by_ticker)
        ).rows
        if not builder.normalize:
            return weights
        portfolio_key = ["window_end", "portfolio_id"]
        weights = materialize(weights)
        gross_exposure = weights.groupBy(*portfolio_key).agg(
            F.sum(F.abs("weight")).alias("gross")
        )
        joined = join_lookup(weights, gross_exposure, portfolio_key)
        return joined.withColumn("weight", try_divide("weight", "gross")).drop("gross")

    def latest(self, pipeline: Callable[[SlidingWindows], DataFrame]) -> DataFrame:
        """Return the output of ``pipeline`` for the latest window with a non-empty result.

        This gives a strategy's current holdings without computing its history. The search starts at
        the last window and moves backward in growing batches, never computing a window twice.
        """
        remaining_ends, batch_size = self.source.ends, 1
        while True:
            remaining_ends, batch_ends = (
                remaining_ends[:-batch_size],
                remaining_ends[-batch_size:],
            )
            windows = (
                self.ending_in(batch_ends[0], batch_ends[-1]) if batch_ends else self
            )
            rows, (latest_end,) = materialize_with_metrics(
                pipeline(windows), F.max("window_end")
            )
            if latest_end is not None or not remaining_ends:
                return rows.where(within("window_end", latest_end))
            batch_size *= _SEARCH_GROWTH

    def _then(self, step: Transform) -> SlidingWindows:
        if self._is_divided() and not step.by_ticker:
            return self._computed(store=bool(step.totals))._then(step)
        if self.is_due and not (step.by_ticker or step.totals):
            size_filter = Transform(_empty_if_too_small, self.source.schema)
            return SlidingWindows(self.source).transform(size_filter, step)
        windows, totals = self._screened(), {}
        if step.totals:
            agg_exprs = (expr.alias(name) for name, expr in step.totals.items())
            totals = _collect_values_by_window(
                windows.rows.groupBy("window_end").agg(*agg_exprs).toArrow()
            )
        return replace(windows, fused=(*windows.fused, _BoundStep(step, totals)))

    def _is_divided(self) -> bool:
        return bool(self.fused) and self.fused[0].step.by_ticker

    def _computed(self, store: bool) -> SlidingWindows:
        rows = self.source.run(self.fused)
        schema = self.fused[-1].step.schema
        rows = materialize(rows) if store else rows
        results = _ComputedWindows(
            rows, schema, self.source.size, self.source.breadth, self.source.ends
        )
        return SlidingWindows(results, is_due=self.is_due)

    def _screened(self) -> SlidingWindows:
        """Apply any deferred size filter by counting complete rows and dropping small windows."""
        if not self.is_due:
            return self
        rows = replace(self, is_due=False).rows
        row_counts = rows.where(has_no_nulls(rows)).groupBy("window_end").count()
        valid_ends = (
            row_counts.where(has_enough_tickers(col("count")))
            .select("window_end")
            .toArrow()
        )
        return SlidingWindows(self.source.only(valid_ends), self.fused)


@dataclass(frozen=True)
class _BoundStep:
    """A ``step`` with its precomputed ``totals`` for each window."""

    step: Transform
    totals: Mapping[date, dict]


@dataclass(frozen=True)
class _PanelWindows:
    """Windows defined lazily over a materialized panel.

    ``windows`` has one row per window, so its size is bounded by the calendar. It holds
    ``window_end``, the minimum-size flag ``_is_broad``, and any values to add as extra columns.
    """

    stored: DataFrame
    calendar: Calendar
    width: int
    windows: pa.Table

    @classmethod
    def of(
        cls, stored: DataFrame, width: int, sums: Mapping[str, Column]
    ) -> _PanelWindows:
        """Build the calendar and the window metadata from a single aggregation by date."""
        sums = {"_complete": count_if(has_no_nulls(stored)), **sums}
        window_spec = Window.orderBy("window_end").rowsBetween(1 - width, 0)
        date_stats = (
            stored.where("date IS NOT NULL")
            .groupBy(col("date").alias("window_end"))
            .agg(
                F.count("*").alias("_rows"),
                *(expr.alias(name) for name, expr in sums.items()),
            )
            .withColumns({name: F.sum(name).over(window_spec) for name in sums})
            .withColumn("_is_broad", has_enough_tickers(col("_complete")))
            .toArrow()
            .sort_by("window_end")
        )
        calendar = Calendar(
            date_stats["window_end"].to_pylist(),
            max([0, *date_stats["_rows"].to_pylist()]),
        )
        return cls(
            stored,
            calendar,
            width,
            date_stats.drop_columns(["_rows", "_complete"])[width - 1 :],
        )

    @property
    def breadth(self) -> int:
        return self.calendar.breadth

    @property
    def size(self) -> int:
        """The maximum number of rows in a window."""
        return self.width * self.calendar.breadth

    @property
    def ends(self) -> list[date]:
        return self.windows["window_end"].to_pylist()

    def ending_in(self, start: date | None, end: date | None) -> _PanelWindows:
        """Restrict the calendar and panel to the dates covered by windows ending in the range."""
        min_end = start or date.min
        max_end = end or date.max
        dates = self.calendar.dates
        start_index = max(0, bisect_left(dates, min_end) - (self.width - 1))
        dates = dates[start_index : bisect_right(dates, max_end)]
        stored = self.stored.where(within("date", min(dates, default=None), end))
        in_range = (pc.field("window_end") >= min_end) & (
            pc.field("window_end") <= max_end
        )
        calendar = replace(self.calendar, dates=dates)
        return _PanelWindows(
            stored, calendar, self.width, self.windows.filter(in_range)
        )

    def rows(self) -> DataFrame:
        rows = _explode_into_windows(self.stored, self.calendar, self.width).drop(
            "window_start"
        )
        windows = self.stored.sparkSession.createDataFrame(self.windows).drop(
            "_is_broad"
        )
        return rows.join(broadcast(windows), "window_end")

    def screened(self) -> _PanelWindows:
        return replace(self, windows=self.windows.filter(self.windows["_is_broad"]))

    def only(self, window_ends: pa.Table) -> _PanelWindows:
        return replace(
            self,
            windows=self.windows.filter(pc.field("window_end").isin(window_ends[0])),
        )

    def run(self, bound_steps: Sequence[_BoundStep]) -> DataFrame:
        """Shuffle rows into blocks of ``stride`` windows and apply the steps to each window."""
        width = self.width
        stride = max(1, self.width // 2)
        apply_steps = _compose_steps(bound_steps)
        parts = _parts(self.size) if bound_steps[0].step.by_ticker else 1
        ends = self.calendar.dates[width - 1 :]
        sums = _collect_values_by_window(self.windows.drop_columns("_is_broad"))

        def process_block(
            key: tuple[int], batches: Iterator[pd.DataFrame]
        ) -> Iterator[pd.DataFrame]:
            block = _sort_by_ticker_and_date(pd.concat(batches).drop(columns="_task"))
            date_indices = block.pop("_place").to_numpy()
            block_start = key[0] // parts * stride
            for offset, end in enumerate(
                ends[block_start : block_start + stride], block_start
            ):
                if end in sums:
                    in_window = (date_indices > offset) & (
                        date_indices <= offset + width
                    )
                    window = block.take(np.flatnonzero(in_window))
                    window.index = pd.RangeIndex(len(window))
                    yield apply_steps(
                        window.assign(**sums[end]) if sums[end] else window, end
                    )

        n_blocks = max(1, math.ceil(len(ends) / stride))
        block_ids = sequence(
            F.expr(f"greatest(_place - {width}, 0) div {stride}"),
            F.expr(f"least((_place - 1) div {stride}, {n_blocks - 1})"),
        )
        task_id = (col("_task") * parts + _part(parts)).cast("int")
        exploded = self.calendar.index(self.stored, "_place").withColumn(
            "_task", explode(block_ids)
        )
        # Adaptive query execution sizes partitions by bytes, which underestimates the compute cost.
        n_rows = n_blocks * (stride + width - 1) * self.calendar.breadth
        n_partitions = _choose_num_partitions(self.stored, n_blocks * parts, n_rows)
        partitioned = exploded.withColumn("_task", task_id).repartitionById(
            n_partitions, "_task"
        )
        return partitioned.groupBy("_task").applyInPandas(
            process_block, _result_schema(bound_steps)
        )


@dataclass(frozen=True)
class _ComputedWindows:
    """The output of earlier steps: ``computed`` holds ``window_end`` and the ``schema`` columns.

    ``ends`` lists the end dates of the processed windows, some of which may now be empty. Before
    the steps ran, each window had at most ``size`` rows in total and ``breadth`` rows per date.
    """

    computed: DataFrame
    schema: str
    size: int
    breadth: int
    ends: list[date]

    def ending_in(self, start: date | None, end: date | None) -> _ComputedWindows:
        rows = self.computed.where(within("window_end", start, end))
        ends = [
            day for day in self.ends if (start or date.min) <= day <= (end or date.max)
        ]
        return replace(self, computed=rows, ends=ends)

    def rows(self) -> DataFrame:
        return self.computed

    def only(self, window_ends: pa.Table) -> _ComputedWindows:
        ends = broadcast(self.computed.sparkSession.createDataFrame(window_ends))
        return replace(
            self, computed=self.computed.join(ends, "window_end", "left_semi")
        )

    def run(self, bound_steps: Sequence[_BoundStep]) -> DataFrame:
        apply_steps = _compose_steps(bound_steps)

        def process_window(key: tuple, window: pd.DataFrame) -> pd.DataFrame:
            return apply_steps(
                _sort_by_ticker_and_date(window.drop(columns=["window_end", "_part"])),
                key[0],
            )

        parts = _parts(self.size) if bound_steps[0].step.by_ticker else 1
        # Results compress so well that partitions sized by bytes would hold millions of rows.
        # Most steps return one row per ticker. For those that return more, the extra partitions
        # are capped by the session's shuffle partition setting.
        min_partitions, max_partitions = (
            _choose_num_partitions(
                self.computed, len(self.ends) * parts, len(self.ends) * n_rows
            )
            for n_rows in (self.breadth, self.size)
        )
        shuffle_partitions = int(
            self.computed.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        n_partitions = max(min_partitions, min(max_partitions, shuffle_partitions))
        group_key = ["window_end", "_part"] if parts > 1 else ["window_end"]
        partitioned = self.computed.withColumn("_part", _part(parts)).repartition(
            n_partitions, *group_key
        )
        return partitioned.groupBy(*group_key).applyInPandas(
            process_window, _result_schema(bound_steps)
        )


def _compose_steps(
    bound_steps: Sequence[_BoundStep],
) -> Callable[[pd.DataFrame, date], pd.DataFrame]:
    """Compose the steps into one function that takes a sorted window and its end date."""
    steps = [
        (
            bound_step.step.function,
            bound_step.totals,
            StructType.fromDDL(bound_step.step.schema).names,
        )
        for bound_step in bound_steps
    ]

    def apply_steps(table: pd.DataFrame, end: date) -> pd.DataFrame:
        for index, (function, totals, columns) in enumerate(steps):
            try:
                if len(table):
                    table = _sort_by_ticker_and_date(table) if index else table
                    table = function(
                        _with_constants(table, totals[end]) if totals else table
                    )
                if not len(table):
                    return pd.DataFrame()
                table = table if list(table.columns) == columns else table[columns]
            except Exception as error:
                error.add_note(
                    f"in the step that returns {columns}, on the window ending {end}"
                )
                raise
        # Use an Arrow array, since Python date objects would be converted for Spark one by one.
        return _with_columns(
            table, window_end=ArrowExtensionArray(pa.repeat(end, len(table)))
        )

    return apply_steps


def _result_schema(bound_steps: Sequence[_BoundStep]) -> str:
    return f"window_end date, {bound_steps[-1].step.schema}"


def _collect_values_by_window(windows: pa.Table) -> dict[date, dict]:
    return {
        row.pop("window_end"): row for row in windows.to_pandas().to_dict("records")
    }


def _with_constants(table: pd.DataFrame, values: Mapping[str, object]) -> pd.DataFrame:
    """Add constant columns, repeating non-scalars so pandas does not assign them element-wise."""
    is_scalar = pd.api.types.is_scalar
    return _with_columns(
        table,
        **{name: v if is_scalar(v) else [v] * len(table) for name, v in values.items()},
    )


def _with_columns(table: pd.DataFrame, /, **columns: object) -> pd.DataFrame:
    """Add columns like ``assign``, but without copying the existing ones."""
    table = table.copy(deep=False)
    for name, values in columns.items():
        table[name] = values
    return table


def _sort_by_ticker_and_date(table: pd.DataFrame) -> pd.DataFrame:
    """Return a copy sorted by ticker and date. Most steps preserve the order, so check it first."""
    sort_columns = [name for name in BAR_KEY if name in table.columns]
    table = table.reset_index(drop=True)
    return (
        table
        if _is_sorted(table, sort_columns)
        else table.sort_values(sort_columns, ignore_index=True)
    )


def _is_sorted(table: pd.DataFrame, sort_columns: Sequence[str]) -> bool:
    """Check for ascending order on object columns. Nulls and other dtypes count as unsorted."""
    is_tied = True
    for name in sort_columns:
        if table[name].dtype != object:
            return False
        values = table[name].to_numpy()
        try:
            differs = values[:-1] != values[1:]
            boundaries = np.flatnonzero(is_tied & differs)
            if not (values[boundaries] < values[boundaries + 1]).all():
                return False
        except TypeError:
            return False
        is_tied = is_tied & ~differs
    return True


def _empty_if_too_small(window: pd.DataFrame) -> pd.DataFrame:
    return window if window.notna().all(axis=1).sum() > DECILES else window[:0]


def _parts(window_size: int) -> int:
    """Return the number of parts to split a window into for a by-ticker step."""
    return max(_LEAST_PARTS, math.ceil(window_size / _PART_ROWS))


def _choose_num_partitions(rows: DataFrame, n_groups: int, n_rows: int) -> int:
    """Choose enough partitions to use every core and keep each small, capped at ``n_groups``."""
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(1, min(n_groups, max(n_cores, math.ceil(n_rows / _PART_ROWS))))


def _part(parts: int) -> Column:
    return pmod(xxhash64("ticker"), lit(parts)) if parts > 1 else lit(0)


def _validate_width(width: int) -> None:
    if width < 1:
        raise ValueError(f"a window must span at least one date, not {width}")


def _explode_into_windows(
    panel: DataFrame, calendar: Calendar, width: int
) -> DataFrame:
    windows = zip(count(1), calendar.dates, calendar.dates[width - 1 :])
    start_indices = sequence(col("_place") - (width - 1), "_place")
    return (
        calendar.index(panel, "_place")
        .withColumn("_first_place", explode(start_indices))
        .join(
            broadcast(create_local_dataframe(panel.sparkSession, windows, _WINDOWS)),
            "_first_place",
        )
        .select("window_start", "window_end", *panel.columns)
    )
