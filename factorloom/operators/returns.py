"""Per-ticker simple returns."""

from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    date_sub,
    last,
    max_by,
    struct,
    try_divide,
    when,
)

from factorloom.frequency import Frequency
from factorloom.functions.dates import date_literal, within
from factorloom.functions.numeric import finite, is_finite
from factorloom.sources.dataset import BarSource
from factorloom.sources.schemas import BAR_KEY


def ticker_window() -> WindowSpec:
    """Partition by ticker and order by date. With unique dates, the calendar bounds the size."""
    return Window.partitionBy("ticker").orderBy("date")


def distinct_bars(bars: DataFrame) -> DataFrame:
    """Deduplicate bars by key. Map-side aggregation reduces duplicates before the shuffle."""
    return bars.dropDuplicates(BAR_KEY)


def distinct_histories(bars: DataFrame) -> DataFrame:
    """Deduplicate like ``distinct_bars``, reusing the ticker shuffle that returns and signals need.

    Duplicates are reduced map-side into a set per ticker. Spark cannot prune this step, so use it
    for narrow bars that are read once, not for bars that are also used to build a calendar.
    """
    value_cols = [name for name in bars.columns if name not in BAR_KEY]
    grouped = bars.groupBy("ticker").agg(
        collect_set(struct("date", *value_cols)).alias("bars")
    )
    dedup_expr = """
        CASE WHEN size(array_distinct(bars.date)) = size(bars) THEN bars
        ELSE transform(array_distinct(bars.date), day -> filter(bars, bar -> bar.date <=> day)[0])
        END"""
    return grouped.selectExpr("ticker", f"inline({dedup_expr})")


def with_returns(bars: DataFrame) -> DataFrame:
    """Add ``ret`` and ``base_date`` to bars that have one row per ticker and date.

    ``ret`` is the return since the ticker's previous close, across any gap. Null and non-finite
    closes are forward-filled, so closes 100, null, 110 give null, 0, 0.1. ``ret`` is null if the
    previous close is missing or zero. ``base_date`` is the date that previous close was observed.
    """
    preceding_window = ticker_window().rowsBetween(Window.unboundedPreceding, -1)
    bars_with_base = bars.withColumns(
        {
            "_base": last(finite("close"), ignorenulls=True).over(preceding_window),
            "base_date": F.max(when(is_finite("close"), col("date"))).over(
                preceding_window
            ),
        }
    )
    ret = try_divide(coalesce(finite("close"), col("_base")), col("_base")) - 1
    return bars_with_base.select(*bars.columns, ret.alias("ret"), "base_date")


def return_panel(bars: DataFrame, read_once: bool = False) -> DataFrame:
    """Build the narrow input panel for signals: ``ticker``, ``date``, ``ret`` and ``base_date``.

    Set ``read_once`` to save a shuffle if the panel is read only once; see ``distinct_histories``.
    """
    deduplicate = distinct_histories if read_once else distinct_bars
    return with_returns(deduplicate(bars.select(*BAR_KEY, "close"))).drop("close")


def return_panel_since(
    bars: DataFrame, start: date, read_once: bool = False
) -> DataFrame:
    """Compute ``return_panel(bars)`` from ``start`` onward without shuffling the earlier history.

    Earlier bars contribute only each ticker's last finite close, whose ``base_date`` is reported as
    the day before ``start``.
    """
    prior_closes = (
        bars.filter(~within("date", start) & is_finite("close"))
        .groupBy("ticker")
        .agg(max_by("close", "date").alias("close"))
        .withColumn("date", date_sub(date_literal(start), 1))
    )
    recent_closes = bars.filter(within("date", start)).select(*BAR_KEY, "close")
    panel = return_panel(recent_closes.unionByName(prior_closes), read_once)
    return panel.filter(within("date", start))


def load_returns(
    source: BarSource, frequency: Frequency | str, start: date, end: date | None = None
) -> DataFrame:
    """Load the stored bars for a date range and add ``ret``. Read-only; never triggers ingestion.

    The date filter is applied first, so each ticker's first row in the range has a null return.
    """
    return with_returns(distinct_bars(source.bars(frequency, start, end))).drop(
        "base_date"
    )
