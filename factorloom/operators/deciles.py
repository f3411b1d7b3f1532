"""Sorting each date's tickers into ten bins by a signal.

A cross-section that is too large for one task is sorted in slices. To find out whether there is
one, the signals are stored and sampled. A caller can save that by passing ``breadth``, a bound on
the size of a cross-section, such as ``breadth_of`` the panel.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, count_if, when

from factorloom.functions.quantiles import (
    BOTTOM_BIN,
    DECILES,
    TOP_BIN,
    breakpoint_rank,
    count_breakpoints_before,
)
from factorloom.operators.groups import GroupedRows, rank, size

BY_DATE = ("date",)
WEIGHTINGS = ("equal", None)


def has_enough_tickers(n: Column | None = None) -> Column:
    """Whether a cross-section of ``n`` tickers is large enough to fill all ten bins."""
    return (col("n") if n is None else n) > DECILES


def count_tickers(panel: DataFrame) -> int:
    """The number of tickers. For a return panel this reads one column and computes no return."""
    return panel.select("ticker").distinct().count()


def with_bins(
    signals: DataFrame,
    bins: Mapping[str, str],
    by: Sequence[str] = BY_DATE,
    breadth: int | None = None,
) -> DataFrame:
    """Add ``n``, the size of the row's cross-section, and a bin from 0 to 9 for each signal.

    ``bins`` maps the name of each new column to the signal that it sorts on. Ties share the lower
    bin. Rows that lack a signal or a key are dropped, as are cross-sections of ten rows or fewer.
    """
    return _assign_bins(_group_cross_sections(signals, bins, by, breadth), bins)


def decile_portfolios(
    signals: DataFrame,
    signal: str,
    weighting: str | None = "equal",
    breadth: int | None = None,
) -> DataFrame:
    """The ten portfolios of every date as ``date``, ``ticker``, the signal, ``bin`` and ``weight``.

    With ``weighting=None`` the members are listed without weights.
    """
    if weighting not in WEIGHTINGS:
        raise ValueError(f"weighting must be one of {WEIGHTINGS}, not {weighting!r}")
    bins = {"bin": signal}
    sections = _group_cross_sections(
        signals.select("date", "ticker", signal), bins, BY_DATE, breadth
    )
    members = _assign_bins(sections, bins).drop("n")
    if weighting is None:
        return members
    counted = sections.with_totals(members, "bin", members=count("*"))
    return counted.select(*members.columns, (1.0 / col("members")).alias("weight"))


def long_short(
    signals: DataFrame,
    signal: str,
    long_bin: int = TOP_BIN,
    short_bin: int = BOTTOM_BIN,
    by: Sequence[str] = BY_DATE,
    breadth: int | None = None,
) -> DataFrame:
    """Keep two bins and add ``weight``, equal within each leg and summing to +1 and -1.

    A cross-section in which ties leave a leg empty cannot be balanced and is dropped.
    """
    if long_bin == short_bin or not {long_bin, short_bin} <= set(range(DECILES)):
        raise ValueError(
            f"the legs must be two bins from 0 to 9, not {long_bin} and {short_bin}"
        )
    bins = {"bin": signal}
    sections = _group_cross_sections(signals, bins, by, breadth)
    is_long = col("bin") == long_bin
    is_short = col("bin") == short_bin
    legs = sections.with_totals(
        _assign_bins(sections, bins).filter(is_long | is_short),
        longs=count_if(is_long),
        shorts=count_if(is_short),
    )
    balanced = legs.filter((col("longs") > 0) & (col("shorts") > 0))
    return balanced.select(*signals.columns, leg_weight(is_long).alias("weight"))


def leg_weight(is_long: Column) -> Column:
    """An equal share of the row's leg, given the leg sizes ``longs`` and ``shorts``."""
    return when(is_long, 1.0 / col("longs")).otherwise(-1.0 / col("shorts"))


def decile_spreads(
    signals: DataFrame,
    signal: str,
    by: Sequence[str] = BY_DATE,
    breadth: int | None = None,
) -> DataFrame:
    """Per cross-section with both outer bins: ``n``, and the ``spread`` of their mean returns."""
    top, bottom = (
        avg(when(col("bin") == b, col("ret"))) for b in (TOP_BIN, BOTTOM_BIN)
    )
    binned = with_bins(
        signals.select(*by, "ticker", "ret", signal), {"bin": signal}, by, breadth
    )
    spreads = binned.groupBy(*by, "n").agg((top - bottom).alias("spread"))
    return spreads.filter(col("spread").isNotNull())


def breakpoints(
    signals: DataFrame, signal: str, breadth: int | None = None
) -> DataFrame:
    """The ten exact breakpoints of every date: ``date``, ``k``, ``n`` and ``breakpoint``."""
    signals = signals.select("date", "ticker", signal)
    sections = _group_cross_sections(signals, {"k": signal}, BY_DATE, breadth)
    place, n = col("place"), col("n")
    return (
        sections.ordered([signal, "ticker"], place=rank(), n=size())
        .rows.withColumn(
            "k", when(has_enough_tickers(), count_breakpoints_before(place, n) + 1)
        )
        .filter(place == breakpoint_rank(col("k"), n))
        .select("date", "k", "n", col(signal).alias("breakpoint"))
    )


def _group_cross_sections(
    signals: DataFrame, bins: Mapping[str, str], by: Sequence[str], breadth: int | None
) -> GroupedRows:
    return GroupedRows.of(signals.dropna(subset=[*by, *bins.values()]), by, breadth)


def _assign_bins(sections: GroupedRows, bins: Mapping[str, str]) -> DataFrame:
    for name, signal in bins.items():
        sections = sections.ordered([signal], n=size(), **{name: rank()})
    # The guard stays inside the expression because a later filter on a bin may be evaluated first.
    n = when(has_enough_tickers(), col("n"))
    columns = {name: count_breakpoints_before(col(name), n) for name in bins}
    return sections.rows.filter(has_enough_tickers()).withColumns(columns)
