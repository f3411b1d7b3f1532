"""Portfolio weighting schemes and trade calculations beyond the basic long-short decile book."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    lag,
    last,
    lead,
    least,
    try_divide,
    when,
)

from factorloom.functions.numeric import null_to_zero
from factorloom.functions.quantiles import BOTTOM_BIN, DECILES, TOP_BIN
from factorloom.operators.calendar import with_date_aggregates
from factorloom.operators.deciles import leg_weight, long_short, with_bins
from factorloom.operators.groups import GroupedRows, rank, running_sum, size
from factorloom.operators.joins import join_lookup
from factorloom.operators.returns import ticker_window
from factorloom.sources.scratch import materialize


def neutral_book(signals: DataFrame, signal_col: str, segment_col: str) -> DataFrame:
    """Build a segment-neutral long-short book, ranking and balancing within each segment.

    On each date, capital is split equally among the segments that have both legs.
    """
    candidates = signals.select("date", "ticker", segment_col, signal_col)
    legs = long_short(candidates, signal_col, by=["date", segment_col])
    legs_with_counts = with_date_aggregates(legs, segments=count_distinct(segment_col))
    weight = col("weight") / col("segments")
    return legs_with_counts.select(
        "date", "ticker", segment_col, weight.alias("weight")
    )


def buffered_book(signals: DataFrame, signal_col: str, band: int = 3) -> DataFrame:
    """Enter in the top or bottom decile and hold until the ticker leaves the outer ``band`` deciles.

    ``signals`` needs ``date_idx``, because a period without a bin also closes a position. No
    recursion is needed: a position is open if its ticker's latest entry or exit event was an entry.
    """
    if not 1 <= band <= DECILES // 2:
        raise ValueError(f"the band must span 1 to {DECILES // 2} deciles, not {band}")
    window = ticker_window()

    def is_held(entry_bin: int) -> Column:
        distance = F.abs(col("bin") - entry_bin)
        event = when(distance == 0, True).when(
            (distance >= band) | col("resumed"), False
        )
        expanding_window = window.rowsBetween(Window.unboundedPreceding, 0)
        return last(event, ignorenulls=True).over(expanding_window)

    is_consecutive = lag("date_idx").over(window).eqNullSafe(col("date_idx") - 1)
    positions = materialize(
        with_bins(
            signals.select("date", "date_idx", "ticker", signal_col),
            {"bin": signal_col},
        )
        .withColumn("resumed", ~is_consecutive)
        .select(
            "date",
            "ticker",
            is_held(TOP_BIN).alias("long"),
            is_held(BOTTOM_BIN).alias("short"),
        )
        .filter(col("long") | col("short"))
    )
    legs = with_date_aggregates(
        positions, longs=count_if("long"), shorts=count_if("short")
    )
    return legs.select("date", "ticker", leg_weight(col("long")).alias("weight"))


def capped_weights(
    df: DataFrame, value_col: str, cap_multiple: float = 3.0
) -> DataFrame:
    """Weight tickers per date by a positive value, capped at ``cap_multiple`` times equal weight.

    Iteratively redistributing excess weight converges to ``min(cap, scale * value)`` with one scale
    per date. Capping only the tickers ranked above a given ticker yields a candidate scale, and the
    true scale is the largest candidate, so a single running sum replaces the iteration.
    """
    if cap_multiple < 1:
        raise ValueError("weights capped below an equal share cannot sum to 1")
    groups = GroupedRows.of(df.select("date", "ticker", value_col), ["date"]).ordered(
        [value_col, "ticker"], place=rank(), n=size(), uncapped=running_sum(value_col)
    )
    cap = cap_multiple / col("n")
    residual = (col("n") - cap_multiple * (col("n") - col("place"))) / col("n")
    scaled = groups.with_totals(
        groups.rows, scale=F.max(try_divide(residual, col("uncapped")))
    )
    weight = least(cap, col("scale") * col(value_col))
    return scaled.select("date", "ticker", value_col, weight.alias("weight"))


def with_trades(holdings: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add ``previous_weight`` and ``trade`` to holdings, plus a zero-weight row for every exit.

    Expects one row per ``by`` key, date and ticker. "Previous" refers to the preceding date on
    which that key has any row. Tickers that are not held have weight 0.
    """
    holdings = materialize(holdings)
    next_date = lead("date").over(Window.partitionBy(*by).orderBy("date"))
    schedule = (
        holdings.select(*by, "date").distinct().withColumn("next_date", next_date)
    )
    previous_df = join_lookup(
        holdings, schedule.dropna(subset="next_date"), [*by, "date"]
    ).select(
        *by,
        col("next_date").alias("date"),
        "ticker",
        col("weight").alias("previous_weight"),
    )
    return (
        holdings.join(previous_df, [*by, "date", "ticker"], "full")
        .withColumns(
            {name: null_to_zero(name) for name in ("weight", "previous_weight")}
        )
        .withColumn("trade", col("weight") - col("previous_weight"))
    )
