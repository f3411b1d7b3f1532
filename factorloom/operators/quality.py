"""Data quality checks on stored bars: gaps, price anomalies and cross-source reconciliation."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    lag,
    lead,
    lit,
    median,
    min_by,
    struct,
    try_divide,
    when,
)

from factorloom.functions.numeric import finite, is_positive, round_half_up
from factorloom.operators.calendar import build_calendar, with_date_index
from factorloom.operators.resample import month_end_closes
from factorloom.operators.returns import distinct_bars, ticker_window
from factorloom.sources.schemas import BAR_KEY

# A close is suspect if its ratio to the previous close is outside these bounds.
SUSPECT_RISE = 1.4
SUSPECT_FALL = 0.7

# A close is stale if it equals this many immediately preceding closes.
STALE_AFTER = 4

# Maximum difference between two vendors' daily returns before it counts as a mismatch.
VENDOR_TOLERANCE = 0.01

# Up to rounding, a split scales prices by a constant factor and preserves traded value. This is the
# relative tolerance for both checks. A split must change the price by more than twice this value.
SPLIT_TOLERANCE = 0.02


def find_missing_ranges(bars: DataFrame, universe: DataFrame) -> DataFrame:
    """Return one row per universe ticker and contiguous range of trading dates without a bar.

    ``kind`` is ``leading``, ``inner``, ``trailing``, or ``all`` if the ticker has no bars. Gaps are
    derived from consecutive bars, which avoids a cross join of tickers and dates.
    """
    tickers = universe.select("ticker").distinct()
    bar_indices = (
        with_date_index(bars.select(*BAR_KEY)).select("ticker", "date_idx").distinct()
    )
    # Add a sentinel row before the first date so leading gaps need no special handling.
    padded_indices = bar_indices.join(tickers, "ticker", "left_semi").unionByName(
        tickers.withColumn("date_idx", lit(0))
    )
    next_idx = lead("date_idx").over(Window.partitionBy("ticker").orderBy("date_idx"))
    gaps = padded_indices.select(
        "ticker",
        (col("date_idx") + 1).alias("from_idx"),
        (next_idx - 1).alias("to_idx"),
    )
    is_leading = col("from_idx") == 1
    is_trailing = col("to_idx").isNull()

    calendar = build_calendar(bars)
    start_dates = calendar.select(
        col("date_idx").alias("from_idx"),
        col("date").alias("from_date"),
        F.max("date_idx").over(Window.partitionBy()).alias("last_idx"),
        F.max("date").over(Window.partitionBy()).alias("last_date"),
    )
    end_dates = calendar.select(
        col("date_idx").alias("to_idx"), col("date").alias("to_date")
    )
    periods = coalesce("to_idx", "last_idx") - col("from_idx") + 1
    kind = (
        when(is_leading & is_trailing, "all")
        .when(is_leading, "leading")
        .when(is_trailing, "trailing")
        .otherwise("inner")
    )
    return (
        gaps.filter(is_trailing | (col("to_idx") >= col("from_idx")))
        .join(broadcast(start_dates), "from_idx")
        .join(broadcast(end_dates), "to_idx", "left")
        .select(
            "ticker",
            "from_date",
            coalesce("to_date", "last_date").alias("to_date"),
            periods.cast("long").alias("periods"),
            kind.alias("kind"),
        )
    )


def flag_suspect_closes(bars: DataFrame) -> DataFrame:
    """Flag closes as a one-day ``spike``, its ``rebound``, a persistent ``jump`` or ``stale``."""
    window = ticker_window()
    close = col("close")
    ratio = col("ratio")
    move = col("move")
    stale_window = window.rowsBetween(-STALE_AFTER, 0)
    is_stale = (F.min(close).over(stale_window) == F.max(close).over(stale_window)) & (
        count("*").over(stale_window) > STALE_AFTER
    )
    flag = (
        when(move * lead(move).over(window) < 0, "spike")
        .when(move * lag(move).over(window) < 0, "rebound")
        .when(move != 0, "jump")
        .when(is_stale, "stale")
    )
    return (
        _valid_closes(bars)
        .withColumn("ratio", close / lag(close).over(window))
        .withColumn("ratio", round_half_up(ratio))
        .withColumn(
            "move",
            (ratio > SUSPECT_RISE).cast("int") - (ratio < SUSPECT_FALL).cast("int"),
        )
        .select(*BAR_KEY, "close", "ratio", flag.alias("flag"))
        .filter(col("flag").isNotNull())
    )


def compare_month_ends(daily: DataFrame, monthly: DataFrame) -> DataFrame:
    """Reconcile each ticker's month-end closes between the daily and monthly tables."""

    def get_closes(bars: DataFrame, side: str) -> DataFrame:
        return month_end_closes(bars).select(
            "ticker",
            "month",
            finite("close").alias(f"{side}_close"),
            lit(True).alias(side),
        )

    closes_match = col("daily_close") == col("monthly_close")
    status = (
        when(col("monthly").isNull(), "daily_only")
        .when(col("daily").isNull(), "monthly_only")
        .when(closes_match.isNull(), "no_close")
        .when(closes_match, "equal")
        .otherwise("different")
    )
    joined = get_closes(daily, "daily").join(
        get_closes(monthly, "monthly"), ["ticker", "month"], "full"
    )
    return joined.select(
        "ticker", "month", "daily_close", "monthly_close", status.alias("status")
    )


def compare_vendors(primary_bars: DataFrame, secondary_bars: DataFrame) -> DataFrame:
    """Summarize return differences between two vendors per ticker, using the dates both priced.

    Returns are compared rather than prices, because vendors adjust their price levels differently.
    """
    joined = _valid_closes(primary_bars).join(
        _valid_closes(secondary_bars).withColumnRenamed("close", "their_close"), BAR_KEY
    )
    primary_ret, secondary_ret = (
        col(close) / lag(close).over(ticker_window()) - 1
        for close in ("close", "their_close")
    )
    ret_diff = col("gap")
    return (
        joined.withColumn("gap", F.abs(primary_ret - secondary_ret))
        .filter(ret_diff.isNotNull())
        .withColumn("gap", round_half_up(ret_diff))
        .groupBy("ticker")
        .agg(
            count("*").alias("days"),
            avg(ret_diff).alias("mean_gap"),
            F.max(ret_diff).alias("max_gap"),
            count_if(ret_diff > VENDOR_TOLERANCE).alias("breaks"),
            min_by("date", struct(-ret_diff, "date")).alias("worst_date"),
        )
    )


def detect_split_restatements(
    existing_bars: DataFrame, restated_bars: DataFrame
) -> DataFrame:
    """Find tickers whose restated bars indicate a split: a new price with the same traded value.

    Ingestion never overwrites a stored bar, so the ticker's history has a spurious jump until it is
    downloaded again. ``price_factor`` is the median ratio of new to old prices. It must match at
    least two ``days`` and a majority of the split-like restatements, which excludes corrections to
    individual bars. Both inputs must have one row per ticker and date.
    """
    is_traded = is_positive("close") & is_positive("volume")
    old_df, new_df = (
        bars.filter(is_traded).select(*BAR_KEY, struct("close", "volume").alias(side))
        for side, bars in (("old", existing_bars), ("new", restated_bars))
    )
    factor = col("factor")
    median_factor = col("price_factor")
    volume_ratio = try_divide("new.volume", "old.volume")
    window = Window.partitionBy("ticker")
    return (
        old_df.join(new_df, BAR_KEY)
        .withColumn("factor", try_divide("new.close", "old.close"))
        .filter(F.abs(factor - 1) > 2 * SPLIT_TOLERANCE)
        .filter(F.abs(factor * volume_ratio - 1) < SPLIT_TOLERANCE)
        .withColumns(
            {"price_factor": median(factor).over(window), "n": count("*").over(window)}
        )
        .filter(F.abs(factor - median_factor) < SPLIT_TOLERANCE * median_factor)
        .groupBy("ticker", "price_factor", "n")
        .agg(
            count("*").alias("days"),
            F.min("date").alias("from_date"),
            F.max("date").alias("to_date"),
        )
        .filter((col("days") > 1) & (2 * col("days") > col("n")))
        .drop("n")
    )


def _valid_closes(bars: DataFrame) -> DataFrame:
    return distinct_bars(bars.filter(is_positive("close")).select(*BAR_KEY, "close"))
