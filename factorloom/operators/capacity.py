"""Strategy capacity: the capital a strategy can deploy before its trades hit liquidity limits."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, date_sub, lit, when

from factorloom.frequency import Frequency
from factorloom.functions.numeric import is_positive, null_to_zero
from factorloom.operators.as_of import join_as_of
from factorloom.operators.groups import GroupedRows, rank, size
from factorloom.operators.portfolios import with_trades
from factorloom.operators.returns import distinct_histories, ticker_window
from factorloom.sources.dataset import BarSource
from factorloom.sources.schemas import BAR_KEY
from factorloom.sources.scratch import materialize

# Lookback in bars for a ticker's average traded value: about one month.
LIQUIDITY_BARS = {Frequency.DAILY: 22, Frequency.MONTHLY: 1}


def liquidity(bars: DataFrame, n_bars: int) -> DataFrame:
    """Compute each ticker's rolling mean traded value over up to ``n_bars`` valid bars."""
    valid_bars = bars.filter(is_positive("close") & is_positive("volume"))
    traded_values = valid_bars.select(
        *BAR_KEY, (col("close") * col("volume")).alias("value")
    )
    rolling_mean = avg("value").over(ticker_window().rowsBetween(1 - n_bars, 0))
    return distinct_histories(traded_values).select(
        *BAR_KEY, rolling_mean.alias("liquidity")
    )


def trade_limits(
    holdings: DataFrame, source: BarSource, share: float, by: Sequence[str] = ()
) -> DataFrame:
    """Compute each trade's ``limit``: the capital at which it reaches ``share`` of traded value.

    ``holdings`` must have one row per ``by`` key, ``frequency``, date and ticker. Only bars before
    the trade date are used, and a ticker without any gets a limit of 0.
    """
    if not 0 < share <= 1:
        raise ValueError(
            f"the share of traded value must be above 0 and at most 1, not {share}"
        )

    def compute_liquidity(frequency: Frequency) -> DataFrame:
        liquidity_df = liquidity(source.bars(frequency), LIQUIDITY_BARS[frequency])
        return liquidity_df.withColumn("frequency", lit(frequency.value))

    trades = materialize(with_trades(holdings, [*by, "frequency"]).filter("trade != 0"))
    liquidity_df = reduce(DataFrame.unionByName, map(compute_liquidity, Frequency))
    previous_day = date_sub("date", 1)
    joined = join_as_of(
        trades,
        liquidity_df,
        ["frequency", "ticker"],
        "liquidity",
        liquidity=previous_day,
    )
    limit = share * null_to_zero("liquidity") / F.abs("trade")
    return joined.select(*by, "frequency", "date", "ticker", limit.alias("limit"))


def capacity(
    holdings: DataFrame, source: BarSource, share: float = 0.01, by: Sequence[str] = ()
) -> DataFrame:
    """Return the trade count, minimum and median limit, and ``bottleneck`` ticker per rebalance."""
    rebalance_key = [*by, "frequency", "date"]
    limits = GroupedRows.of(trade_limits(holdings, source, share, by), rebalance_key)
    ranked = limits.ordered(["limit", "ticker"], place=rank(), n=size()).rows
    limit = col("limit")
    is_median_row = F.abs(2 * col("place") - col("n") - 1) <= 1
    is_min_limit = limit <= col("least") * (1 + 1e-9)
    return (
        limits.with_totals(ranked, least=F.min(limit))
        .groupBy(*rebalance_key)
        .agg(
            count("*").alias("trades"),
            F.min(limit).alias("capacity"),
            avg(when(is_median_row, limit)).alias("median_limit"),
            F.min(when(is_min_limit, col("ticker"))).alias("bottleneck"),
        )
    )
