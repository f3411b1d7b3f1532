"""Event studies: stock returns in excess of the market before and after an event."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    collect_list,
    count,
    inline,
    stddev_samp,
    struct,
    when,
    year,
)

from factorloom.operators.calendar import number_dates
from factorloom.sources.scratch import materialize

# A standard deviation below this indicates a stale quote, where any move would count as a shock.
_MIN_STDDEV = 1e-9


def excess_returns(panel: DataFrame) -> DataFrame:
    """Compute each return's ``excess`` over its date's cross-sectional mean, with ``date_idx``."""
    panel = materialize(panel.select("ticker", "date", "ret"))
    market_returns = number_dates(panel.groupBy("date").agg(avg("ret").alias("market")))
    joined = panel.filter(col("ret").isNotNull()).join(
        broadcast(market_returns), "date"
    )
    excess = (col("ret") - col("market")).alias("excess")
    return joined.select("ticker", "date", "date_idx", excess)


def with_shocks(
    excess_df: DataFrame, lookback: int = 63, n_stddevs: float = 3.0
) -> DataFrame:
    """Flag each ticker's outlier excess returns with a ``direction`` of ``up`` or ``down``.

    The threshold is ``n_stddevs`` standard deviations of the ticker's previous ``lookback`` excess
    returns, regardless of date gaps.
    """
    window = Window.partitionBy("ticker").orderBy("date_idx").rowsBetween(-lookback, -1)
    stddev = when(
        count("*").over(window) == lookback, stddev_samp("excess").over(window)
    )
    is_shock = (stddev > _MIN_STDDEV) & (F.abs("excess") > n_stddevs * stddev)
    direction = when(col("excess") > 0, "up").otherwise("down")
    return excess_df.withColumn("direction", when(is_shock, direction))


def paths_around_events(
    excess_df: DataFrame, before: int = 5, after: int = 22
) -> DataFrame:
    """Compute mean and cumulative excess returns per year, direction and ``horizon`` in periods.

    Events are the rows with a ``direction``. Each row collects nearby events using a range window
    over its ticker's history, which avoids a join. Overlapping events are all counted.
    """
    event_window = (
        Window.partitionBy("ticker").orderBy("date_idx").rangeBetween(-after, before)
    )
    event = struct(
        year("date").alias("year"), "direction", col("date_idx").alias("event_idx")
    )
    events = collect_list(when(col("direction").isNotNull(), event)).over(event_window)
    cumulative_window = Window.partitionBy("year", "direction").orderBy("horizon")
    return (
        excess_df.withColumn("events", events)
        .select("date_idx", "excess", inline("events"))
        .groupBy(
            "year", "direction", (col("date_idx") - col("event_idx")).alias("horizon")
        )
        .agg(count("*").alias("n"), avg("excess").alias("mean_excess"))
        .withColumn("cum_excess", F.sum("mean_excess").over(cumulative_window))
    )
