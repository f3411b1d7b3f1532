"""Portfolio returns net of transaction costs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide

from factorloom.frequency import Frequency
from factorloom.functions.numeric import total
from factorloom.operators.pnl import contribution, wealth
from factorloom.operators.portfolios import with_trades

TEN_BASIS_POINTS = 0.001


def net_returns(
    holdings: DataFrame, by: Sequence[str] = (), cost_rate: float = TEN_BASIS_POINTS
) -> DataFrame:
    """Compute gross and net returns, charging ``cost_rate`` per unit of weight traded."""
    return (
        _returns_and_turnover(holdings, by)
        .withColumn("cost", cost_rate * col("turnover"))
        .withColumn("net_ret", col("portfolio_ret") - col("cost"))
        .withColumn("net_cumprod", wealth("net_ret", by) - 1)
        .drop("turnover")
    )


def cost_summary(
    holdings: DataFrame, frequency: Frequency | str, cost_rate: float = TEN_BASIS_POINTS
) -> DataFrame:
    """Summarize one portfolio's mean turnover, annualized returns and break-even cost rate."""
    periods_per_year = Frequency(frequency).periods_per_year
    mean_ret = avg("portfolio_ret")
    mean_turnover = avg("turnover")
    summary = _returns_and_turnover(holdings, ()).agg(
        count("*").alias("periods"),
        mean_turnover.alias("turnover"),
        (periods_per_year * mean_ret).alias("annual_ret"),
        (periods_per_year * (mean_ret - cost_rate * mean_turnover)).alias(
            "annual_net_ret"
        ),
        try_divide(mean_ret, mean_turnover).alias("break_even_rate"),
    )
    return summary.filter(col("periods") > 0)


def _returns_and_turnover(holdings: DataFrame, by: Sequence[str]) -> DataFrame:
    contributions = holdings.select(
        *by, "date", "ticker", "weight", contribution().alias("earned")
    )
    return (
        with_trades(contributions, by)
        .groupBy(*by, "date")
        .agg(
            total("earned").alias("portfolio_ret"),
            total(F.abs("trade")).alias("turnover"),
        )
    )
