"""Jobs that backtest trading strategies."""

from datetime import date
from functools import reduce
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from factorloom.backtest import (
    compute_delisting_adjusted_returns,
    append_pnl_series,
    run_backtest,
    compute_split_impact,
)
from factorloom.frequency import Frequency
from factorloom.models.pairs import run_pairs_backtest
from factorloom.nightly import ingest_and_backtest
from factorloom.operators.capacity import capacity
from factorloom.operators.costs import cost_summary
from factorloom.operators.deciles import decile_spreads
from factorloom.operators.feed import (
    ARRIVAL_ORDER,
    deliveries,
    first_delivered_bars,
    last_delivered,
)
from factorloom.operators.pnl import period_returns, wealth
from factorloom.operators.returns import with_returns
from factorloom.operators.studies import overlapping_returns
from factorloom.operators.universe import filter_investable_as_of
from factorloom.plans.common import (
    FINAL_YEAR,
    FIVE_YEARS,
    check_idempotent,
    restated_bars,
    load_standard_signals,
    create_warehouse_with_bars,
    load_full_panel,
)
from factorloom.sources.dataset import Dataset
from factorloom.sources.schemas import BAR_KEY, PNL
from factorloom.sources.scratch import new_scratch_folder
from factorloom.sources.tables import Table
from factorloom.strategies import (
    STANDARD_STRATEGIES,
    follow_last_move,
    momentum,
    reversal,
)
from factorloom.warehouse.ingest import ingest_bars


def momentum_backtest_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly momentum P&L from 2020 to 2024 and save it with the final portfolio."""
    backtest = run_backtest(
        Dataset(spark, data_dir), *FIVE_YEARS, "monthly", momentum("monthly")
    )
    return backtest.save(new_scratch_folder(spark, "backtest")).pnl


def momentum_backtest_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily momentum P&L from 2020 to 2024."""
    return run_backtest(
        Dataset(spark, data_dir), *FIVE_YEARS, "daily", momentum("daily")
    ).pnl()


def reversal_backtest_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 2024 daily reversal P&L from bars since 2020 and save it with the final portfolio."""
    data = Dataset(spark, data_dir)
    history_start, _ = FIVE_YEARS
    backtest = run_backtest(
        data, *FINAL_YEAR, "daily", reversal("daily"), history_start
    )
    return backtest.save(new_scratch_folder(spark, "backtest")).pnl


def reversal_backtest_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly reversal P&L from 2020 to 2024."""
    return run_backtest(
        Dataset(spark, data_dir), *FIVE_YEARS, "monthly", reversal("monthly")
    ).pnl()


def custom_strategy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a plain-function strategy that trades on the sign of each stock's last return."""
    return run_backtest(
        Dataset(spark, data_dir), None, None, "daily", follow_last_move
    ).pnl()


def feed_to_pnl(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline: store the universe, ingest the daily feed and backtest reversal."""
    data = Dataset(spark, data_dir)
    inputs = (
        create_warehouse_with_bars(data, "daily"),
        data.feed(),
        data.asset_records(),
        "daily",
    )
    backtest = ingest_and_backtest(*inputs, reversal("daily"))
    check_idempotent(ingest_bars(*inputs).inserted)
    return backtest.pnl()


def extend_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily reversal P&L through November 2024, then append the remaining periods."""
    data = Dataset(spark, data_dir)
    pnl_table = Table(new_scratch_folder(spark, "pnl"), PNL)
    append_pnl_series(
        pnl_table, data.bars("daily", end=date(2024, 11, 30)), reversal("daily")
    )
    append_pnl_series(pnl_table, data.bars("daily"), reversal("daily"))
    check_idempotent(
        append_pnl_series(pnl_table, data.bars("daily"), reversal("daily"))
    )
    return pnl_table.read()


def overlapping_holdings_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly momentum returns with overlapping six-month holding periods."""
    panel = load_full_panel(spark, data_dir, "monthly")
    return overlapping_returns(panel, momentum("monthly")(panel), holding_periods=6)


def point_in_time_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly momentum returns on the point-in-time investable universe."""
    records = Dataset(spark, data_dir).asset_records()
    signals = filter_investable_as_of(
        load_standard_signals(spark, data_dir, "monthly", "mom"), records
    )
    returns = decile_spreads(signals, "mom").withColumnRenamed(
        "spread", "portfolio_ret"
    )
    return returns.withColumn("cumprod", wealth("portfolio_ret") - 1)


def delisting_adjusted_backtest(
    spark: SparkSession, data_dir: str, loss: float = 0.3
) -> DataFrame:
    """Compute monthly momentum returns with a delisting ``loss`` when a held ticker's bars end."""
    return compute_delisting_adjusted_returns(
        Dataset(spark, data_dir).bars("monthly"), momentum("monthly"), loss
    )


def pairs_trading_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's half-year returns from trading the spread to its closest match."""
    return run_pairs_backtest(Dataset(spark, data_dir).bars("daily"))


def restatement_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily reversal returns on the originally delivered bars and the restated bars."""
    feed_bars = deliveries(Dataset(spark, data_dir).feed(), "daily").select(
        *BAR_KEY, "close", *ARRIVAL_ORDER
    )

    def compute_returns(bars: DataFrame, output_column: str) -> DataFrame:
        positions = reversal("daily").positions(
            with_returns(bars).select(*BAR_KEY, "ret")
        )
        return period_returns(positions).withColumnRenamed(
            "portfolio_ret", output_column
        )

    original_returns = compute_returns(first_delivered_bars(feed_bars), "first_ret")
    joined = original_returns.join(
        compute_returns(last_delivered(feed_bars), "restated_ret"), "date", "full"
    )
    return joined.withColumn("difference", col("restated_ret") - col("first_ret"))


def split_impact_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily momentum returns on split-adjusted and unadjusted bars."""
    return compute_split_impact(
        restated_bars(Dataset(spark, data_dir), "daily"), momentum("daily")
    )


def strategy_trading_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each standard strategy's turnover, gross and net annual return and break-even cost."""
    data, summaries = Dataset(spark, data_dir), []
    for frequency, (name, strategy) in product(Frequency, STANDARD_STRATEGIES.items()):
        backtest = run_backtest(data, None, None, frequency, strategy(frequency))
        labels = lit(name).alias("strategy"), lit(frequency.value).alias("frequency")
        summaries.append(
            cost_summary(backtest.positions, frequency).select(*labels, "*")
        )
    return reduce(DataFrame.unionByName, summaries)


def strategy_capacity(
    spark: SparkSession, data_dir: str, participation_rate: float = 0.01
) -> DataFrame:
    """Compute each standard strategy's capacity with trades capped at a share of traded value."""
    data, books = Dataset(spark, data_dir), []
    for frequency, (name, strategy) in product(Frequency, STANDARD_STRATEGIES.items()):
        labels = {"strategy": lit(name), "frequency": lit(frequency.value)}
        books.append(strategy(frequency).book(data.bars(frequency)).withColumns(labels))
    return capacity(
        reduce(DataFrame.unionByName, books), data, participation_rate, by=["strategy"]
    )
