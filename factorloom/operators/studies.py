"""Signal analysis: decile returns, stability and decay."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    collect_list,
    count,
    count_distinct,
    covar_pop,
    explode,
    floor,
    inline,
    lead,
    lit,
    min_by,
    product,
    sqrt,
    stddev_samp,
    struct,
    try_divide,
    var_pop,
    when,
)

from factorloom.functions.numeric import round_half_up, total
from factorloom.operators.calendar import build_calendar, with_date_index
from factorloom.operators.deciles import (
    count_tickers,
    decile_spreads,
    has_enough_tickers,
    with_bins,
)
from factorloom.operators.groups import GroupedRows, rank, ties
from factorloom.operators.pnl import contribution, wealth
from factorloom.operators.returns import ticker_window
from factorloom.operators.signals import (
    complete_signals,
    signals_by_lookback,
    with_signals,
    with_z_scores,
)
from factorloom.sources.scratch import materialize

NO_BIN = -1


def returns_by_decile(
    signals: DataFrame, signal: str, breadth: int | None = None
) -> DataFrame:
    """Compute ``members``, ``mean_ret`` and the cumulative compounded return per date and bin."""
    signals = signals.select("date", "ticker", "ret", signal)
    binned = with_bins(signals, {"bin": signal}, breadth=breadth)
    bin_returns = binned.groupBy("date", "bin").agg(*_count_and_mean_aggregates())
    return bin_returns.withColumn("cumprod", wealth("mean_ret", ["bin"]) - 1)


def double_sort(
    signals: DataFrame, first: str, second: str, breadth: int | None = None
) -> DataFrame:
    """Compute mean returns of 5x5 quintile portfolios sorted independently on two signals."""
    groups = {f"{signal}_group": signal for signal in (first, second)}
    return (
        with_bins(
            signals.select("date", "ticker", "ret", first, second),
            groups,
            breadth=breadth,
        )
        .withColumns({name: floor(F.col(name) / 2).cast("int") for name in groups})
        .groupBy("date", *groups)
        .agg(*_count_and_mean_aggregates())
    )


def transition_counts(panel: DataFrame, lookback: int) -> DataFrame:
    """Count bin transitions between consecutive periods; -1 means no bin in the next period."""
    signals = complete_signals(panel, signal=lookback).select(
        "date", "ticker", "signal"
    )
    next_dates = build_calendar(panel).select("date", "next_date")
    next_row = lead(struct("date", "bin")).over(ticker_window())
    to_bin = when(
        F.col("after.date") == F.col("next_date"), F.col("after.bin")
    ).otherwise(NO_BIN)
    return (
        with_bins(signals, {"bin": "signal"}, breadth=count_tickers(panel))
        .withColumn("after", next_row)
        .join(broadcast(next_dates.dropna()), "date")
        .groupBy(F.col("bin").alias("from_bin"), to_bin.alias("to_bin"))
        .agg(count("*").alias("moves"))
        .withColumn(
            "share",
            F.col("moves") / F.sum("moves").over(Window.partitionBy("from_bin")),
        )
    )


def compare_lookbacks(panel: DataFrame, lookbacks: Sequence[int]) -> DataFrame:
    """Compute the mean, volatility and compounded return of winners minus losers per lookback."""
    return (
        _spreads_by_lookback(panel, lookbacks)
        .groupBy("lookback")
        .agg(
            count("*").alias("periods"),
            avg("spread").alias("mean_ret"),
            stddev_samp("spread").alias("volatility"),
            (product(1 + F.col("spread")) - 1).alias("total_ret"),
        )
    )


def follow_best_lookback(
    panel: DataFrame, lookbacks: Sequence[int], memory: int
) -> DataFrame:
    """For each date, trade the lookback with the best mean spread over the prior ``memory`` dates.

    Only dates with a spread for every lookback are used. Ties go to the shortest lookback.
    """
    window = Window.partitionBy("lookback").orderBy("date").rowsBetween(-memory, -1)
    trailing_mean = when(count("*").over(window) == memory, avg("spread").over(window))
    candidate = struct("lookback", "past_mean", F.col("spread").alias("portfolio_ret"))
    return (
        _spreads_by_lookback(panel, lookbacks)
        .withColumn("rivals", count("*").over(Window.partitionBy("date")))
        .filter(F.col("rivals") == len(set(lookbacks)))
        .withColumn("past_mean", trailing_mean)
        .filter(F.col("past_mean").isNotNull())
        .groupBy("date")
        .agg(
            min_by(candidate, struct(-round_half_up("past_mean"), "lookback")).alias(
                "choice"
            )
        )
        .select("date", "choice.*")
    )


def overlapping_returns(
    panel: DataFrame, weights: DataFrame, holding_periods: int
) -> DataFrame:
    """Compute returns of overlapping portfolios, each held with equal capital and fixed weights.

    ``cohorts`` counts the portfolios held on a date. A missing cohort's allocation earns zero.
    """
    if holding_periods < 1:
        raise ValueError("a portfolio must be held for at least one period")
    window = Window.orderBy("date").rowsBetween(0, holding_periods - 1)
    schedule = build_calendar(panel).select(
        "date", collect_list("date").over(window).alias("term")
    )
    holdings = weights.join(broadcast(schedule), "date").select(
        F.col("date").alias("formed"), explode("term").alias("date"), "ticker", "weight"
    )
    return (
        holdings.join(panel, ["ticker", "date"], "left")
        .groupBy("date")
        .agg(
            count_distinct("formed").alias("cohorts"),
            (total(contribution()) / holding_periods).alias("portfolio_ret"),
        )
    )


def blend_scores(
    signals: DataFrame, positive_signal: str, negative_signal: str
) -> DataFrame:
    """Standardize two signals across each date's tickers; ``score`` is half their difference."""
    df = materialize(signals.select("date", "ticker", positive_signal, negative_signal))
    pos_z = F.col(f"{positive_signal}_z")
    neg_z = F.col(f"{negative_signal}_z")
    scored = with_z_scores(df, [positive_signal, negative_signal]).filter(
        has_enough_tickers()
    )
    return scored.select(
        "date", "ticker", pos_z, neg_z, ((pos_z - neg_z) / 2).alias("score")
    )


def rank_correlations(
    panel: DataFrame, lookback: int, horizons: Sequence[int]
) -> DataFrame:
    """Compute the Spearman correlation of the signal with forward returns per date and horizon."""
    window = Window.partitionBy("ticker").orderBy("date_idx")
    forward_returns = [
        struct(
            lit(horizon).alias("horizon"),
            F.max("ret").over(window.rangeBetween(horizon, horizon)).alias("outcome"),
        )
        for horizon in horizons
    ]
    pairs = (
        with_signals(with_date_index(panel), {"signal": lookback})
        .withColumn("ret", round_half_up("ret"))
        .withColumn("outcomes", array(*forward_returns))
        .select("date", "ticker", "signal", inline("outcomes"))
        .dropna(subset=["signal", "outcome"])
    )
    ranked = (
        GroupedRows.of(pairs, ["date", "horizon"])
        .ordered(["signal"], signal_rank=rank(), signal_ties=ties())
        .ordered(["outcome"], outcome_rank=rank(), outcome_ties=ties())
    )
    x, y = (
        F.col(f"{col}_rank") + (F.col(f"{col}_ties") - 1) / 2
        for col in ("signal", "outcome")
    )
    correlation = try_divide(covar_pop(x, y), sqrt(var_pop(x) * var_pop(y)))
    return (
        ranked.rows.groupBy("date", "horizon")
        .agg(
            count("*").alias("n"),
            round_half_up(correlation, 12).alias("rank_correlation"),
        )
        .filter(has_enough_tickers())
    )


def _spreads_by_lookback(panel: DataFrame, lookbacks: Sequence[int]) -> DataFrame:
    signals = signals_by_lookback(panel, lookbacks)
    return decile_spreads(signals, "signal", ["date", "lookback"], count_tickers(panel))


def _count_and_mean_aggregates() -> list[Column]:
    return [count("*").alias("members"), avg("ret").alias("mean_ret")]
