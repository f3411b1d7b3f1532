"""Reference SQL for the expected results of the backtest jobs."""

from factorloom.plans import common_sql as sql
from factorloom.plans import portfolios_sql as books
from factorloom.plans.loading_sql import INGEST_DAILY_BARS, restated


def _pnl_sql(positions: str) -> str:
    return sql.cumulative_returns(sql.portfolio_returns(positions))


def _feed_reversal_sql(order_by: str) -> str:
    return sql.portfolio_returns(
        sql.reversal_legs(sql.deduplicated_feed("daily", order_by), 22)
    )


def _trading_costs_sql(
    strategy: str, frequency: str, periods_per_year: int, legs: str
) -> str:
    return f"""
        SELECT '{strategy}' AS strategy, '{frequency}' AS frequency, periods,
               traded / periods AS turnover, {periods_per_year} * earned / periods AS annual_ret,
               {periods_per_year} * (earned - 0.001 * traded) / periods AS annual_net_ret,
               earned / traded AS break_even_rate
        FROM (SELECT count(DISTINCT date) AS periods, sum(weight * ret) AS earned,
                     (SELECT sum(abs(trade)) FROM ({books.trades(legs)})) AS traded
              FROM ({legs}))
        WHERE periods > 0"""


def _capacity_sql(strategy: str, frequency: str, n_bars: int, legs: str) -> str:
    is_valid_bar = "isfinite(close) AND close > 0 AND isfinite(volume) AND volume > 0"
    return f"""
        SELECT '{strategy}' AS strategy, '{frequency}' AS frequency, date, count(*) AS trades,
               min(most) AS capacity, median(most) AS median_limit,
               min(ticker) FILTER (most <= least * (1 + 1e-9)) AS bottleneck
        FROM (SELECT trades.date, ticker, 0.01 * coalesce(liquidity, 0) / abs(trade) AS most,
                     min(most) OVER (PARTITION BY trades.date) AS least
              FROM ({books.trades(legs)}) trades ASOF LEFT JOIN (
                  SELECT ticker AS symbol, date AS day, avg(close * volume) OVER (
                      PARTITION BY ticker ORDER BY date ROWS {n_bars - 1} PRECEDING) AS liquidity
                  FROM ({sql.bars(frequency, is_valid_bar)})
              ) ON ticker = symbol AND trades.date > day)
        GROUP BY date"""


_WITH_DELISTINGS = f"""
    WITH listed AS ({sql.panel(sql.MONTHLY)})
    SELECT *, false AS delisted FROM listed
    UNION ALL
    SELECT ticker, date, -0.3, period, true
    FROM (SELECT ticker, max(period) + 1 AS period FROM listed GROUP BY ticker)
    JOIN (SELECT DISTINCT date, period FROM listed) USING (period)"""

_SIGNALS_WITH_DELISTINGS = f"""
    SELECT *, {sql.lagged_sum(11)} AS signal FROM ({_WITH_DELISTINGS})
    QUALIFY ret IS NOT NULL AND signal IS NOT NULL"""

_INVESTABLE_SIGNALS = f"""
    SELECT * FROM ({sql.signals(sql.MONTHLY, signal=11)}) signals
    ASOF JOIN (SELECT DISTINCT snapshot_date FROM asset_records) snapshots
        ON signals.date >= snapshots.snapshot_date
    SEMI JOIN (SELECT symbol AS ticker, snapshot_date FROM asset_records WHERE {sql.INVESTABLE})
        USING (ticker, snapshot_date)"""

MOMENTUM_BACKTEST_MONTHLY = _pnl_sql(books.MONTHLY_MOMENTUM)

MOMENTUM_BACKTEST_DAILY = _pnl_sql(books.DAILY_MOMENTUM)

REVERSAL_BACKTEST_DAILY = _pnl_sql(f"""
    SELECT * FROM ({books.REVERSAL_BOOK_DAILY})
    JOIN ({sql.returns(sql.bars("daily", sql.FINAL_YEAR))}) USING (date, ticker)""")

REVERSAL_BACKTEST_MONTHLY = _pnl_sql(books.MONTHLY_REVERSAL)

CUSTOM_STRATEGY_BACKTEST = _pnl_sql(f"""
    SELECT date, ret, sign(last_ret) / count(*) OVER (PARTITION BY date) AS weight
    FROM (SELECT *, lag(ret) OVER (PARTITION BY ticker ORDER BY date) AS last_ret
          FROM ({sql.returns(sql.DAILY)}))
    WHERE last_ret IS NOT NULL""")

FEED_TO_PNL = _pnl_sql(sql.reversal_legs(INGEST_DAILY_BARS, 22))

EXTEND_BACKTEST = _pnl_sql(sql.reversal_legs(sql.DAILY, 22))

OVERLAPPING_HOLDINGS_BACKTEST = f"""
    WITH earned AS ({sql.panel(sql.MONTHLY)}),
        held AS (SELECT date AS formed, unnest(range(period, period + 6)) AS period, ticker, weight
                 FROM ({sql.momentum_legs(sql.MONTHLY, 11)}))
    SELECT periods.date, count(DISTINCT formed) AS cohorts,
           coalesce(sum(weight * ret), 0) / 6 AS portfolio_ret
    FROM held JOIN (SELECT DISTINCT period, date FROM earned) periods USING (period)
    LEFT JOIN earned USING (period, ticker)
    GROUP BY periods.date"""

POINT_IN_TIME_BACKTEST = f"""
    SELECT date, n, spread AS portfolio_ret, product(1 + spread) OVER (ORDER BY date) - 1 AS cumprod
    FROM ({sql.spreads(_INVESTABLE_SIGNALS)})"""

DELISTING_ADJUSTED_BACKTEST = f"""
    SELECT date, count(*) FILTER (delisted AND bin = 9) AS delisted_longs,
           count(*) FILTER (delisted AND bin = 0) AS delisted_shorts,
           sum(weight * ret) AS portfolio_ret,
           product(1 + portfolio_ret) OVER (ORDER BY date) - 1 AS cumprod
    FROM ({sql.long_short_legs(_SIGNALS_WITH_DELISTINGS, long_bin=9)}) GROUP BY date"""

RESTATEMENT_IMPACT = f"""
    SELECT date, early.portfolio_ret AS first_ret, late.portfolio_ret AS restated_ret,
           restated_ret - first_ret AS difference
    FROM ({_feed_reversal_sql(sql.FIRST_ARRIVAL)}) early
    FULL JOIN ({_feed_reversal_sql(sql.LAST_ARRIVAL)}) late USING (date)"""

SPLIT_IMPACT_BACKTEST = f"""
    WITH adjusted_bars AS MATERIALIZED ({restated("daily")}),
        delivered_bars AS (SELECT ticker, date, close / factor AS close FROM adjusted_bars)
    SELECT date, coalesce(sum(adjusted.weight * earned.ret), 0) AS adjusted_ret,
           coalesce(sum(misled.weight * misled.ret), 0) AS reported_ret,
           coalesce(sum(misled.weight * earned.ret), 0) AS realized_ret,
           count(*) FILTER (adjusted.bin IS DISTINCT FROM misled.bin) AS misplaced
    FROM ({sql.momentum_legs("FROM adjusted_bars", 230)}) adjusted
    FULL JOIN ({sql.momentum_legs("FROM delivered_bars", 230)}) misled USING (ticker, date)
    JOIN ({sql.returns("FROM adjusted_bars")}) earned USING (ticker, date)
    GROUP BY date"""

STRATEGY_TRADING_COSTS = f"""
    {_trading_costs_sql("momentum", "daily", 252, sql.momentum_legs(sql.DAILY, 230))}
    UNION ALL {_trading_costs_sql("reversal", "daily", 252, sql.reversal_legs(sql.DAILY, 22))}
    UNION ALL {_trading_costs_sql("momentum", "monthly", 12, sql.momentum_legs(sql.MONTHLY, 11))}
    UNION ALL {_trading_costs_sql("reversal", "monthly", 12, sql.reversal_legs(sql.MONTHLY, 1))}"""

STRATEGY_CAPACITY = f"""
    {_capacity_sql("momentum", "daily", 22, sql.momentum_legs(sql.DAILY, 230))}
    UNION ALL {_capacity_sql("reversal", "daily", 22, sql.reversal_legs(sql.DAILY, 22))}
    UNION ALL {_capacity_sql("momentum", "monthly", 1, sql.momentum_legs(sql.MONTHLY, 11))}
    UNION ALL {_capacity_sql("reversal", "monthly", 1, sql.reversal_legs(sql.MONTHLY, 1))}"""
