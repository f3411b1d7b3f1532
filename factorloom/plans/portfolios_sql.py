"""Reference SQL for the expected results of the portfolio construction jobs."""

from factorloom.plans import common_sql as sql
from factorloom.plans.panels_sql import month_ends


def trades(legs_sql: str) -> str:
    """Return SQL for the weight changes between consecutive portfolios."""
    return f"""
        WITH book AS (
                SELECT date, ticker, weight, dense_rank() OVER (ORDER BY date) AS turn
                FROM ({legs_sql})),
            changes AS (
                SELECT turn, ticker, coalesce(earlier, 0) AS previous_weight,
                       coalesce(weight, 0) AS weight
                FROM book
                FULL JOIN (SELECT turn + 1 AS turn, ticker, weight AS earlier FROM book)
                    USING (turn, ticker))
        SELECT date, ticker, previous_weight, weight, weight - previous_weight AS trade
        FROM changes JOIN (SELECT DISTINCT turn, date FROM book) USING (turn)
        WHERE weight <> previous_weight"""


MONTHLY_MOMENTUM = sql.momentum_legs(sql.bars("monthly", sql.FIVE_YEARS), 11)
DAILY_MOMENTUM = sql.momentum_legs(sql.bars("daily", sql.FIVE_YEARS), 230)
DAILY_REVERSAL = sql.reversal_legs(sql.bars("daily", sql.FIVE_YEARS), 22)
MONTHLY_REVERSAL = sql.reversal_legs(sql.bars("monthly", sql.FIVE_YEARS), 1)

_MONTH_END_BARS = f"SELECT ticker, month AS date, close FROM ({month_ends(sql.DAILY)})"

_SIGNALS_WITH_EXCHANGE = f"""
    SELECT * FROM ({sql.signals(sql.MONTHLY, signal=11)})
    JOIN (SELECT symbol AS ticker, first(exchange ORDER BY snapshot_date DESC, id) AS exchange
          FROM asset_records GROUP BY symbol) USING (ticker)"""

MOMENTUM_BOOK_MONTHLY = f"SELECT date, ticker, weight FROM ({MONTHLY_MOMENTUM})"

MOMENTUM_BOOK_DAILY = f"SELECT date, ticker, weight FROM ({DAILY_MOMENTUM})"

REVERSAL_BOOK_DAILY = f"SELECT date, ticker, weight FROM ({DAILY_REVERSAL})"

REVERSAL_BOOK_MONTHLY = f"SELECT date, ticker, weight FROM ({MONTHLY_REVERSAL})"

LATEST_PORTFOLIOS = f"""
    SELECT 'momentum' AS strategy, * FROM ({sql.latest_weights(MONTHLY_MOMENTUM)})
    UNION ALL SELECT 'reversal', * FROM ({sql.latest_weights(DAILY_REVERSAL)})"""

MOMENTUM_FROM_DAILY_BARS = f"""
    SELECT date, ticker, weight FROM ({sql.momentum_legs(_MONTH_END_BARS, 11)})"""

EXCHANGE_NEUTRAL_BOOK = f"""
    SELECT date, ticker, exchange,
           weight / count(DISTINCT exchange) OVER (PARTITION BY date) AS weight
    FROM ({sql.long_short_legs(_SIGNALS_WITH_EXCHANGE, long_bin=9, by="date, exchange")})"""

BUFFERED_MOMENTUM_BOOK = f"""
    WITH RECURSIVE bins AS MATERIALIZED ({sql.binned(sql.signals(sql.MONTHLY, signal=11))}),
        held AS (
            SELECT date, period, ticker, CASE WHEN bin = 9 THEN 1 ELSE -1 END AS side
            FROM bins WHERE bin IN (0, 9)
            UNION
            SELECT bins.date, bins.period, bins.ticker, side
            FROM held JOIN bins ON bins.ticker = held.ticker AND bins.period = held.period + 1
            WHERE CASE WHEN side = 1 THEN bin IN (7, 8) ELSE bin IN (1, 2) END)
    SELECT date, ticker, side / count(*) OVER (PARTITION BY date, side) AS weight FROM held"""

CAPPED_LIQUIDITY_WEIGHTS = f"""
    WITH RECURSIVE traded AS MATERIALIZED (
            SELECT date, ticker, close * volume AS traded_value,
                   3 / count(*) OVER (PARTITION BY date) AS cap
            FROM ({sql.MONTHLY})
            WHERE isfinite(close) AND close > 0 AND isfinite(volume) AND volume > 0),
        handed_on(date, capped, scale) AS (
            SELECT date, CAST(0 AS BIGINT), 1 / sum(traded_value) FROM traded GROUP BY date
            UNION ALL
            SELECT date, count(*) FILTER (is_over),
                   (1 - sum(cap) FILTER (is_over)) / sum(traded_value) FILTER (NOT is_over)
            FROM (SELECT *, scale * traded_value > cap AS is_over
                  FROM handed_on JOIN traded USING (date))
            GROUP BY date, capped HAVING count(*) FILTER (is_over) > capped)
    SELECT date, ticker, traded_value, least(cap, scale * traded_value) AS weight
    FROM traded JOIN (SELECT date, max(scale) AS scale FROM handed_on GROUP BY date) USING (date)"""

REBALANCE_TRADES = trades(sql.reversal_legs(sql.DAILY, 22))
