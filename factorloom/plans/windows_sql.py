"""Reference SQL that defines the expected results of the sliding-window jobs."""

from factorloom.plans import common_sql as sql
from factorloom.plans.backtests_sql import REVERSAL_BACKTEST_DAILY
from factorloom.plans.portfolios_sql import MOMENTUM_BOOK_DAILY

CALENDAR_WINDOWS = f"""
    SELECT window_start, window_end, ticker, date, ret
    FROM (SELECT lag(date, 11) OVER (ORDER BY date) AS window_start, date AS window_end
          FROM (SELECT DISTINCT date FROM monthly_bars))
    JOIN ({sql.returns(sql.MONTHLY)}) ON date BETWEEN window_start AND window_end"""

WINDOW_TRANSFORM = f"""
    SELECT window_end, ticker, count(*) AS n_returns, round(avg(excess), 12) AS mean_excess,
           round(stddev_samp(excess), 12) AS volatility
    FROM (SELECT *, ret - avg(ret) OVER (PARTITION BY window_end) AS excess
          FROM ({CALENDAR_WINDOWS}) WHERE ret IS NOT NULL)
    GROUP BY ALL"""

WINDOW_PORTFOLIO_GENERATOR = f"""
    WITH members AS (
        SELECT window_end, ticker, stddev_samp(ret) AS volatility FROM ({CALENDAR_WINDOWS})
        GROUP BY ALL HAVING count(ret) = 12 AND volatility > 1e-9)
    SELECT window_end, 0 AS portfolio_id, ticker,
           1 / count(*) OVER (PARTITION BY window_end) AS weight
    FROM members
    UNION ALL
    SELECT window_end, 1, ticker,
           1 / volatility / sum(1 / volatility) OVER (PARTITION BY window_end)
    FROM members"""

WINDOW_CUSTOM_PORTFOLIOS = f"""
    SELECT date AS window_end, bin AS portfolio_id, date, ticker, rev, bin
    FROM ({sql.binned(sql.signals(sql.DAILY, rev=22), "rev")})"""

WINDOW_MOMENTUM_BOOK = MOMENTUM_BOOK_DAILY

WINDOW_LATEST_BOOK = f"""
    WITH legs AS (
        SELECT date, ticker, bin FROM ({sql.binned(sql.signals(sql.DAILY, mom=230), "mom")})
        WHERE bin IN (0, 9))
    SELECT date, ticker, if(bin = 9, 1, -1) / count(*) OVER (PARTITION BY bin) AS weight
    FROM legs WHERE date = (SELECT max(date) FROM legs WHERE bin = 9)"""

WINDOW_REVERSAL_BACKTEST = REVERSAL_BACKTEST_DAILY

WINDOW_CLIPPED_MOMENTUM = f"""
    WITH unbroken AS (
        SELECT window_end, ticker, ln(1 + ret) AS logret
        FROM (SELECT lag(date, 62) OVER (ORDER BY date) AS window_start, date AS window_end
              FROM (SELECT DISTINCT date FROM daily_bars))
        JOIN ({sql.DAILY_RETURNS}) ON date BETWEEN window_start AND window_end
        WHERE ret > -1 AND isfinite(ret)
        QUALIFY count(*) OVER (PARTITION BY window_end, ticker) = 63),
    bounds AS (
        SELECT window_end, avg(logret) - 3 * stddev_samp(logret) AS low,
               avg(logret) + 3 * stddev_samp(logret) AS high
        FROM unbroken GROUP BY ALL)
    SELECT window_end, ticker, sum(logret) AS plain_mom,
           sum(least(greatest(logret, low), high)) AS clipped_mom,
           count(*) FILTER (logret NOT BETWEEN low AND high) AS n_clipped
    FROM unbroken JOIN bounds USING (window_end) GROUP BY ALL"""
