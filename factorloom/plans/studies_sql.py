"""Reference SQL for the expected results of the signal studies."""

from factorloom.plans import common_sql as sql


def _spreads_by_lookback(bars_sql: str, lookbacks: list[int]) -> str:
    return " UNION ALL ".join(
        f"SELECT {lookback} AS lookback, * FROM ({sql.spreads(sql.signals(bars_sql, signal=lookback))})"
        for lookback in lookbacks
    )


def _mean_rank(column: str) -> str:
    return f"""(rank() OVER (PARTITION BY date, horizon ORDER BY {column})
                + count(*) OVER (PARTITION BY date, horizon ORDER BY {column})) / 2"""


_MOMENTUM_BINS = sql.binned(sql.signals(sql.MONTHLY, signal=11))
_BOTH_SIGNALS = sql.signals(sql.MONTHLY, mom=11, rev=1)

DECILE_RETURNS = f"""
    SELECT date, bin, count(*) AS members, avg(ret) AS mean_ret,
           product(1 + avg(ret)) OVER (PARTITION BY bin ORDER BY date) - 1 AS cumprod
    FROM ({_MOMENTUM_BINS}) GROUP BY date, bin"""

DECILE_TRANSITIONS = f"""
    WITH bins AS ({_MOMENTUM_BINS})
    SELECT early.bin AS from_bin, coalesce(late.bin, -1) AS to_bin, count(*) AS moves,
           count(*) / sum(count(*)) OVER (PARTITION BY early.bin) AS share
    FROM bins early
    LEFT JOIN bins late ON late.ticker = early.ticker AND late.period = early.period + 1
    WHERE early.date < (SELECT max(date) FROM monthly_bars)
    GROUP BY early.bin, to_bin"""

DOUBLE_SORT_RETURNS = f"""
    SELECT date, by_mom.bin // 2 AS mom_group, by_rev.bin // 2 AS rev_group,
           count(*) AS members, avg(by_mom.ret) AS mean_ret
    FROM ({sql.binned(_BOTH_SIGNALS, "mom")}) by_mom
    JOIN ({sql.binned(_BOTH_SIGNALS, "rev")}) by_rev USING (date, ticker)
    GROUP BY ALL"""

LOOKBACK_SWEEP = f"""
    SELECT lookback, count(*) AS periods, avg(spread) AS mean_ret,
           stddev_samp(spread) AS volatility,
           product(1 + spread) - 1 AS total_ret
    FROM ({_spreads_by_lookback(sql.DAILY, [5, 22, 63, 126, 230])}) GROUP BY lookback"""

WALK_FORWARD_LOOKBACK = f"""
    WITH complete AS (
            SELECT * FROM ({_spreads_by_lookback(sql.MONTHLY, [1, 3, 6, 11])})
            QUALIFY count(*) OVER (PARTITION BY date) = 4),
        records AS (
            SELECT date, lookback, avg(spread) OVER past AS past_mean, spread AS portfolio_ret
            FROM complete
            WINDOW past AS (
                PARTITION BY lookback ORDER BY date ROWS BETWEEN 6 PRECEDING AND 1 PRECEDING)
            QUALIFY count(*) OVER past = 6)
    SELECT * FROM records
    QUALIFY row_number() OVER (
        PARTITION BY date ORDER BY round(past_mean, 10) DESC, lookback) = 1"""

SIGNAL_RANK_CORRELATION = f"""
    WITH pairs AS (
        SELECT early.date, horizon, signal, round(late.ret, 10) AS outcome
        FROM (SELECT *, unnest([0, 1, 5, 21]) AS horizon
              FROM ({sql.signals(sql.DAILY, signal=22)})) early
        JOIN ({sql.panel(sql.DAILY)}) late
            ON late.ticker = early.ticker AND late.period = early.period + horizon
        WHERE late.ret IS NOT NULL)
    SELECT date, horizon, count(*) AS n,
           CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN round(corr(x, y), 12) END
               AS rank_correlation
    FROM (SELECT date, horizon, {_mean_rank("signal")} AS x, {_mean_rank("outcome")} AS y
          FROM pairs)
    GROUP BY date, horizon HAVING n > 10"""

PRICE_SHOCK_EVENT_STUDY = f"""
    WITH excesses AS (
            SELECT *, ret - avg(ret) OVER (PARTITION BY date) AS excess
            FROM ({sql.panel(sql.DAILY)}) WHERE ret IS NOT NULL),
        shocks AS (
            SELECT ticker, period AS event_period, CAST(year(date) AS INT) AS year,
                   CASE WHEN excess > 0 THEN 'up' ELSE 'down' END AS direction
            FROM excesses
            WINDOW past AS (PARTITION BY ticker ORDER BY date
                            ROWS BETWEEN 63 PRECEDING AND 1 PRECEDING)
            QUALIFY count(*) OVER past = 63 AND stddev_samp(excess) OVER past > 1e-9
                AND abs(excess) > 3 * stddev_samp(excess) OVER past)
    SELECT *, sum(mean_excess) OVER (PARTITION BY year, direction ORDER BY horizon) AS cum_excess
    FROM (SELECT year, direction, CAST(period - event_period AS INT) AS horizon, count(*) AS n,
                 avg(excess) AS mean_excess
          FROM shocks JOIN excesses USING (ticker)
          WHERE period - event_period BETWEEN -5 AND 22 GROUP BY ALL)"""
