"""Reference SQL for the expected results of the model jobs that have closed-form solutions."""

from factorloom.plans import common_sql as sql

ROLLING_MARKET_BETA = f"""
    SELECT ticker, date, market_ret,
           CASE WHEN var_samp(market_ret) OVER recent >= 1e-12
                THEN round(regr_slope(ret, market_ret) OVER recent, 10) END AS beta
    FROM (SELECT *, avg(ret) OVER (PARTITION BY date) AS market_ret FROM ({sql.DAILY_RETURNS}))
    WINDOW recent AS (PARTITION BY ticker ORDER BY date ROWS 62 PRECEDING)
    QUALIFY count(*) OVER recent = 63"""

CROSS_SECTION_REGRESSION = f"""
    WITH scored AS ({sql.signals(sql.DAILY, mom=230, rev=22)}),
        slopes AS (
            SELECT date, count(*) AS n,
                   CASE WHEN min(mom) < max(mom) AND min(rev) < max(rev)
                             AND corr(mom, rev) ^ 2 <= 0.999999
                             THEN 1 - corr(mom, rev) ^ 2 END AS apart,
                   (regr_slope(ret, mom) - regr_slope(ret, rev) * regr_slope(rev, mom)) / apart
                       AS mom_slope,
                   (regr_slope(ret, rev) - regr_slope(ret, mom) * regr_slope(mom, rev)) / apart
                       AS rev_slope,
                   avg(ret) - mom_slope * avg(mom) - rev_slope * avg(rev) AS intercept
            FROM scored GROUP BY date HAVING n > 10)
    SELECT date, n, intercept, mom_slope, rev_slope,
           CASE WHEN min(ret) < max(ret)
                THEN 1 - avg((ret - intercept - mom_slope * mom - rev_slope * rev) ^ 2)
                         / var_pop(ret)
           END AS r_squared
    FROM scored JOIN slopes USING (date) GROUP BY date, n, intercept, mom_slope, rev_slope"""

SIGNAL_PREMIUM_SUMMARY = f"""
    WITH premiums AS (
        SELECT term, premium, avg(premium) OVER (PARTITION BY term) AS mean,
               count(*) OVER (PARTITION BY term) AS periods,
               row_number() OVER (PARTITION BY term ORDER BY date) AS turn
        FROM ({CROSS_SECTION_REGRESSION})
        UNPIVOT (premium FOR term IN (intercept, mom_slope, rev_slope)))
    SELECT term, a.periods, a.mean,
           sqrt(sum((1 - abs(a.turn - b.turn) / 6) * (a.premium - a.mean) * (b.premium - a.mean)))
               / a.periods AS std_error,
           a.mean / nullif(std_error, 0) AS t_value
    FROM premiums a JOIN premiums b USING (term)
    WHERE abs(a.turn - b.turn) <= 5 GROUP BY term, a.periods, a.mean"""

DECAYED_VOLATILITY = f"""
    SELECT ticker, date, ret,
           sqrt(252 * list_reduce(squares, lambda so_far, square: 0.94 * so_far + 0.06 * square))
               AS volatility
    FROM (SELECT *, list(ret * ret) OVER (PARTITION BY ticker ORDER BY date) AS squares
          FROM ({sql.DAILY_RETURNS}))"""
