"""Reference SQL for the expected results of the signal and decile jobs."""

from factorloom.plans import common_sql as sql


def _clipped_zscore(signal: str) -> str:
    return f"""
        CASE WHEN min({signal}) OVER day = max({signal}) OVER day THEN 0
             ELSE greatest(-3, least(3, ({signal} - avg({signal}) OVER day)
                                        / stddev_samp({signal}) OVER day)) END"""


ROLLING_SIGNALS = f"""
    SELECT *, CASE WHEN ret > -1 THEN ln(1 + ret) END AS logret,
           {sql.lagged_sum(230, by_rows=True)} AS mom, {sql.lagged_sum(22, by_rows=True)} AS rev
    FROM ({sql.DAILY_RETURNS})"""

FULL_WINDOW_SIGNALS = f"""
    SELECT ticker, date, ret, {sql.lagged_sum(230)} AS mom, {sql.lagged_sum(22)} AS rev
    FROM ({sql.panel(sql.DAILY)}) QUALIFY rev IS NOT NULL AND ret IS NOT NULL"""

BLENDED_SIGNAL_SCORES = f"""
    SELECT *, (mom_z - rev_z) / 2 AS score
    FROM (SELECT date, ticker, {_clipped_zscore("mom")} AS mom_z, {_clipped_zscore("rev")} AS rev_z
          FROM ({sql.signals(sql.DAILY, mom=230, rev=22)})
          WINDOW day AS (PARTITION BY date) QUALIFY count(*) OVER day > 10)"""

DECILE_BREAKPOINTS = sql.breakpoints(sql.signals(sql.DAILY, signal=22))

DECILE_PORTFOLIOS = f"""
    SELECT date, ticker, mom, bin, 1 / count(*) OVER (PARTITION BY date, bin) AS weight
    FROM ({sql.binned(sql.signals(sql.MONTHLY, mom=11), "mom")})"""
