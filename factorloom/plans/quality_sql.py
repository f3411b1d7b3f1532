"""Reference SQL for the expected results of the data quality jobs."""

from factorloom.plans import common_sql as sql
from factorloom.plans.panels_sql import VENDOR_DAYS, month_ends

_HAS_VALID_CLOSE = "isfinite(close) AND close > 0"
_HAS_VALID_CLOSE_AND_VOLUME = f"{_HAS_VALID_CLOSE} AND isfinite(volume) AND volume > 0"
_HAS_VALID_OHLC = " AND ".join(
    f"isfinite({col}) AND {col} > 0" for col in ("open", "high", "low", "close")
)

VALIDATE_FEED = f"""
    SELECT DISTINCT bar_id, symbol,
           CASE WHEN symbol IS NULL OR timestamp IS NULL THEN 'null_key'
                WHEN frequency NOT IN ('daily', 'monthly') THEN 'bad_frequency'
                WHEN symbol NOT IN (SELECT symbol FROM asset_records) THEN 'unknown_symbol'
                WHEN {sql.FEED_DATE} NOT BETWEEN start_date AND end_date THEN 'out_of_range'
                WHEN ({_HAS_VALID_OHLC}) IS NOT TRUE THEN 'bad_price'
                WHEN high < open OR high < close OR low > open OR low > close THEN 'bad_high_low'
                WHEN volume < 0 OR NOT isfinite(volume) THEN 'bad_volume' END AS reason
    FROM bar_feed WHERE reason IS NOT NULL"""

BAR_VERSION_HISTORY = f"""
    WITH delivered AS (
            SELECT DISTINCT frequency, symbol AS ticker, {sql.FEED_DATE} AS date,
                   received_at, bar_id,
                   struct_pack({sql.MEASURES}) AS bar
            FROM bar_feed WHERE symbol IS NOT NULL AND timestamp IS NOT NULL),
        compared AS (
            SELECT *, bar IS DISTINCT FROM lag(bar) OVER (
                PARTITION BY frequency, ticker, date ORDER BY {sql.FIRST_ARRIVAL}) AS differs
            FROM delivered),
        numbered AS (
            SELECT *, count(*) FILTER (differs) OVER (
                PARTITION BY frequency, ticker, date ORDER BY {sql.FIRST_ARRIVAL}) AS version
            FROM compared)
    SELECT frequency, ticker, date, version, unnest(first(bar)), min(received_at) AS known_from,
           lead(min(received_at)) OVER (PARTITION BY frequency, ticker, date ORDER BY version)
               AS known_to,
           count(*) AS deliveries
    FROM numbered GROUP BY frequency, ticker, date, version"""

MISSING_BAR_RANGES = f"""
    WITH wanted AS (
            SELECT symbol AS ticker, unnest((SELECT list(DISTINCT date) FROM daily_bars)) AS date
            FROM ({sql.UNIVERSE_SYMBOLS})),
        counted AS (
            SELECT *, count(held) OVER (PARTITION BY ticker ORDER BY date) AS held_before,
                   count(held) OVER (PARTITION BY ticker) AS held_in_all
            FROM wanted
            LEFT JOIN (SELECT DISTINCT ticker, date, true AS held FROM daily_bars)
                USING (ticker, date))
    SELECT ticker, min(date) AS from_date, max(date) AS to_date, count(*) AS periods,
           CASE WHEN held_in_all = 0 THEN 'all' WHEN held_before = 0 THEN 'leading'
                WHEN held_before = held_in_all THEN 'trailing' ELSE 'inner' END AS kind
    FROM counted WHERE held IS NULL GROUP BY ticker, held_before, held_in_all"""

SUSPECT_PRICES = f"""
    WITH ratios AS (
            SELECT ticker, date, close, round(close / lag(close) OVER own, 10) AS ratio,
                   {" AND ".join(f"close = lag(close, {offset}) OVER own" for offset in range(1, 5))}
                       AS stuck
            FROM ({sql.bars("daily", _HAS_VALID_CLOSE)}) WINDOW own AS (PARTITION BY ticker ORDER BY date)),
        moves AS (SELECT *, CASE WHEN ratio > 1.4 THEN 1 WHEN ratio < 0.7 THEN -1 END AS way
                  FROM ratios)
    SELECT ticker, date, close, ratio,
           CASE WHEN way = -lead(way) OVER own THEN 'spike'
                WHEN way = -lag(way) OVER own THEN 'rebound'
                WHEN way IS NOT NULL THEN 'jump' WHEN stuck THEN 'stale' END AS flag
    FROM moves WINDOW own AS (PARTITION BY ticker ORDER BY date) QUALIFY flag IS NOT NULL"""

REBASED_TICKERS = f"""
    WITH restated AS (
        SELECT ticker, date, fed.close / held.close AS factor, fed.volume / held.volume AS shares
        FROM ({sql.bars("daily", _HAS_VALID_CLOSE_AND_VOLUME)}) held
        JOIN (FROM ({sql.deduplicated_feed("daily", sql.LAST_ARRIVAL)}) WHERE {_HAS_VALID_CLOSE_AND_VOLUME}) fed
            USING (ticker, date)
        WHERE abs(factor - 1) > 0.04 AND abs(factor * shares - 1) < 0.02)
    SELECT ticker, price_factor, count(*) AS days, min(date) AS from_date, max(date) AS to_date
    FROM restated
    JOIN (SELECT ticker, median(factor) AS price_factor, count(*) AS n FROM restated GROUP BY ALL)
        USING (ticker)
    WHERE abs(factor / price_factor - 1) < 0.02
    GROUP BY ticker, price_factor, n HAVING days > greatest(1, n / 2)"""

RECONCILE_MONTHLY_BARS = f"""
    SELECT ticker, month, {sql.finite("daily.close")} AS daily_close,
           {sql.finite("monthly.close")} AS monthly_close,
           CASE WHEN monthly.date IS NULL THEN 'daily_only'
                WHEN daily.date IS NULL THEN 'monthly_only'
                WHEN daily_close IS NULL OR monthly_close IS NULL THEN 'no_close'
                WHEN daily_close = monthly_close THEN 'equal' ELSE 'different' END AS status
    FROM ({month_ends(sql.DAILY)}) daily
    FULL JOIN ({month_ends(sql.MONTHLY)}) monthly USING (ticker, month)"""

RECONCILE_VENDORS = f"""
    WITH gaps AS (
        SELECT ticker, date, round(abs((ours.close / lag(ours.close) OVER own - 1)
                                       - (theirs.close / lag(theirs.close) OVER own - 1)),
                                       10) AS gap
        FROM ({sql.bars("daily", _HAS_VALID_CLOSE)}) ours
        JOIN (SELECT * FROM ({VENDOR_DAYS}) WHERE {_HAS_VALID_CLOSE}) theirs USING (ticker, date)
        WINDOW own AS (PARTITION BY ticker ORDER BY date))
    SELECT ticker, count(*) AS days, avg(gap) AS mean_gap, max(gap) AS max_gap,
           count(*) FILTER (gap > 0.01) AS breaks, first(date ORDER BY gap DESC, date) AS worst_date
    FROM gaps WHERE gap IS NOT NULL GROUP BY ticker"""

SYMBOL_LINEAGE = """
    WITH RECURSIVE carried AS (SELECT DISTINCT id, symbol FROM asset_records),
        reached(symbol, other) AS (
            SELECT symbol, symbol FROM carried
            UNION
            SELECT reached.symbol, far.symbol
            FROM reached JOIN carried near ON near.symbol = other JOIN carried far USING (id)),
        families AS (SELECT symbol, min(other) AS family FROM reached GROUP BY symbol)
    SELECT DISTINCT symbol, family, count(DISTINCT symbol) OVER (PARTITION BY family) AS symbols,
           count(DISTINCT id) OVER (PARTITION BY family) AS assets
    FROM families JOIN carried USING (symbol)"""
