"""Reference SQL for the expected results of the panel and calendar jobs."""

from factorloom.plans import common_sql as sql
from factorloom.plans.loading_sql import restated

VENDOR_DAYS = """
    SELECT CAST(Date AS DATE) AS date, Ticker AS ticker,
           Open AS open, High AS high, Low AS low, Close AS close, Volume AS volume
    FROM stacked_prices prices
    QUALIFY row_number() OVER (
        PARTITION BY Ticker, CAST(prices.Date AS DATE) ORDER BY prices.Date DESC) = 1"""


def month_ends(source: str) -> str:
    """Build a query for the latest row per ticker and month."""
    return f"""
        SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month, date, close FROM ({source})
        QUALIFY date = max(date) OVER (PARTITION BY ticker, date_trunc('month', date))"""


LOAD_DAILY_RETURNS = sql.returns(sql.bars("daily", sql.FINAL_YEAR))

LOAD_MONTHLY_RETURNS = sql.returns(sql.bars("monthly", sql.FIVE_YEARS))

_UNADJUSTED_PRICES = f"""
    SELECT ticker, date, close / factor AS close, ret AS adjusted_ret
    FROM ({sql.returns(restated("daily"))})"""

SPLIT_ADJUSTED_RETURNS = f"""
    SELECT ticker, date, adjusted_ret, ret AS unadjusted_ret FROM ({sql.returns(_UNADJUSTED_PRICES)})"""

STACK_WIDE_PRICES = """
    SELECT Date AS date, label[strpos(label, '_') + 1:] AS ticker,
           max(price) FILTER (label ^@ 'Open_') AS open,
           max(price) FILTER (label ^@ 'High_') AS high,
           max(price) FILTER (label ^@ 'Low_') AS low,
           max(price) FILTER (label ^@ 'Close_') AS close,
           max(price) FILTER (label ^@ 'Volume_') AS volume
    FROM wide_prices UNPIVOT INCLUDE NULLS (price FOR label IN (COLUMNS(* EXCLUDE (Date))))
    GROUP BY ALL"""

CLEAN_PRICES_DAILY = (
    f"SELECT * FROM ({sql.returns(VENDOR_DAYS)}) WHERE COLUMNS(*) IS NOT NULL"
)

CLEAN_PRICES_MONTHLY = f"""
    SELECT date, ticker, close, ret FROM ({sql.returns(month_ends(VENDOR_DAYS))})
    WHERE close IS NOT NULL AND ret IS NOT NULL"""

TRADING_CALENDAR = """
    SELECT frequency, date, CAST(row_number() OVER dates AS INT) AS date_idx,
           lag(date) OVER dates AS previous_date, count(DISTINCT ticker) AS tickers
    FROM (SELECT 'daily' AS frequency, * FROM daily_bars
          UNION ALL SELECT 'monthly', * FROM monthly_bars)
    GROUP BY frequency, date
    WINDOW dates AS (PARTITION BY frequency ORDER BY date)"""

DAILY_TO_MONTHLY_BARS = f"""
    SELECT ticker, CAST(date_trunc('month', day) AS DATE) AS date,
           first(open ORDER BY day) AS open, max(high) AS high, min(low) AS low,
           last(close ORDER BY day) AS close,
           sum(volume) AS volume, sum(trade_count) AS trade_count,
           sum(vwap * volume) FILTER (volume > 0)
               / sum(volume) FILTER (volume > 0 AND vwap IS NOT NULL) AS vwap,
           max(day) AS last_date, count(*) AS days
    FROM (SELECT ticker, date AS day,
                 {", ".join(f"{sql.finite(name)} AS {name}" for name in sql.MEASURES.split(", "))}
          FROM ({sql.DAILY}))
    GROUP BY ALL"""

UNIVERSE_HISTORY = f"""
    WITH snapshots AS (
            SELECT snapshot_date, lag(snapshot_date) OVER days AS earlier,
                   lead(snapshot_date) OVER days AS later
            FROM (SELECT DISTINCT snapshot_date FROM asset_records)
            WINDOW days AS (ORDER BY snapshot_date)),
        members AS (
            SELECT *, coalesce(earlier <> lag(snapshot_date) OVER own, true) AS joins
            FROM (SELECT DISTINCT symbol, snapshot_date FROM asset_records WHERE {sql.INVESTABLE})
            JOIN snapshots USING (snapshot_date)
            WINDOW own AS (PARTITION BY symbol ORDER BY snapshot_date))
    SELECT symbol AS ticker, min(snapshot_date) AS valid_from,
           last(later ORDER BY snapshot_date) AS valid_to, count(*) AS snapshots
    FROM (SELECT *, count_if(joins) OVER (PARTITION BY symbol ORDER BY snapshot_date) AS spell
          FROM members)
    GROUP BY symbol, spell"""
