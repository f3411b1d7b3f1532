"""Reference SQL for the expected results of the individual pipeline steps."""

from factorloom.plans import common_sql as sql
from factorloom.plans.loading_sql import ATTRIBUTE_TEXT, FLAT_ASSET_COLUMNS
from factorloom.plans.panels_sql import month_ends

_MOMENTUM = sql.momentum_legs(sql.MONTHLY, 11)

TABLE_SCAN = "SELECT * FROM daily_bars"

TABLE_CREATE_IF_ABSENT = "SELECT * FROM monthly_bars"

TABLE_CREATE_EMPTY = "SELECT * FROM monthly_bars"

TABLE_OVERWRITE = sql.MONTHLY

PROJECT_COLUMNS = "SELECT date, ticker, close FROM daily_bars"

DATE_RANGE_FILTER = f"SELECT * FROM daily_bars WHERE {sql.FINAL_YEAR}"

ASSETS_FLATTEN = f"SELECT {FLAT_ASSET_COLUMNS} FROM asset_records"

JOIN_ATTRIBUTES = f"""
    SELECT {ATTRIBUTE_TEXT} AS text, count(DISTINCT id) AS assets FROM asset_records GROUP BY ALL"""

UNIVERSE_FILTER = f"""
    SELECT DISTINCT snapshot_date, id, symbol FROM asset_records WHERE {sql.INVESTABLE}"""

TIMESTAMP_TO_DATE = f"""
    SELECT {sql.FEED_DATE} AS date, count(*) AS n_rows, count(DISTINCT timestamp) AS timestamps
    FROM bar_feed GROUP BY ALL"""

BARS_NORMALIZE = f"""
    SELECT symbol AS ticker, {sql.FEED_DATE} AS date, {sql.MEASURES}
    FROM bar_feed WHERE frequency = 'daily'"""

SEMI_JOIN_UNIVERSE = (
    f"SELECT * FROM ({BARS_NORMALIZE}) WHERE ticker IN ({sql.UNIVERSE_SYMBOLS})"
)

ANTI_JOIN_NEW_BARS = (
    f"SELECT * FROM ({BARS_NORMALIZE}) ANTI JOIN daily_bars USING (ticker, date)"
)

INGEST_ROW_COUNT = f"""
    SELECT {sql.BATCH} AS batch, count(*) AS inserted_rows
    FROM ({sql.deduplicated_feed("monthly", sql.FIRST_ARRIVAL, sql.STAGEABLE)})
    ANTI JOIN monthly_bars USING (ticker, date) GROUP BY batch"""

LOWERCASE_COLUMNS = """
    SELECT Date AS date, Ticker AS ticker, Open AS open, High AS high, Low AS low, Close AS close,
           Volume AS volume
    FROM stacked_prices"""

DROP_NULL_ROWS = f"SELECT * FROM ({LOWERCASE_COLUMNS}) WHERE COLUMNS(*) IS NOT NULL"

MONTH_KEY = f"""
    SELECT ticker, strftime(date, '%Y-%m') AS month, count(*) AS n_rows
    FROM ({LOWERCASE_COLUMNS}) GROUP BY ALL"""

RESAMPLE_MONTH_END = month_ends(sql.DAILY)

SIMPLE_RETURNS = f"SELECT ticker, date, ret FROM ({sql.returns(sql.MONTHLY)})"

LOG_RETURNS = f"""
    SELECT *, CASE WHEN ret > -1 THEN ln(1 + ret) END AS logret
    FROM ({SIMPLE_RETURNS}) WHERE ret IS NOT NULL"""

ROLLING_SUM = f"""
    SELECT ticker, date,
           CASE WHEN count(logret) OVER recent = 11 THEN sum(logret) OVER recent END AS trailing_ret
    FROM ({LOG_RETURNS}) WINDOW recent AS (PARTITION BY ticker ORDER BY date ROWS 10 PRECEDING)"""

LAG_SIGNAL = f"""
    SELECT *, lag(trailing_ret) OVER (PARTITION BY ticker ORDER BY date) AS known
    FROM ({ROLLING_SUM})"""

MOMENTUM_SIGNAL = (
    f"SELECT *, {sql.lagged_sum(11, by_rows=True)} AS mom FROM ({LOG_RETURNS})"
)

REVERSAL_SIGNAL = (
    f"SELECT *, {sql.lagged_sum(1, by_rows=True)} AS rev FROM ({LOG_RETURNS})"
)

FULL_WINDOW_SIGNAL = (
    f"SELECT ticker, date, ret, mom FROM ({sql.signals(sql.MONTHLY, mom=11)})"
)

MIN_BREADTH_FILTER = f"""
    SELECT * FROM ({FULL_WINDOW_SIGNAL}) QUALIFY count(*) OVER (PARTITION BY date) > 10"""

DECILE_ASSIGN = (
    f"SELECT date, ticker, mom, bin FROM ({sql.binned(FULL_WINDOW_SIGNAL, 'mom')})"
)

DECILE_SELECT = f"SELECT * FROM ({DECILE_ASSIGN}) WHERE bin = 9"

EQUAL_WEIGHTS = f"""
    SELECT date, ticker, rev, bin, 1 / count(*) OVER (PARTITION BY date, bin) AS weight
    FROM ({sql.binned(sql.signals(sql.MONTHLY, rev=1), "rev")})"""

LONG_SHORT_BOOK = f"SELECT ticker, date, ret, signal AS mom, weight FROM ({_MOMENTUM})"

UNION_ALL = f"""
    SELECT date, ticker, weight FROM ({_MOMENTUM})
    UNION ALL SELECT date, ticker, weight FROM ({sql.reversal_legs(sql.MONTHLY, 1)})"""

JOIN_POSITIONS_RETURNS = f"""
    SELECT ticker, date, ret, sign(last_ret) / count(*) OVER (PARTITION BY date) AS weight
    FROM (SELECT *, lag(ret) OVER (PARTITION BY ticker ORDER BY date) AS last_ret
          FROM ({SIMPLE_RETURNS}))
    WHERE last_ret IS NOT NULL"""

WEIGHTED_RETURNS = (
    f"SELECT date, ticker, weight * ret AS weighted_ret FROM ({_MOMENTUM})"
)

PORTFOLIO_RETURN = sql.portfolio_returns(_MOMENTUM)

CUMULATIVE_RETURN = (
    f"SELECT date, cumprod FROM ({sql.cumulative_returns(PORTFOLIO_RETURN)})"
)

CUMULATIVE_LOG_RETURN = (
    f"SELECT date, cumsum FROM ({sql.cumulative_returns(PORTFOLIO_RETURN)})"
)
