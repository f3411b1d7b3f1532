"""Reference SQL for the final results of the streaming jobs, over the full recorded tables."""

from factorloom.plans import common_sql as sql
from factorloom.plans.loading_sql import inserted_bars

_FIRST_BARS = sql.deduplicated_feed("daily", sql.FIRST_ARRIVAL)
_LAST_BARS = sql.deduplicated_feed("daily", sql.LAST_ARRIVAL)

STREAM_INGEST_BARS = inserted_bars("daily")

STREAM_LATEST_BARS = f"""
    SELECT ticker, date, {sql.MEASURES}, received_at FROM ({_LAST_BARS})
    QUALIFY date = max(date) OVER (PARTITION BY ticker)"""

STREAM_MONTH_END_CLOSES = f"""
    SELECT ticker, CAST(date_trunc('month', date) AS DATE) AS month, max(date) AS last_date,
           last(close ORDER BY date) AS close, count(*) AS days,
           sum({sql.finite("volume")}) AS volume
    FROM ({_LAST_BARS}) GROUP BY ALL"""

STREAM_REVERSAL_SIGNAL = f"""
    SELECT ticker, date, ret, {sql.lagged_sum(22, by_rows=True)} AS rev
    FROM ({sql.returns(_FIRST_BARS)}) WHERE ret IS NOT NULL"""

STREAM_LIVE_PORTFOLIO = sql.latest_weights(sql.reversal_legs(_FIRST_BARS, 22))

STREAM_FEED_MONITOR = f"""
    SELECT received_date, frequency, count(*) AS n_rows, count(DISTINCT bar_id) AS deliveries,
           count(DISTINCT bar_id) FILTER (symbol IS NULL OR timestamp IS NULL) AS null_keys,
           count(DISTINCT bar_id) FILTER (received_date - end_date > 5) AS late,
           CAST(max(received_date - end_date) AS INT) AS max_lag_days
    FROM (SELECT *, {sql.RECEIVED_DATE} AS received_date FROM bar_feed) GROUP BY ALL"""

STREAM_BOOK_RETURNS = f"""
    SELECT book_id, date, count(*) AS positions, count(ret) FILTER (isfinite(weight)) AS priced,
           coalesce(sum(weight * ret) FILTER (isfinite(weight)), 0) AS portfolio_ret
    FROM book_positions LEFT JOIN ({sql.DAILY_RETURNS}) USING (ticker, date)
    WHERE book_id IN (SELECT book_id FROM books WHERE frequency = 'daily') GROUP BY ALL"""
