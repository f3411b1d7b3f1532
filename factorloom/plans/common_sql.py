"""Shared DuckDB SQL for composing expected results. Query builders return complete queries."""

MEASURES = "open, high, low, close, volume, trade_count, vwap"
FEED_DATE = "CAST(timezone('UTC', timestamp) AS DATE)"
RECEIVED_DATE = "CAST(timezone('UTC', received_at) AS DATE)"
BATCH = "upper(frequency) || '_' || start_date || '_' || end_date"
INVESTABLE = "asset_class = 'us_equity' AND status = 'active' AND tradable AND fractionable AND shortable"
LATEST_SNAPSHOT = "snapshot_date = (SELECT max(snapshot_date) FROM asset_records)"
UNIVERSE_SYMBOLS = f"""
    SELECT DISTINCT symbol FROM asset_records WHERE {INVESTABLE} AND {LATEST_SNAPSHOT}"""
STAGEABLE = (
    f"symbol IN ({UNIVERSE_SYMBOLS}) AND {FEED_DATE} BETWEEN start_date AND end_date"
)

FIVE_YEARS = "date BETWEEN DATE '2020-01-01' AND DATE '2024-12-31'"
FINAL_YEAR = "date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'"

FIRST_ARRIVAL = "received_at, bar_id"
LAST_ARRIVAL = "received_at DESC, bar_id DESC"


def finite(expr: str) -> str:
    """Build an expression that replaces non-finite values with null."""
    return f"CASE WHEN isfinite({expr}) THEN {expr} END"


def bars(frequency: str, where: str = "true") -> str:
    """Build a query for the distinct rows of a core table."""
    return f"SELECT DISTINCT * FROM {frequency}_bars WHERE {where}"


def deduplicated_feed(frequency: str, order_by: str, where: str = "true") -> str:
    """Build a query for the first feed row per ``ticker`` and ``date``, ranked by ``order_by``."""
    return f"""
        SELECT symbol AS ticker, {FEED_DATE} AS date, * FROM bar_feed
        WHERE frequency = '{frequency}' AND symbol IS NOT NULL AND timestamp IS NOT NULL AND {where}
        QUALIFY row_number() OVER (PARTITION BY symbol, {FEED_DATE} ORDER BY {order_by}) = 1"""


def returns(source: str) -> str:
    """Build a query that adds ``ret``, the simple return on forward-filled closes."""
    return f"""
        SELECT * EXCLUDE (filled),
               filled / nullif(lag(filled) OVER (PARTITION BY ticker ORDER BY date), 0) - 1 AS ret
        FROM (SELECT *, last_value({finite("close")} IGNORE NULLS)
                            OVER (PARTITION BY ticker ORDER BY date) AS filled
              FROM ({source}))"""


def panel(source: str) -> str:
    """Build a return panel query with ``period`` as a 1-based date index."""
    return f"""
        SELECT ticker, date, ret, dense_rank() OVER (ORDER BY date) AS period
        FROM ({returns(source)})"""


def lagged_sum(lookback: int, by_rows: bool = False) -> str:
    """Build an expression summing log returns over the preceding ``lookback`` periods or rows."""
    order = "date ROWS" if by_rows else "period RANGE"
    window = f"(PARTITION BY ticker ORDER BY {order} BETWEEN {lookback} PRECEDING AND 1 PRECEDING)"
    log_return = "CASE WHEN ret > -1 THEN ln(1 + ret) END"
    return f"""
        CASE WHEN count({log_return}) OVER {window} = {lookback}
             THEN round(sum({log_return}) OVER {window}, 10) END"""


def signals(source: str, **lookbacks: int) -> str:
    """Build a query for panel rows where ``ret`` and all named signals are non-null."""
    columns = ", ".join(
        f"{lagged_sum(periods)} AS {name}" for name, periods in lookbacks.items()
    )
    all_not_null = " AND ".join(f"{name} IS NOT NULL" for name in ["ret", *lookbacks])
    return f"SELECT * FROM (SELECT *, {columns} FROM ({panel(source)})) WHERE {all_not_null}"


def breakpoints(source: str, signal: str = "signal", by: str = "date") -> str:
    """Build a query for the decile breakpoints of each cross-section with more than ten rows."""
    return f"""
        SELECT {by}, CAST(k AS INT) AS k, n, sorted[((n - 1) * k + 5) // 10 + 1] AS breakpoint
        FROM (SELECT {by}, count(*) AS n, list({signal} ORDER BY {signal}) AS sorted,
                     unnest(range(1, 11)) AS k
              FROM ({source}) GROUP BY {by} HAVING n > 10)"""


def binned(source: str, signal: str = "signal", by: str = "date") -> str:
    """Build a query that adds the cross-section size ``n`` and the decile ``bin`` (0-9)."""
    return f"""
        WITH scored AS ({source})
        SELECT scored.*, n, CAST(len([e FOR e IN edges IF e < {signal}]) AS INT) AS bin
        FROM scored JOIN (
            SELECT {by}, n, list(breakpoint) AS edges
            FROM ({breakpoints("FROM scored", signal, by)}) WHERE k < 10 GROUP BY ALL
        ) USING ({by})"""


def long_short_legs(source: str, long_bin: int, by: str = "date") -> str:
    """Build a query for top and bottom decile rows, with equal ``weight`` within each leg."""
    return f"""
        SELECT *, CASE WHEN bin = {long_bin} THEN 1 ELSE -1 END
                      / count(*) OVER (PARTITION BY {by}, bin) AS weight
        FROM ({binned(source, by=by)}) WHERE bin IN (0, 9)
        QUALIFY count(DISTINCT bin) OVER (PARTITION BY {by}) = 2"""


def momentum_legs(source: str, lookback: int) -> str:
    """Build a query for momentum positions: long the top decile, short the bottom."""
    return long_short_legs(signals(source, signal=lookback), long_bin=9)


def reversal_legs(source: str, lookback: int) -> str:
    """Build a query for reversal positions: long the bottom decile, short the top."""
    return long_short_legs(signals(source, signal=lookback), long_bin=0)


def spreads(source: str) -> str:
    """Build a query for the top-minus-bottom decile spread in mean returns per date."""
    return f"""
        SELECT date, n, avg(ret) FILTER (bin = 9) - avg(ret) FILTER (bin = 0) AS spread
        FROM ({binned(source)}) GROUP BY ALL HAVING spread IS NOT NULL"""


def portfolio_returns(positions: str) -> str:
    """Build a query that sums weighted position returns per date."""
    return f"""
        SELECT date, coalesce(sum(weight * ret), 0) AS portfolio_ret
        FROM ({positions}) GROUP BY date"""


def cumulative_returns(source: str, partition_clause: str = "") -> str:
    """Build a query that adds log, compounded and cumulative log returns to a return series."""
    return f"""
        SELECT *, product(1 + portfolio_ret) OVER so_far - 1 AS cumprod,
               CASE WHEN min(portfolio_ret) OVER so_far > -1
                    THEN sum(portfolio_logret) OVER so_far END AS cumsum
        FROM (SELECT *, CASE WHEN portfolio_ret > -1 THEN ln(1 + portfolio_ret) END
                            AS portfolio_logret
              FROM ({source}))
        WINDOW so_far AS ({partition_clause} ORDER BY date)"""


def latest_weights(positions: str) -> str:
    """Build a query for the position weights on the latest date."""
    return f"SELECT date, ticker, weight FROM ({positions}) QUALIFY date = max(date) OVER ()"


DAILY = bars("daily")
MONTHLY = bars("monthly")
DAILY_RETURNS = (
    f"SELECT ticker, date, ret FROM ({returns(DAILY)}) WHERE ret IS NOT NULL"
)
