"""Reference SQL for the expected results of the jobs that analyze submitted books."""

from factorloom.plans import common_sql as sql

# Positions inner-joined to bars. Returns use only the bars within each book's date range.
_MATCHED_POSITIONS = f"""
    WITH own_bars AS (
        SELECT book_id, ticker, date,
               last_value({sql.finite("close")} IGNORE NULLS)
                   OVER (PARTITION BY book_id, ticker ORDER BY date) AS filled
        FROM books JOIN (SELECT DISTINCT book_id, ticker FROM book_positions) USING (book_id)
        JOIN (SELECT 'daily' AS frequency, * FROM ({sql.DAILY})
              UNION ALL SELECT 'monthly', * FROM ({sql.MONTHLY})) USING (frequency, ticker)
        WHERE date >= start_date AND (end_date IS NULL OR date <= end_date))
    SELECT book_id, date, ticker, weight, {sql.finite("weight * ret")} AS earned
    FROM book_positions JOIN (
        SELECT *, filled / nullif(lag(filled) OVER own, 0) - 1 AS ret FROM own_bars
        WINDOW own AS (PARTITION BY book_id, ticker ORDER BY date)
    ) USING (book_id, ticker, date)"""

_HOLDINGS = f"""
    SELECT book_id, date, ticker, round(sum({sql.finite("weight")}), 10) AS holding
    FROM book_positions WHERE ticker IS NOT NULL GROUP BY ALL"""

BOOK_SERIES = f"""
    SELECT book_id, date, coalesce(sum(earned), 0) AS portfolio_ret
    FROM ({_MATCHED_POSITIONS}) GROUP BY ALL"""

_WEALTH = f"""
    SELECT *, 1 - wealth / greatest(1, max(wealth) OVER own) AS drawdown,
           lead(date) OVER own AS next_date
    FROM (SELECT *, product(1 + portfolio_ret) OVER (PARTITION BY book_id ORDER BY date) AS wealth
          FROM ({BOOK_SERIES}))
    WINDOW own AS (PARTITION BY book_id ORDER BY date)"""


def _turnover_sql(holdings: str, date_source: str) -> str:
    """Build a query summing absolute changes in holdings per book and date in ``date_source``."""
    return f"""
        WITH turns AS (
                SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY date) AS turn
                FROM (SELECT DISTINCT book_id, date FROM ({date_source}))),
            held AS (SELECT * FROM ({holdings}) JOIN turns USING (book_id, date)),
            changes AS (
                SELECT book_id, turn, abs(coalesce(holding, 0) - coalesce(earlier, 0)) AS traded
                FROM held
                FULL JOIN (SELECT book_id, turn + 1 AS turn, ticker, holding AS earlier FROM held)
                    USING (book_id, turn, ticker))
        SELECT book_id, date, coalesce(sum(traded), 0) AS turnover
        FROM turns LEFT JOIN changes USING (book_id, turn) GROUP BY ALL"""


_MATCHED_HOLDINGS = f"""
    SELECT book_id, date, ticker, sum({sql.finite("weight")}) AS holding
    FROM ({_MATCHED_POSITIONS}) GROUP BY ALL"""

BOOK_BACKTESTS = sql.cumulative_returns(BOOK_SERIES, "PARTITION BY book_id")

UNEVALUABLE_BOOKS = "SELECT * FROM books WHERE frequency NOT IN ('daily', 'monthly')"

BOOK_NET_RETURNS = f"""
    SELECT *, product(1 + net_ret) OVER (PARTITION BY book_id ORDER BY date) - 1 AS net_cumprod
    FROM (SELECT book_id, date, portfolio_ret, 0.001 * turnover AS cost,
                 portfolio_ret - cost AS net_ret
          FROM ({BOOK_SERIES})
          JOIN ({_turnover_sql(_MATCHED_HOLDINGS, _MATCHED_POSITIONS)}) USING (book_id, date))"""

BOOK_PERFORMANCE = f"""
    SELECT book_id, count(*) AS periods, last(wealth ORDER BY date) - 1 AS total_ret,
           per_year * avg(portfolio_ret) AS annual_ret,
           sqrt(per_year) * stddev_samp(portfolio_ret) AS annual_vol,
           CASE WHEN annual_vol > 1e-12 THEN annual_ret / annual_vol END AS sharpe,
           max(drawdown) AS max_drawdown
    FROM ({_WEALTH})
    JOIN (SELECT book_id, CASE frequency WHEN 'daily' THEN 252 ELSE 12 END AS per_year FROM books)
        USING (book_id)
    GROUP BY book_id, per_year"""

BOOK_DRAWDOWNS = f"""
    SELECT book_id, min(date) AS from_date, max(date) AS to_date, count(*) AS periods,
           max(drawdown) AS depth, last(next_date ORDER BY date) AS recovered_on
    FROM (SELECT *, max(date) FILTER (drawdown <= 1e-9) OVER (PARTITION BY book_id ORDER BY date)
                        AS last_afloat
          FROM ({_WEALTH}))
    WHERE drawdown > 1e-9 GROUP BY book_id, last_afloat"""

BOOK_ATTRIBUTION = f"""
    SELECT *, row_number() OVER (PARTITION BY book_id ORDER BY total_ret DESC, ticker) AS place
    FROM (SELECT book_id, ticker,
                 round(coalesce(sum(earned) FILTER (weight > 0), 0), 12) AS long_ret,
                 round(coalesce(sum(earned) FILTER (weight < 0), 0), 12) AS short_ret,
                 round(sum(earned), 12) AS total_ret
          FROM ({_MATCHED_POSITIONS}) WHERE earned IS NOT NULL GROUP BY ALL)"""

BOOK_EXPOSURES = f"""
    SELECT book_id, date,
           count(*) FILTER (holding > 0) AS longs, count(*) FILTER (holding < 0) AS shorts,
           round(coalesce(sum(abs(holding)), 0), 10) AS gross,
           round(coalesce(sum(holding), 0), 10) AS net, round(first(turnover), 10) AS turnover
    FROM ({_turnover_sql(_HOLDINGS, "FROM book_positions")})
    LEFT JOIN ({_HOLDINGS}) USING (book_id, date)
    GROUP BY book_id, date"""

POSITION_CROWDING = f"""
    SELECT ticker, date, count(*) FILTER (holding > 0) AS long_books,
           count(*) FILTER (holding < 0) AS short_books,
           round(sum(holding), 10) AS net, round(sum(abs(holding)), 10) AS gross,
           first(book_id ORDER BY abs(holding) DESC, book_id) AS top_book_id
    FROM ({_HOLDINGS}) WHERE holding <> 0 GROUP BY ALL"""

BOOK_VALUE_AT_RISK = f"""
    WITH panel AS ({sql.panel(sql.DAILY)}),
        replayed AS (
            SELECT book_id, date, ticker, weight, period AS today,
                   unnest(range(greatest(1, period - 252), period + 1)) AS period
            FROM book_positions JOIN books USING (book_id)
            JOIN (SELECT DISTINCT date, period FROM panel) USING (date)
            WHERE frequency = 'daily' AND period > 60
              AND date BETWEEN start_date AND coalesce(end_date, date)),
        losses AS (
            SELECT book_id, replayed.date, period < today AS is_past,
                   round(-coalesce(sum({sql.finite("weight * ret")}), 0), 10) AS lost
            FROM replayed LEFT JOIN panel USING (ticker, period)
            GROUP BY book_id, replayed.date, period, today)
    SELECT book_id, date, n, list_min(tail) AS value_at_risk, list_avg(tail) AS expected_shortfall,
           loss, loss > value_at_risk AS breach
    FROM (SELECT book_id, date, count(*) - 1 AS n, max(lost) FILTER (NOT is_past) AS loss,
                 (list(lost ORDER BY lost DESC) FILTER (is_past))[:(n + 19) // 20] AS tail
          FROM losses GROUP BY book_id, date)"""

BOOK_ROUND_TRIPS = f"""
    WITH days AS (
            SELECT DISTINCT book_id, frequency, date FROM book_positions JOIN books USING (book_id)
            WHERE frequency IN ('daily', 'monthly')
              AND date BETWEEN start_date AND coalesce(end_date, date)),
        grid AS (
            SELECT *, CAST(greatest(side * coalesce(holding, 0), 0) AS DECIMAL(28, 10)) AS amount
            FROM days
            JOIN (SELECT DISTINCT book_id, ticker, sign(holding) AS side FROM ({_HOLDINGS}))
                USING (book_id)
            LEFT JOIN ({_HOLDINGS}) USING (book_id, date, ticker)),
        moves AS (
            SELECT *, lead(date) OVER own IS NOT NULL AS closed,
                   greatest(amount - lag(amount, 1, 0) OVER own, 0) AS bought,
                   greatest(amount - lead(amount, 1, 0) OVER own, 0) AS sold
            FROM grid WINDOW own AS (PARTITION BY book_id, ticker, side ORDER BY date)),
        totals AS (
            SELECT *, sum(bought) OVER own AS all_bought, sum(sold) OVER own AS all_sold
            FROM moves WINDOW own AS (PARTITION BY book_id, ticker, side ORDER BY date)),
        trips AS (
            SELECT book_id, ticker, frequency, a.date AS first_date, b.date AS last_date, b.closed,
                   side, least(a.all_bought, b.all_sold)
                       - greatest(a.all_bought - a.bought, b.all_sold - b.sold) AS overlap
            FROM (FROM totals WHERE bought > 0) a
            JOIN (FROM totals WHERE sold > 0) b USING (book_id, ticker, frequency, side)
            WHERE overlap > 0),
        closes AS (
            FROM (SELECT 'daily' AS frequency, * FROM ({sql.DAILY})
                  UNION ALL SELECT 'monthly', * FROM ({sql.MONTHLY}))
            WHERE isfinite(close) AND close > 0)
    SELECT book_id, t.ticker, first_date, last_date, side * CAST(overlap AS DOUBLE) AS weight,
           closed, late.close / early.close - 1 AS ret
    FROM trips t
    ASOF LEFT JOIN closes early
        ON t.frequency = early.frequency AND t.ticker = early.ticker AND first_date > early.date
    ASOF LEFT JOIN closes late
        ON t.frequency = late.frequency AND t.ticker = late.ticker AND last_date >= late.date"""
