"""Reference SQL for the expected results of the warehouse load and maintenance jobs."""

from factorloom.plans import common_sql as sql


def inserted_bars(frequency: str, where: str = "true") -> str:
    """Build a query for the bars that an ingest inserts into a core table."""
    first_arrivals = sql.deduplicated_feed(
        frequency, sql.FIRST_ARRIVAL, f"{sql.STAGEABLE} AND {where}"
    )
    return f"""
        SELECT ticker, date, {sql.MEASURES}
        FROM ({first_arrivals}) ANTI JOIN {frequency}_bars USING (ticker, date)"""


def restated(frequency: str) -> str:
    """Build a query merging a core table and the feed into split-adjusted bars with ``factor``."""
    price_ratios = (
        "[newest.open / own.open, newest.high / own.high, newest.low / own.low]"
    )
    split_factor = "anchor.new_open * factors[anchor.parent] / anchor.own_open"
    return f"""
        WITH RECURSIVE fed AS (
                SELECT symbol AS ticker, {sql.FEED_DATE} AS date, {sql.MEASURES},
                       start_date, end_date
                FROM bar_feed
                WHERE frequency = '{frequency}' AND symbol <> ''
                  AND date BETWEEN start_date AND end_date
                QUALIFY row_number() OVER (PARTITION BY ticker, date, start_date, end_date
                                           ORDER BY {sql.LAST_ARRIVAL}) = 1),
            versions AS (
                SELECT *, dense_rank() OVER (
                    PARTITION BY ticker ORDER BY end_date DESC NULLS LAST, start_date DESC) AS turn
                FROM (FROM fed UNION ALL BY NAME {sql.bars(frequency)})),
            newest AS (FROM versions QUALIFY turn = min(turn) OVER (PARTITION BY ticker, date)),
            loads AS (
                SELECT ticker, own.turn,
                       arg_min({{parent: newest.turn, new_open: newest.open, own_open: own.open}},
                               date) FILTER (
                           newest.turn < own.turn
                           AND len([r FOR r IN {price_ratios} IF isfinite(r) AND r > 0]) = 3
                           AND list_max({price_ratios}) / list_min({price_ratios}) <= 1.02) AS anchor
                FROM versions own JOIN newest USING (ticker, date) GROUP BY ALL),
            chain AS (
                SELECT ticker, [CAST(1 AS DOUBLE)] AS factors FROM loads WHERE turn = 1
                UNION ALL
                SELECT ticker, list_append(factors, CASE WHEN anchor IS NULL THEN factors[-1]
                    WHEN {split_factor} BETWEEN 0.95 AND 1.05 THEN 1 ELSE {split_factor} END)
                FROM (SELECT *, len(factors) + 1 AS turn FROM chain)
                JOIN loads USING (ticker, turn))
        SELECT ticker, date, open * factor AS open, high * factor AS high, low * factor AS low,
               close * factor AS close, volume / factor AS volume, trade_count,
               vwap * factor AS vwap, factor
        FROM newest JOIN (SELECT ticker, len(factors) AS turn, factors[-1] AS factor FROM chain)
            USING (ticker, turn)"""


def _universe_members_sql(agg_func: str) -> str:
    return f"""
        SELECT DISTINCT id, symbol FROM asset_records
        WHERE {sql.INVESTABLE}
          AND snapshot_date = (SELECT {agg_func}(snapshot_date) FROM asset_records)"""


ATTRIBUTE_TEXT = "list_aggregate(attributes, 'string_agg', ', ')"

FLAT_ASSET_COLUMNS = f"""
    id, asset_class, exchange, symbol AS ticker, name, status, tradable, marginable, shortable,
    easy_to_borrow, fractionable, min_order_size, min_trade_increment, price_increment,
    maintenance_margin_requirement, {ATTRIBUTE_TEXT} AS attributes"""

UNIVERSE_SNAPSHOT = f"""
    SELECT DISTINCT {FLAT_ASSET_COLUMNS}
    FROM asset_records WHERE {sql.INVESTABLE} AND {sql.LATEST_SNAPSHOT}"""

UNIVERSE_REFRESH = f"""
    SELECT id, early.symbol AS old_ticker, late.symbol AS new_ticker,
           CASE WHEN early.symbol IS NULL THEN 'added' WHEN late.symbol IS NULL THEN 'removed'
                WHEN early.symbol <> late.symbol THEN 'renamed' ELSE 'kept' END AS change
    FROM ({_universe_members_sql("min")}) early FULL JOIN ({_universe_members_sql("max")}) late USING (id)"""

INGEST_DAILY_BARS = f"{sql.DAILY} UNION ALL {inserted_bars('daily')}"

INGEST_MONTHLY_BARS = f"{sql.MONTHLY} UNION ALL {inserted_bars('monthly')}"

BACKFILL_BARS = f"""
    WITH winners AS (
        SELECT bar_id FROM ({sql.deduplicated_feed("daily", sql.FIRST_ARRIVAL, sql.STAGEABLE)})
        UNION ALL SELECT bar_id FROM ({sql.deduplicated_feed("monthly", sql.FIRST_ARRIVAL, sql.STAGEABLE)}))
    SELECT {sql.BATCH} AS batch, count(*) AS landed_rows,
           count(*) FILTER ({sql.STAGEABLE}) AS staged_rows,
           count(DISTINCT bar_id) FILTER (bar_id IN (FROM winners)) AS inserted_rows
    FROM bar_feed WHERE frequency IN ('daily', 'monthly') GROUP BY batch"""

INGEST_RESUME = inserted_bars(
    "daily", "start_date = DATE '2024-12-01' AND end_date = DATE '2024-12-31'"
)

INGEST_DATE_RANGES = f"""
    SELECT ticker, date, {sql.MEASURES},
           CASE WHEN date BETWEEN DATE '2024-12-01' AND DATE '2025-01-31' THEN 1
                WHEN date >= DATE '2025-01-15' THEN 2
                WHEN date BETWEEN DATE '2016-01-01' AND DATE '2019-12-31' THEN 3 END AS request
    FROM ({sql.deduplicated_feed("daily", sql.FIRST_ARRIVAL, f"symbol IN ({sql.UNIVERSE_SYMBOLS})")})
    ANTI JOIN daily_bars USING (ticker, date)
    WHERE request IS NOT NULL"""

_RUN = f"""
    CAST(CASE WHEN {sql.RECEIVED_DATE} < DATE '2025-01-01' THEN 1
              WHEN {sql.RECEIVED_DATE} < DATE '2025-02-01' THEN 2 ELSE 3 END AS BIGINT)"""

INGEST_RUN_LOG = f"""
    SELECT run, run_selected, CAST(sum(inserted_rows) OVER (PARTITION BY run) AS BIGINT)
               AS run_inserted, batch, inserted_rows
    FROM (SELECT {_RUN} AS run, {sql.BATCH} AS batch, count(*) AS inserted_rows
          FROM ({sql.deduplicated_feed("daily", sql.FIRST_ARRIVAL, sql.STAGEABLE)})
          ANTI JOIN daily_bars USING (ticker, date) GROUP BY ALL)
    JOIN (SELECT {_RUN} AS run, count(*) AS run_selected FROM bar_feed
          WHERE frequency = 'daily' AND {sql.STAGEABLE} GROUP BY ALL) USING (run)"""

STAGE_BARS = f"""
    SELECT DISTINCT bar_id, symbol, timestamp, {sql.MEASURES}, received_at FROM bar_feed
    WHERE frequency = 'daily' AND symbol IN ({sql.UNIVERSE_SYMBOLS})
      AND {sql.FEED_DATE} BETWEEN DATE '2024-12-01' AND DATE '2024-12-31'"""

ARCHIVE_BATCHES = f"""
    SELECT {sql.BATCH} AS batch, count(*) AS n_rows, count(DISTINCT symbol) AS symbols,
           min(timestamp) AS first_timestamp, max(timestamp) AS last_timestamp
    FROM bar_feed GROUP BY batch"""

ARCHIVED_BATCH = f"""
    SELECT *, {sql.BATCH} AS batch FROM bar_feed WHERE batch = 'DAILY_2024-12-01_2024-12-31'"""

APPEND_NEW_BARS = f"""
    SELECT * FROM monthly_bars
    UNION ALL
    SELECT * FROM (SELECT symbol AS ticker, {sql.FEED_DATE} AS date, {sql.MEASURES}
                   FROM bar_feed WHERE frequency = 'monthly')
    ANTI JOIN monthly_bars USING (ticker, date)"""

UPSERT_RESTATED_BARS = f"""
    WITH latest AS (
            SELECT ticker, date, struct_pack({sql.MEASURES}) AS restated
            FROM ({sql.deduplicated_feed("daily", sql.LAST_ARRIVAL)})),
        core AS (SELECT ticker, date, struct_pack({sql.MEASURES}) AS held FROM ({sql.DAILY}))
    SELECT ticker, date, unnest(coalesce(restated, held)),
           CASE WHEN held IS NULL THEN 'inserted'
                WHEN restated IS NOT NULL AND restated IS DISTINCT FROM held THEN 'updated'
                ELSE 'kept' END AS action
    FROM core FULL JOIN latest USING (ticker, date)"""

RESTATE_SPLIT_HISTORY = f"""
    SELECT 'daily' AS frequency, * FROM ({restated("daily")})
    UNION ALL SELECT 'monthly', * FROM ({restated("monthly")})"""

COMPACT_DAILY_BARS = f"""
    SELECT *, row_number() OVER (ORDER BY ticker, date) AS position FROM ({sql.DAILY})"""
