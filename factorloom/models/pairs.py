"""Pairs trading with the distance method (Gatev, Goetzmann and Rouwenhorst, 2006).

Before each half-year trading period, every stock is matched with the one whose price tracked it most
closely over the past year, the formation period. Unusually wide spreads are traded for mean reversion.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    flatten,
    get,
    map_from_arrays,
    map_values,
    map_zip_with,
    signum,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from factorloom.functions.numeric import is_positive, round_half_up
from factorloom.models.nearest import find_nearest_paths
from factorloom.operators.calendar import build_calendar
from factorloom.operators.joins import join_lookup, join_salted
from factorloom.operators.returns import distinct_histories
from factorloom.sources.schemas import BAR_KEY
from factorloom.sources.scratch import materialize

_KEY_COLUMNS = ["period", "ticker"]
_PAIRS_PER_TASK = 50_000


def run_pairs_backtest(
    bars: DataFrame,
    entry_std_devs: float = 2.0,
    min_dates: int = 60,
    block_size: int = 1024,
) -> DataFrame:
    """Return ``partner``, ``distance``, ``trades`` and ``profit`` for each half-year and ticker.

    A ticker is eligible if it has a price on the first and last dates of the formation period,
    which must have at least ``min_dates`` dates. Prices are normalized by that first price. A pair
    enters with one unit on each leg when its spread exceeds ``entry_std_devs`` formation-period
    standard deviations, and exits when the spread converges or on its last common date.
    """
    closes = bars.select(*BAR_KEY, "close").filter(is_positive("close"))
    half_year = expr("int(2 * year(date) + (month(date) - 1) div 6)").alias("period")
    calendar = build_calendar(closes.filter("date IS NOT NULL")).select(
        "date", "date_idx", half_year
    )
    calendar = materialize(calendar)
    # Collapse each ticker's half-year into one row, which is much cheaper to shuffle than its bars.
    period_bars = materialize(
        distinct_histories(closes)
        .join(broadcast(calendar), "date")
        .groupBy(*_KEY_COLUMNS)
        .agg(sort_array(collect_list(struct("date_idx", "close"))).alias("bars"))
        .select(*_KEY_COLUMNS, "bars.date_idx", "bars.close")
    )
    paths = materialize(_build_formation_paths(period_bars, calendar, min_dates))
    pairs = materialize(find_nearest_paths(paths, block_size))

    closes_by_date = period_bars.select(
        *_KEY_COLUMNS, map_from_arrays("date_idx", "close").alias("closes")
    )
    quotes = join_lookup(closes_by_date, paths.drop("path"), _KEY_COLUMNS)
    partner_quotes = quotes.toDF("period", "partner", "other_closes", "other_base")
    pairs_with_quotes = join_salted(
        pairs, partner_quotes, ["period", "partner"], _PAIRS_PER_TASK, "left"
    )
    outcome = _simulate_pair_trades(entry_std_devs * col("deviation"))
    start_date = expr("make_date(period div 2, 1 + 6 * (period % 2), 1)").alias(
        "start_date"
    )
    return (
        pairs_with_quotes.join(quotes, _KEY_COLUMNS, "left")
        .withColumn("outcome", outcome)
        .select(
            start_date,
            "ticker",
            "partner",
            "distance",
            "outcome.trades",
            "outcome.profit",
        )
        .fillna(0, ["trades", "profit"])
    )


def _build_formation_paths(
    period_bars: DataFrame, calendar: DataFrame, min_dates: int
) -> DataFrame:
    """Build each eligible ticker's formation-period ``path``, normalized by its ``base`` price."""
    trading_period = explode(array(col("period") + 1, col("period") + 2))
    formation_windows = (
        calendar.withColumn("period", trading_period)
        .join(calendar, "period", "left_semi")
        .groupBy("period")
        .agg(F.min("date_idx").alias("first_idx"), F.max("date_idx").alias("last_idx"))
        .filter(col("last_idx") - col("first_idx") + 1 >= min_dates)
    )

    def forward_fill(close: Column, i: Column) -> Column:
        next_idx = coalesce(get("date_idx", i + 1), col("last_idx") + 1)
        return array_repeat(close / col("base"), next_idx - get("date_idx", i))

    return (
        period_bars.repartition("ticker")
        .withColumn("period", trading_period)
        .join(broadcast(formation_windows), "period")
        .groupBy(*_KEY_COLUMNS, "first_idx", "last_idx")
        .agg(sort_array(collect_list(struct("date_idx", "close"))).alias("year"))
        .withColumns({name: flatten(f"year.{name}") for name in ("date_idx", "close")})
        .filter("date_idx[0] = first_idx AND element_at(date_idx, -1) = last_idx")
        .withColumn("base", expr("close[0]"))
        .select(
            *_KEY_COLUMNS,
            "base",
            flatten(transform("close", forward_fill)).alias("path"),
        )
    )


def _simulate_pair_trades(threshold: Column) -> Column:
    """Simulate trades on dates where both legs have a close. ``side`` is the entry spread's sign."""
    paired_closes = map_zip_with(
        "closes",
        "other_closes",
        lambda day, close, partner_close: struct(
            day.alias("date"), close.alias("own"), partner_close.alias("other")
        ),
    )
    common_days = F.filter(
        map_values(paired_closes), lambda day: (day["own"] + day["other"]).isNotNull()
    )
    initial_fields = "0d AS side, 1d AS own, 1d AS other, 0L AS trades, 0d AS profit"
    initial_state = expr(f"struct({initial_fields})").withField(
        "days_left", size(common_days)
    )

    def update_state(state: Column, day: Column) -> Column:
        spread = round_half_up(
            day["own"] / col("base") - day["other"] / col("other_base")
        )
        is_flat = state["side"] == 0
        is_last = state["days_left"] == 1
        is_entry = is_flat & ~is_last & (F.abs(spread) > threshold)
        is_exit = ~is_flat & (is_last | (state["side"] * spread <= 0))
        pnl = state["side"] * (
            day["other"] / state["other"] - day["own"] / state["own"]
        )
        side = (
            when(is_entry, signum(spread)).when(is_exit, 0.0).otherwise(state["side"])
        )
        return struct(
            side.alias("side"),
            *(
                when(is_entry, day[leg]).otherwise(state[leg]).alias(leg)
                for leg in ("own", "other")
            ),
            (state["trades"] + is_entry.cast("long")).alias("trades"),
            (state["profit"] + when(is_exit, pnl).otherwise(0.0)).alias("profit"),
            (state["days_left"] - 1).alias("days_left"),
        )

    return aggregate(sort_array(common_days), initial_state, update_state)
