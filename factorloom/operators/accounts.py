"""Simulate each book as a paper trading account of cash and shares.

Trades are sized by account equity, which depends on all earlier trades. However, a holding's value
is the equity on its last trade date times a factor that depends only on prices and weights. Spark
computes these factors per book and ticker and aggregates them by trade date. Only the recurrence
over the aggregates runs sequentially, so no task has to load all the holdings of a book.
"""

from collections import defaultdict
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    expr,
    flatten,
    get,
    greatest,
    inline,
    last,
    least,
    lit,
    sequence,
    sort_array,
    struct,
    transform,
    when,
    year,
)

from factorloom.functions.arrays import to_dense_array
from factorloom.functions.numeric import is_positive, null_to_zero, round_half_up, total
from factorloom.operators.books import aggregate_lots
from factorloom.operators.calendar import build_calendar
from factorloom.operators.joins import join_salted
from factorloom.operators.returns import distinct_histories
from factorloom.settings import MAX_GROUP_ROWS
from factorloom.sources.schemas import BAR_KEY
from factorloom.sources.scratch import materialize

_DAY = ["book_id", "date_idx"]
_HOLDINGS_PER_TASK = 20_000
_BALANCES = (
    "book_id long, date_idx int, "
    "capital double, long_value double, short_value double, equity double"
)


def paper_accounts(
    books: DataFrame, positions: DataFrame, bars: DataFrame
) -> DataFrame:
    """Return each book's balances per trading date in its range, from its first positions onward.

    An account starts with cash of 1. On a date with positions, each ticker with an open price is
    rebalanced at that price, without transaction costs, to its weight times the opening equity (or
    to zero if equity is negative). Other tickers are carried at their last price. ``traded`` is the
    date's traded value. ``long_value``, ``short_value`` and ``equity`` are measured at the close.
    """
    calendar = broadcast(materialize(build_calendar(bars).select("date", "date_idx")))
    days = _account_days(books, positions, calendar)
    orders = aggregate_lots(positions).join(days, ["book_id", "date"])
    orders = materialize(orders.select(*_DAY, "last_idx", "ticker", "weight"))
    values = materialize(
        _holding_values_per_unit_capital(orders, _prices(bars, calendar))
    )

    closing = col("closing")
    daily_totals = values.groupBy(*_DAY, "bought_idx", "kept_idx").agg(
        total(col("opening") - col("previous")).alias("overnight"),
        total(closing - col("target")).alias("intraday"),
        total(when(closing > 0, closing)).alias("long"),
        total(when(closing < 0, closing)).alias("short"),
    )
    ledger = (
        days.select(*_DAY).unionByName(daily_totals, allowMissingColumns=True).fillna(0)
    )
    balances = materialize(
        ledger.groupBy("book_id").applyInArrow(_simulate_balances, _BALANCES)
    )
    amount_cols = ("traded", "long_value", "short_value", "equity")
    return (
        balances.join(_daily_traded_value(values, balances), _DAY, "left")
        .join(calendar, "date_idx")
        .select(
            "book_id",
            "date",
            *(round_half_up(null_to_zero(name)).alias(name) for name in amount_cols),
        )
    )


def _account_days(
    books: DataFrame, positions: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Return each account's trading dates, with the index of its last date as ``last_idx``."""
    first_position_dates = positions.groupBy("book_id").agg(
        F.min("date").alias("debut")
    )
    max_year = calendar.agg(F.max(year("date"))).first()[0] or 0
    start = greatest("start_date", "debut")
    day = col("date")
    years = sequence(
        least(year(start), lit(max_year)), least(year("end_date"), lit(max_year))
    )
    days = (
        books.join(first_position_dates, "book_id")
        .withColumn("year", explode(years))
        .join(calendar, year(day) == col("year"))
        .filter(day.between(start, coalesce("end_date", day)))
    )
    last_idx = F.max("date_idx").over(Window.partitionBy("book_id"))
    return materialize(days.select(*_DAY, "date", last_idx.alias("last_idx")))


def _prices(bars: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each ticker's ``opens`` and ``closes`` as arrays aligned with the calendar."""
    price_cols = "open", "close"
    prices = (when(is_positive(name), col(name)).alias(name) for name in price_cols)
    indexed_bars = distinct_histories(bars.select(*BAR_KEY, *prices)).join(
        calendar, "date"
    )
    history = sort_array(collect_list(struct("date_idx", "open", "close"))).alias(
        "bars"
    )
    arrays = (
        to_dense_array("bars", name, lit(1), None).alias(f"{name}s")
        for name in price_cols
    )
    return indexed_bars.groupBy("ticker").agg(history).select("ticker", *arrays)


def _holding_days(orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Return the dates on which a book holds or trades a ticker, with prices and order ``weight``.

    Each holding period runs from a filled order to the book's next rebalance at which the ticker
    has an open price. ``is_traded`` is true again on that date: the holding is either resized by
    its next order or closed. Orders are collected into one row per holding for the price join, and
    only then exploded to one row per date.
    """
    sorted_orders = sort_array(collect_list(struct("date_idx", "weight"))).alias(
        "orders"
    )
    holdings = (
        orders.filter("weight != 0")
        .groupBy("book_id", "ticker", "last_idx")
        .agg(sorted_orders)
    )
    rebalances = sort_array(collect_set("date_idx")).alias("rebalances")
    for lookup, key in (
        (orders.groupBy("book_id").agg(rebalances), "book_id"),
        (prices, "ticker"),
    ):
        holdings = join_salted(materialize(holdings), lookup, [key], _HOLDINGS_PER_TASK)

    def has_open(date_idx: Column) -> Column:
        return get("opens", date_idx - 1).isNotNull()

    def expand_order_to_days(order: Column, order_idx: Column) -> Column:
        start_idx = order["date_idx"]
        next_order_date_idx = get("filled", order_idx + 1)["date_idx"]
        next_trade = order["next_trade"]
        return transform(
            sequence(start_idx, least("last_idx", next_order_date_idx - 1, next_trade)),
            lambda date_idx: struct(
                date_idx.alias("date_idx"),
                when(date_idx == start_idx, order["weight"]).alias("weight"),
                ((date_idx == start_idx) | date_idx.eqNullSafe(next_trade)).alias(
                    "is_traded"
                ),
                get("opens", date_idx - 1).alias("open"),
                get("closes", date_idx - 1).alias("close"),
            ),
        )

    def with_next_trade(order: Column) -> Column:
        trade_pos = array_position("trades", order["date_idx"]).cast("int")
        return order.withField("next_trade", get("trades", trade_pos))

    filled_orders = F.filter("orders", lambda order: has_open(order["date_idx"]))
    return (
        holdings.withColumn("trades", F.filter("rebalances", has_open))
        .withColumn("filled", transform(filled_orders, with_next_trade))
        .select(
            "book_id",
            "ticker",
            inline(flatten(transform("filled", expand_order_to_days))),
        )
    )


def _holding_values_per_unit_capital(orders: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each holding's value per unit of capital on every date it is held or traded.

    The start-of-day holding was sized on ``bought_idx``. Per unit of that date's capital, it is
    worth ``previous`` at the last known price and ``opening`` at the open. Likewise, the end-of-day
    holding, sized on ``kept_idx``, is worth ``target`` at the open and ``closing`` at the close.
    """
    # Range partitioning lets most books aggregate within one task while still splitting large ones.
    holding_days = _holding_days(orders, prices).repartitionByRange("book_id", "ticker")

    def previous_non_null(value: Column) -> Column:
        window = _date_ordered_window("book_id", "ticker").rowsBetween(
            Window.unboundedPreceding, -1
        )
        return last(value, ignorenulls=True).over(window)

    shares = (null_to_zero("weight") / col("open")).alias("shares")
    trade = when(col("is_traded"), struct("date_idx", shares))
    old_holding = col("old")
    new_holding = coalesce(trade, "old")
    previous_cols = {
        "old": previous_non_null(trade),
        "price": previous_non_null(coalesce("close", "open")),
    }
    return (
        holding_days.withColumns(previous_cols)
        .filter((old_holding["shares"] != 0) | (new_holding["shares"] != 0))
        .select(
            *_DAY,
            old_holding["date_idx"].alias("bought_idx"),
            (old_holding["shares"] * col("price")).alias("previous"),
            (old_holding["shares"] * coalesce("open", "price")).alias("opening"),
            new_holding["date_idx"].alias("kept_idx"),
            (new_holding["shares"] * coalesce("open", "price")).alias("target"),
            (new_holding["shares"] * coalesce("close", "open", "price")).alias(
                "closing"
            ),
        )
    )


def _date_ordered_window(*by: str) -> WindowSpec:
    return Window.partitionBy(*by).orderBy("date_idx")


def _simulate_balances(ledger: pa.Table) -> pa.Table:
    """Simulate one account in date order. ``capital`` is the amount used to size trades."""
    equity = 1.0
    capital = defaultdict(float)
    rows = []
    for date_idx, entries in groupby(
        ledger.sort_by("date_idx").to_pylist(), itemgetter("date_idx")
    ):
        entries = list(entries)
        equity += sum(
            capital[entry["bought_idx"]] * entry["overnight"] for entry in entries
        )
        capital[date_idx] = max(0.0, equity)
        intraday_pnl, long_value, short_value = (
            sum(capital[entry["kept_idx"]] * entry[name] for entry in entries)
            for name in ("intraday", "long", "short")
        )
        equity += intraday_pnl
        rows.append((date_idx, capital[date_idx], long_value, short_value, equity))
    days, *amounts = zip(*rows)
    columns = [
        pa.repeat(ledger["book_id"][0], len(days)),
        pa.array(days, pa.int32()),
        *amounts,
    ]
    return pa.table(columns, [*_DAY, "capital", "long_value", "short_value", "equity"])


def _daily_traded_value(values: DataFrame, balances: DataFrame) -> DataFrame:
    capital_history = sort_array(collect_list(struct("date_idx", "capital")))
    capital_by_book = balances.groupBy("book_id").agg(
        F.min("date_idx").alias("first_idx"),
        capital_history["capital"].alias("capitals"),
    )
    new_capital, old_capital = (
        expr(f"get(capitals, {idx_col} - first_idx)")
        for idx_col in ("date_idx", "bought_idx")
    )
    trade_value = new_capital * col("target") - null_to_zero(
        old_capital * col("opening")
    )
    trades = values.filter("kept_idx = date_idx").select(
        *_DAY, "bought_idx", "target", "opening"
    )
    trades_with_capital = join_salted(
        trades, capital_by_book, ["book_id"], MAX_GROUP_ROWS.of(values.sparkSession)
    )
    return trades_with_capital.groupBy(*_DAY).agg(
        F.sum(F.abs(trade_value)).alias("traded")
    )
