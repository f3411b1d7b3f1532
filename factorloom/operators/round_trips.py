"""FIFO matching of entries to exits for submitted books.

Matching uses cumulative sums instead of a queue. For each book, ticker and side, the running totals
of entered and exited weight form a set of breakpoints (the ``mark`` column). The weight between two
adjacent breakpoints belongs to the next entry and the next exit. Amounts are decimals so that equal
breakpoints compare exactly. The calendar bounds the number of breakpoints per position.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    desc,
    expr,
    greatest,
    lag,
    lead,
    lit,
    signum,
    struct,
    when,
)

from factorloom.frequency import FREQUENCY_NAMES, Frequency
from factorloom.functions.numeric import is_positive
from factorloom.operators.as_of import join_as_of
from factorloom.operators.books import aggregate_lots, filter_to_book_range
from factorloom.operators.joins import join_lookup, materialize_lookup
from factorloom.operators.returns import distinct_bars
from factorloom.sources.dataset import BarSource
from factorloom.sources.schemas import BAR_KEY
from factorloom.sources.scratch import materialize

_POSITION_KEY = ["book_id", "frequency", "ticker", "side"]
_AMOUNT_TYPE = "decimal(37, 10)"


def round_trips(books: DataFrame, positions: DataFrame, source: BarSource) -> DataFrame:
    """Compute round trips: a book's ``weight`` in a ticker from ``first_date`` to ``last_date``.

    Only dates on which the book has any position count. A round trip is ``closed`` unless it lasts
    until the book's final date. ``ret`` is the ticker's price return from before the first date to
    the last, regardless of side. Books with an unknown frequency are excluded.
    """
    valid_books = books.filter(col("frequency").isin(FREQUENCY_NAMES))
    trips = materialize(
        _match_entries_to_exits(
            _holdings_by_side(filter_to_book_range(positions, valid_books))
        )
    )
    tickers = materialize_lookup(trips.select("frequency", "ticker").distinct())

    def load_closes(frequency: Frequency) -> DataFrame:
        bars = (
            source.bars(frequency)
            .select(*BAR_KEY, "close")
            .filter(is_positive("close"))
        )
        bars = bars.join(
            tickers.filter(col("frequency") == frequency.value), "ticker", "left_semi"
        )
        return distinct_bars(bars).withColumn("frequency", lit(frequency.value))

    prices = reduce(DataFrame.unionByName, map(load_closes, Frequency))
    as_of_dates = {"entry": date_sub("first_date", 1), "exit": col("last_date")}
    priced_df = join_as_of(
        trips, prices, ["frequency", "ticker"], "close", **as_of_dates
    )
    ret = (col("exit") / col("entry") - 1).alias("ret")
    return priced_df.select(
        "book_id", "ticker", "first_date", "last_date", "weight", "closed", ret
    )


def _holdings_by_side(positions: DataFrame) -> DataFrame:
    """Return each holding with its ``side``, positive ``amount`` and its book's ``next_date``."""
    next_date = lead("date").over(Window.partitionBy("book_id").orderBy("date"))
    schedule = (
        positions.select("book_id", "date")
        .distinct()
        .withColumn("next_date", next_date)
    )
    lots = aggregate_lots(positions.filter("ticker IS NOT NULL"), "frequency")
    columns = {
        "side": signum("weight").cast("int"),
        "amount": F.abs("weight").try_cast(_AMOUNT_TYPE),
    }
    return join_lookup(
        lots.withColumns(columns).filter("amount > 0"), schedule, ["book_id", "date"]
    )


def _match_entries_to_exits(holdings: DataFrame) -> DataFrame:
    date_window = Window.partitionBy(*_POSITION_KEY).orderBy("date")

    def excess_over(adjacent_amount: Column) -> Column:
        return greatest(col("amount") - coalesce(adjacent_amount, lit(0)), lit(0))

    held_prev_date = lag("next_date").over(date_window) == col("date")
    held_next_date = lead("date").over(date_window) == col("next_date")
    trades = {
        "entered": excess_over(when(held_prev_date, lag("amount").over(date_window))),
        "left": excess_over(when(held_next_date, lead("amount").over(date_window))),
    }
    running_totals = {
        name: F.sum(name).over(date_window).cast(_AMOUNT_TYPE) for name in trades
    }
    unpivot_expr = expr("stack(2, entered, true, left, false) AS (mark, is_entry)")
    breakpoints = (
        holdings.withColumns(trades)
        .withColumns(running_totals)
        .select("*", unpivot_expr)
    )

    # The frame covers all breakpoints at or above the current one. A date without a trade repeats
    # an earlier breakpoint.
    mark_window = Window.partitionBy(*_POSITION_KEY).orderBy(desc("mark"))
    exit_info = struct("date", col("next_date").isNotNull().alias("closed"))
    amount = col("mark") - coalesce(lead("mark").over(mark_window), lit(0))
    matched_lots = breakpoints.select(
        *_POSITION_KEY[:-1],
        F.min(when(col("is_entry"), col("date"))).over(mark_window).alias("first_date"),
        F.min(when(~col("is_entry"), exit_info)).over(mark_window).alias("last"),
        (col("side") * amount.cast("double")).alias("weight"),
    )
    exit_cols = {"last_date": col("last.date"), "closed": col("last.closed")}
    return matched_lots.filter("weight != 0").withColumns(exit_cols).drop("last")
