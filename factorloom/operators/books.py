"""Batch evaluation of submitted books of positions."""

import logging
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from factorloom.frequency import FREQUENCY_NAMES, Frequency
from factorloom.functions.dates import date_literal
from factorloom.functions.numeric import finite, null_to_zero, round_half_up, total
from factorloom.operators.groups import GroupedRows, rank
from factorloom.operators.joins import broadcast_if_small, materialize_lookup
from factorloom.operators.pnl import contribution, period_returns
from factorloom.operators.portfolios import with_trades
from factorloom.operators.returns import return_panel
from factorloom.sources.dataset import BarSource
from factorloom.sources.schemas import BAR_KEY

log = logging.getLogger(__name__)

BOOK_KEY = ["book_id"]


def filter_unknown_frequency(books: DataFrame) -> DataFrame:
    """Return the books that cannot be evaluated because no bars are stored at their frequency."""
    return books.filter(~col("frequency").isin(FREQUENCY_NAMES))


def filter_by_frequency(books: DataFrame, frequency: Frequency | str) -> DataFrame:
    """Return the books that are evaluated at the given bar frequency."""
    return books.filter(col("frequency") == Frequency(frequency).value)


def filter_to_book_range(
    positions: DataFrame, books: DataFrame, n_books: int | None = None
) -> DataFrame:
    """Return the positions within their book's date range, with its frequency, start and end."""
    day = col("date")
    joined = positions.join(broadcast_if_small(books.drop("name"), n_books), "book_id")
    return joined.filter(day.between(col("start_date"), coalesce("end_date", day)))


def aggregate_lots(positions: DataFrame, *book_cols: str) -> DataFrame:
    """Sum finite lots into net ``weight`` and long and short weights per book, date and ticker.

    A weight is null if no lot contributes to it. ``book_cols`` lists book-level columns to keep.
    """
    lot_weight = finite("weight")
    return positions.groupBy("book_id", "date", "ticker", *book_cols).agg(
        F.sum(lot_weight).alias("weight"),
        F.sum(when(lot_weight > 0, lot_weight)).alias("long_weight"),
        F.sum(when(lot_weight < 0, lot_weight)).alias("short_weight"),
    )


def priced_holdings(
    books: DataFrame, positions: DataFrame, source: BarSource
) -> DataFrame:
    """Join holdings to bars in their book's date range, adding ``ret`` and ``periods_per_year``.

    Each book's returns must be the same as if the bars were filtered to its own date range. Returns
    are still computed only once for all books, because the filter's only effect is to null a return
    measured from a close before the book's start. Only dates covered by some book are read, and
    only tickers held by some book are sorted. Books with an unknown frequency are skipped with a
    logged warning.
    """
    n_books, date_ranges = _collect_book_stats(books)
    positions = filter_to_book_range(positions, books, n_books)
    held_tickers = materialize_lookup(
        positions.select("frequency", "ticker").distinct()
    )

    def build_panel(frequency: Frequency) -> DataFrame:
        bars = source.bars(
            frequency, *date_ranges.get(frequency.value, (date.max, date.min))
        )
        tickers = held_tickers.filter(col("frequency") == frequency.value)
        return return_panel(
            bars.join(tickers, "ticker", "left_semi"), read_once=True
        ).withColumns(
            {
                "frequency": lit(frequency.value),
                "periods_per_year": lit(frequency.periods_per_year),
            }
        )

    return (
        aggregate_lots(positions, "frequency", "start_date")
        .join(
            reduce(DataFrame.unionByName, map(build_panel, Frequency)),
            ["frequency", *BAR_KEY],
        )
        .withColumn("ret", when(col("base_date") >= col("start_date"), col("ret")))
        .drop("frequency", "start_date", "base_date")
    )


def book_returns(holdings: DataFrame) -> DataFrame:
    """Compute each book's ``portfolio_ret`` series from priced holdings."""
    return period_returns(holdings, BOOK_KEY)


def attribution(holdings: DataFrame) -> DataFrame:
    """Compute each ticker's long, short and total contribution and rank (``place``) per book."""
    weight_cols = {
        "long_ret": "long_weight",
        "short_ret": "short_weight",
        "total_ret": "weight",
    }
    contributions = (
        holdings.filter(contribution().isNotNull())
        .groupBy(*BOOK_KEY, "ticker")
        .agg(
            *(
                round_half_up(total(contribution(w)), 12).alias(name)
                for name, w in weight_cols.items()
            )
        )
    )
    return (
        GroupedRows.of(contributions, BOOK_KEY)
        .ordered([-col("total_ret"), "ticker"], place=rank())
        .rows
    )


def exposures(positions: DataFrame) -> DataFrame:
    """Compute long and short counts, gross and net exposure, and turnover per book and date."""
    weight = col("weight")
    return (
        with_trades(_net_holdings(positions), BOOK_KEY)
        .groupBy(*BOOK_KEY, "date")
        .agg(
            count_if(weight > 0).alias("longs"),
            count_if(weight < 0).alias("shorts"),
            round_half_up(F.sum(F.abs(weight))).alias("gross"),
            round_half_up(F.sum(weight)).alias("net"),
            round_half_up(F.sum(F.abs("trade"))).alias("turnover"),
        )
    )


def crowding(positions: DataFrame) -> DataFrame:
    """Return long and short book counts, exposure and the largest holder per ticker and date."""
    weight = col("weight")
    return (
        _net_holdings(positions)
        .filter(weight != 0)
        .groupBy(*BAR_KEY)
        .agg(
            count_if(weight > 0).alias("long_books"),
            count_if(weight < 0).alias("short_books"),
            round_half_up(F.sum(weight)).alias("net"),
            round_half_up(F.sum(F.abs(weight))).alias("gross"),
            min_by("book_id", struct(-F.abs(weight), "book_id")).alias("top_book_id"),
        )
    )


def _collect_book_stats(books: DataFrame) -> tuple[int, dict[str, tuple[date, date]]]:
    """Collect the book count and the date range covered at each frequency in a single scan."""
    known_frequency = when(
        col("frequency").isin(FREQUENCY_NAMES), col("frequency")
    ).alias("frequency")
    max_end_date = F.max(coalesce("end_date", date_literal(date.max)))
    stats = books.groupBy(known_frequency).agg(
        count("*"), F.min("book_id"), F.min("start_date"), max_end_date
    )
    n_books, date_ranges = 0, {}
    for frequency, n, first_id, start, end in stats.collect():
        n_books, date_ranges[frequency] = n_books + n, (start, end)
        if frequency is None:
            log.warning(
                "skipped %d books of unknown frequency, from %d on", n, first_id
            )
    return n_books, date_ranges


def _net_holdings(positions: DataFrame) -> DataFrame:
    """Return net weights, rounded so offsetting lots net to exactly 0. Invalid rows also get 0."""
    weight = null_to_zero(when(col("ticker").isNotNull(), round_half_up("weight")))
    return aggregate_lots(positions).select(
        *BOOK_KEY, "date", "ticker", weight.alias("weight")
    )
