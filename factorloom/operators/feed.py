"""Batch naming, normalization, validation and version history for the raw vendor bar feed."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    greatest,
    least,
    lit,
    struct,
    upper,
    when,
)

from factorloom.frequency import FREQUENCY_NAMES, Frequency
from factorloom.functions.dates import utc_date
from factorloom.functions.numeric import is_finite, is_positive
from factorloom.operators.groups import GroupedRows, next_value, previous, rank, size
from factorloom.operators.joins import join_lookup
from factorloom.operators.rows import resolve_duplicates, first_per_key, last_per_key
from factorloom.sources.schemas import BAR_KEY, MEASURES

# Sort order for deliveries. IDs are only a tiebreaker, as they may not follow arrival time.
ARRIVAL_ORDER = ["received_at", "bar_id"]

# Identifies a vendor request. The rows returned for one request form a batch.
REQUEST_KEY = ["frequency", "start_date", "end_date"]


def batch_name() -> Column:
    """Build a row's batch name from its request, such as ``DAILY_2024-12-01_2024-12-31``."""
    return concat_ws("_", upper("frequency"), "start_date", "end_date")


def has_key() -> Column:
    """Return whether a raw row has a non-null symbol and timestamp."""
    return col("symbol").isNotNull() & col("timestamp").isNotNull()


def in_batch_range() -> Column:
    """Return whether a raw row falls within its batch's requested date range."""
    return utc_date("timestamp").between(col("start_date"), col("end_date"))


def filter_by_frequency(feed: DataFrame, frequency: Frequency | str) -> DataFrame:
    """Return the raw rows with the given frequency."""
    return feed.filter(col("frequency") == Frequency(frequency).value)


def normalize(raw: DataFrame, extra_cols: Sequence[str] = ()) -> DataFrame:
    """Project raw rows to the core table schema, followed by ``extra_cols``."""
    key = col("symbol").alias("ticker"), utc_date("timestamp").alias("date")
    return raw.select(*key, *MEASURES, *extra_cols)


def deliveries(feed: DataFrame, frequency: Frequency | str) -> DataFrame:
    """Normalize one frequency's rows with non-null keys, keeping the arrival order columns."""
    return normalize(
        filter_by_frequency(feed, frequency).filter(has_key()), ARRIVAL_ORDER
    )


def first_delivered_bars(bars: DataFrame) -> DataFrame:
    """Return the earliest delivery of each bar."""
    return first_per_key(bars, BAR_KEY, ARRIVAL_ORDER)


def last_delivered(bars: DataFrame) -> DataFrame:
    """Return the latest delivery of each bar."""
    return last_per_key(bars, BAR_KEY, ARRIVAL_ORDER)


def latest_bars_per_batch(feed: DataFrame, frequency: Frequency | str) -> DataFrame:
    """Return the latest version of each requested bar per batch, with the batch's date range."""
    range_cols = ["start_date", "end_date"]
    requested = filter_by_frequency(feed, frequency).filter(
        in_batch_range() & (col("symbol") != "")
    )
    bars = normalize(requested, [*range_cols, *ARRIVAL_ORDER])
    key = [*BAR_KEY, *range_cols]
    return resolve_duplicates(
        bars, key, lambda df: last_per_key(df, key, ARRIVAL_ORDER)
    ).drop(*ARRIVAL_ORDER)


def with_rejection_reason(feed: DataFrame, symbol_records: DataFrame) -> DataFrame:
    """Deduplicate deliveries and add ``reason``: the first failed validation check, or null."""
    known_symbols = (
        symbol_records.select("symbol").distinct().withColumn("known", lit(True))
    )
    has_valid_prices = reduce(and_, map(is_positive, ["open", "high", "low", "close"]))
    rejection_rules = {
        "null_key": ~has_key(),
        "bad_frequency": ~col("frequency").isin(FREQUENCY_NAMES),
        "unknown_symbol": col("known").isNull(),
        "out_of_range": ~in_batch_range(),
        "bad_price": ~has_valid_prices,
        "bad_high_low": (
            (col("high") < greatest("open", "close"))
            | (col("low") > least("open", "close"))
        ),
        "bad_volume": (col("volume") < 0) | ~is_finite("volume"),
    }
    reason = coalesce(
        *(when(condition, name) for name, condition in rejection_rules.items())
    )
    joined = join_lookup(
        feed.dropDuplicates(["bar_id"]), known_symbols, ["symbol"], "left"
    )
    return joined.select(*feed.columns, reason.alias("reason"))


def version_history(feed: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per bar version and its validity interval.

    Consecutive deliveries with equal measures form one version. A frequently polled bar can have
    any number of deliveries and versions, so both are sorted using ``GroupedRows``.
    """
    history_key = ["frequency", *BAR_KEY]
    measures = struct(*MEASURES)
    normalized = normalize(feed.filter(has_key()), ["frequency", *ARRIVAL_ORDER])
    delivery_key = [*history_key, "bar_id"]
    deduplicated = resolve_duplicates(
        normalized, ["bar_id"], lambda df: df.dropDuplicates(delivery_key)
    )
    bars = GroupedRows.of(deduplicated, history_key).ordered(
        ARRIVAL_ORDER, place=rank(), places=size(), before=previous(measures)
    )
    changes = bars.rows.filter(~col("before").eqNullSafe(measures)).drop("before")
    versions = bars.narrowed(changes).ordered(
        ARRIVAL_ORDER,
        version=rank(),
        successor=next_value(struct("received_at", "place")),
    )
    next_version_rank = coalesce(col("successor.place"), col("places") + 1)
    return versions.rows.select(
        *history_key,
        "version",
        *MEASURES,
        col("received_at").alias("known_from"),
        col("successor.received_at").alias("known_to"),
        (next_version_rank - col("place")).alias("deliveries"),
    )
