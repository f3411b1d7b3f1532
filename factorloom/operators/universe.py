"""Build the investable universe from snapshots of the broker's asset list."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    explode,
    least,
    max_by,
    min_by,
    sequence,
    size,
    unix_date,
    when,
)

from factorloom.functions.dates import date_literal
from factorloom.operators.calendar import build_calendar
from factorloom.operators.components import connected_components
from factorloom.operators.joins import broadcast_if_small, join_lookup
from factorloom.operators.rows import first_per_key
from factorloom.sources.schemas import UNIVERSE
from factorloom.sources.scratch import materialize


def is_investable() -> Column:
    """Match active, tradable, fractionable and shortable US equities. Null flags do not match."""
    return (
        (col("asset_class") == "us_equity")
        & (col("status") == "active")
        & col("tradable")
        & col("fractionable")
        & col("shortable")
    )


def attribute_text() -> Column:
    """Return the non-null ``attributes`` as a comma-separated string, or null if there are none."""
    attributes = array_compact("attributes")
    return when(size(attributes) > 0, array_join(attributes, ", "))


def select_snapshot(records: DataFrame, day: date | None = None) -> DataFrame:
    """Return the records of the snapshot taken on ``day``, defaulting to the latest snapshot."""
    day = day or records.agg(F.max("snapshot_date")).first()[0]
    return records.filter(col("snapshot_date") == date_literal(day))


def flatten_assets(records: DataFrame) -> DataFrame:
    """Flatten asset records to match the ``UNIVERSE`` schema."""
    flattened = records.withColumns(
        {"ticker": col("symbol"), "attributes": attribute_text()}
    )
    return flattened.select(*UNIVERSE.names)


def build_universe(records: DataFrame, day: date | None = None) -> DataFrame:
    """Return a snapshot's investable assets, deduplicated by ``id``. Tickers may repeat."""
    return flatten_assets(
        select_snapshot(records, day).filter(is_investable())
    ).dropDuplicates(["id"])


def filter_to_universe(
    df: DataFrame, universe: DataFrame, join_key: str = "ticker"
) -> DataFrame:
    """Keep the rows whose ``join_key`` exactly matches a ticker in the universe."""
    tickers = broadcast_if_small(universe.select(col("ticker").alias(join_key)))
    return df.join(tickers, join_key, "left_semi").select(*df.columns)


def universe_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two universes, labelling each asset ``added``, ``removed``, ``renamed`` or ``kept``."""
    old_ticker = col("old_ticker")
    new_ticker = col("new_ticker")
    change_type = (
        when(old_ticker.isNull(), "added")
        .when(new_ticker.isNull(), "removed")
        .when(old_ticker != new_ticker, "renamed")
        .otherwise("kept")
    )
    return (
        old.select("id", col("ticker").alias("old_ticker"))
        .join(new.select("id", col("ticker").alias("new_ticker")), "id", "full")
        .withColumn("change", change_type)
    )


def listings(records: DataFrame) -> DataFrame:
    """Return one row per investable ticker and snapshot, valid until the next snapshot.

    The columns are ``ticker``, ``exchange``, ``snapshot_idx``, ``valid_from`` and the exclusive
    ``valid_to``, which is null for the latest snapshot.
    """
    members = (
        records.filter(is_investable())
        .groupBy(col("symbol").alias("ticker"), "snapshot_date")
        .agg(min_by("exchange", "id").alias("exchange"))
    )
    snapshots = build_calendar(records, "snapshot_date")
    return members.join(broadcast(snapshots), "snapshot_date").select(
        "ticker",
        "exchange",
        col("date_idx").alias("snapshot_idx"),
        col("snapshot_date").alias("valid_from"),
        col("next_date").alias("valid_to"),
    )


def membership_periods(records: DataFrame) -> DataFrame:
    """Return one row per ticker and run of consecutive snapshots in which it was investable."""
    row_number = F.row_number().over(Window.partitionBy("ticker").orderBy("valid_from"))
    return (
        listings(records)
        .withColumn("spell", col("snapshot_idx") - row_number)
        .groupBy("ticker", "spell")
        .agg(
            F.min("valid_from").alias("valid_from"),
            max_by("valid_to", "snapshot_idx").alias("valid_to"),
            count("*").alias("snapshots"),
        )
        .drop("spell")
    )


def filter_investable_as_of(df: DataFrame, records: DataFrame) -> DataFrame:
    """Keep the rows whose ticker was investable in the latest snapshot on or before their date.

    Adds that snapshot's ``exchange``. Each row is mapped to its snapshot before the join, so it
    matches at most one listing instead of fanning out over the ticker's full history.
    """
    latest_date = date_literal(records.agg(F.max("snapshot_date")).first()[0])
    valid_dates = sequence(
        "snapshot_date", coalesce(date_sub("next_date", 1), latest_date)
    )
    date_lookup = build_calendar(records, "snapshot_date").select(
        col("snapshot_date").alias("valid_from"), explode(valid_dates).alias("day")
    )
    as_of_df = df.join(
        broadcast(date_lookup), least("date", latest_date) == date_lookup["day"]
    )
    listings_df = listings(records).select("ticker", "valid_from", "exchange")
    return as_of_df.join(listings_df, ["ticker", "valid_from"]).select(
        *df.columns, "exchange"
    )


def current_exchanges(records: DataFrame) -> DataFrame:
    """Return each ticker's ``exchange`` from its latest record, breaking ties by lowest ``id``."""
    exchanges = records.select(
        col("symbol").alias("ticker"), "exchange", "snapshot_date", "id"
    )
    latest = first_per_key(exchanges, ["ticker"], [-unix_date("snapshot_date"), "id"])
    return latest.select("ticker", "exchange")


def symbol_families(records: DataFrame) -> DataFrame:
    """Group symbols linked by renames or reuse into connected components.

    Returns each symbol with its ``family``, identified by the component's minimum symbol, and the
    family's ``symbols`` and ``assets`` counts.
    """
    asset_symbols = materialize(records.select("id", "symbol").distinct())
    # Link each symbol to its asset's minimum symbol to avoid generating an edge for every pair.
    anchors = asset_symbols.groupBy("id").agg(F.min("symbol").alias("anchor"))
    edges = join_lookup(asset_symbols, anchors, ["id"])
    roots = connected_components(edges.select("symbol", "anchor")).toDF(
        "symbol", "root"
    )

    members = materialize(
        edges.groupBy("symbol")
        .agg(count_if(col("symbol") == col("anchor")).alias("anchored"))
        .join(roots, "symbol", "left")
        .select("symbol", coalesce("root", "symbol").alias("family"), "anchored")
    )
    sizes = members.groupBy("family").agg(
        count("*").alias("symbols"), F.sum("anchored").alias("assets")
    )
    return join_lookup(members, sizes, ["family"]).select(
        "symbol", "family", "symbols", "assets"
    )
