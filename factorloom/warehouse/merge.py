"""Core table writes: inserts, upserts, stock split restatements and compaction."""

import logging
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, struct, when

from factorloom.frequency import Frequency
from factorloom.operators.bloom import BloomFilter
from factorloom.operators.feed import latest_bars_per_batch
from factorloom.operators.joins import join_lookup
from factorloom.operators.returns import distinct_bars
from factorloom.operators.rows import resolve_duplicates
from factorloom.operators.splits import (
    split_factors_by_load,
    apply_split_factors,
    with_latest_versions,
)
from factorloom.sources.folders import Folder
from factorloom.sources.schemas import BAR_KEY, BARS, MEASURES
from factorloom.sources.scratch import materialize, materialize_with_metrics
from factorloom.sources.tables import AppendResult, Table

log = logging.getLogger(__name__)

# Bars cover consecutive dates, so this key is nearly as selective as the full bar key and needs a
# much smaller Bloom filter.
_TICKER_MONTH = ["ticker", "trunc(date, 'month')"]


def find_new_bars(
    bars: DataFrame, existing: DataFrame, n_bars: int | None = None
) -> DataFrame:
    """Return the bars whose ticker and date are not in ``existing``. Null keys always count as new.

    An extra pass over the incoming keys builds a Bloom filter, so only the existing keys that may
    match are shuffled. Passing ``n_bars`` makes the filter smaller.
    """
    candidates = BloomFilter.of(bars, BAR_KEY, n_bars).may_match(
        existing.select(*BAR_KEY)
    )
    # Deduplicate the keys as structs to force a separate shuffle for the join. Without it, adaptive
    # query execution cannot split a partition skewed by a heavily duplicated bar.
    existing_keys = (
        candidates.select(struct(*BAR_KEY).alias("key")).distinct().select("key.*")
    )
    return bars.join(existing_keys, BAR_KEY, "left_anti").select(*bars.columns)


def find_added_bars(bars: DataFrame, previous: DataFrame) -> DataFrame:
    """Like ``find_new_bars``, but optimised for a stored table that mostly overlaps ``previous``.

    For ticker-months present in both tables, keys are compared first, without the measure columns.
    """
    overlapping, disjoint = _split_by_ticker_month_overlap(bars, previous)
    new_key_filter = BloomFilter.of(
        overlapping.join(previous, BAR_KEY, "left_anti"), BAR_KEY
    ).stored()
    return disjoint.unionByName(
        find_new_bars(new_key_filter.may_match(overlapping), previous)
    )


def join_annotations(bars: DataFrame, annotations: DataFrame) -> DataFrame:
    """Left-join stored bars to stored annotations, shuffling only the annotated ticker-months."""
    overlapping, disjoint = _split_by_ticker_month_overlap(bars, annotations)
    return overlapping.join(annotations, BAR_KEY, "left").unionByName(
        disjoint, allowMissingColumns=True
    )


def insert_new(core: Table, bars: DataFrame) -> AppendResult:
    """Append the new bars unchanged and return them, including any extra input columns.

    The input is computed once. Only the partitions it falls into are read, and none are rewritten.
    A bar is looked up only if its ticker has existing bars in the same month.
    """
    extra_columns = [name for name in bars.columns if name not in BARS.names]
    bars, (n_bars, periods) = materialize_with_metrics(bars, count("*"), core.periods())
    existing = core.read_periods(periods)
    overlapping, disjoint = _split_by_ticker_month_overlap(bars, existing)
    return core.append(
        disjoint.unionByName(find_new_bars(overlapping, existing, n_bars)),
        extra_columns,
    )


def upsert_bars(core: Table, bars: DataFrame) -> DataFrame:
    """Upsert ``bars``, which must be unique by key, and return the keys that changed.

    The ``action`` column is ``inserted`` or ``updated``. Only partitions with changes are
    rewritten, so upserting the same bars again writes nothing.
    """
    measures = struct(*MEASURES)
    existing = core.read_around(bars)
    overlapping, disjoint = _split_by_ticker_month_overlap(bars, existing)
    existing_measures = distinct_bars(existing).select(
        *BAR_KEY, measures.alias("stored")
    )
    action = when(col("stored").isNull(), "inserted").otherwise("updated")
    changes, (n_changed, n_inserted) = materialize_with_metrics(
        overlapping.join(existing_measures, BAR_KEY, "left")
        .unionByName(disjoint, allowMissingColumns=True)
        .filter(~col("stored").eqNullSafe(measures))
        .select(*BARS.names, action.alias("action")),
        count("*"),
        count(when(col("action") == "inserted", 1)),
    )
    if n_changed:
        core.upsert(changes.drop("action"), BAR_KEY)
    log.info("inserted %d bars, updated %d", n_inserted, n_changed - n_inserted)
    return changes.select(*BAR_KEY, "action")


def restate_splits(
    core: Table, feed: DataFrame, frequency: Frequency | str
) -> DataFrame:
    """Merge a feed into a core table, adjusting each ticker to its latest stock split basis.

    Each bar comes from the latest batch that contains it; existing bars count as the oldest batch.
    Returns the key and ``factor`` of each adjusted bar. History that predates the feed is read
    only if a ticker has split, and rerunning the same feed writes nothing.
    """
    incoming = latest_bars_per_batch(feed, frequency)
    counts_by_date = incoming.groupBy("date").count()
    periods, n_incoming = counts_by_date.agg(core.periods(), F.sum("count")).first()
    existing = core.read_periods(periods)
    deduplicated = resolve_duplicates(existing, BAR_KEY, distinct_bars)
    loads = incoming.unionByName(deduplicated, allowMissingColumns=True)
    versions = materialize(
        with_latest_versions(loads, (n_incoming or 0) + existing.count())
    )
    factors = split_factors_by_load(versions).filter("factor != 1")
    factors, (n_split_tickers,) = materialize_with_metrics(
        factors, count_if("is_oldest")
    )
    history_periods = (
        core.stored_periods().difference(periods) if n_split_tickers else set()
    )

    # From here on, shuffle only the bars of tickers that have a split factor.
    split_filter = BloomFilter.of(factors, ["ticker"]).stored()
    measures = struct(*MEASURES)
    latest = versions.filter("newest IS NULL")
    columns = [*BARS.names, "stored", "factor"]
    recent = split_filter.may_match(latest).join(factors, ["ticker", "load"], "left")
    recent = recent.withColumn("factor", coalesce("factor", lit(1.0))).select(*columns)
    history = distinct_bars(split_filter.may_match(core.read_periods(history_periods)))
    history = history.join(factors.filter("is_oldest"), "ticker").withColumn(
        "stored", measures
    )
    restated = materialize(
        apply_split_factors(recent.unionByName(history.select(*columns)))
    )
    unsplit = split_filter.cannot_match(latest)

    merged = restated.unionByName(unsplit, allowMissingColumns=True)
    changes = merged.filter(~col("stored").eqNullSafe(measures))
    changed_periods, n_changed, n_updated = changes.agg(
        core.periods(), count("*"), count("stored")
    ).first()
    if changed_periods:
        affected_history = core.read_periods(
            history_periods.intersection(changed_periods)
        )
        unmatched = split_filter.may_match(affected_history).join(
            restated, BAR_KEY, "left_anti"
        )
        repartitioned = core.gathered(
            unmatched.unionByName(restated.select(*BARS.names))
        )
        bars = repartitioned.unionByName(unsplit.select(*BARS.names)).filter(
            core.period().isin(changed_periods)
        )
        core.replace_gathered(
            bars.unionByName(split_filter.cannot_match(affected_history))
        )
    log.info("inserted %d bars, updated %d", n_changed - n_updated, n_updated)
    log.info("restated the stored history of %d tickers", n_split_tickers)
    return restated.filter("factor != 1").select(*BAR_KEY, "factor")


def compact_recent(core: Table, since: date) -> None:
    """Deduplicate and compact recent partitions that many small appends have fragmented."""
    core.replace_partitions(distinct_bars(core.read_around(core.read(since))))


def compact(bars: DataFrame, folder: Folder) -> DataFrame:
    """Write deduplicated bars to ``folder``, sorted by ticker and date.

    Returns the written rows with their global row number in ``position``. The files cover
    consecutive key ranges, so the position is the row's index within its file plus the row counts
    of the preceding files, which avoids a second sort.
    """
    with folder.drafted() as staging:
        distinct_bars(bars).orderBy(*BAR_KEY).write.parquet(staging.path)
    written = folder.spark.read.schema(BARS).parquet(folder.path)
    rows = written.select(
        "*",
        col("_metadata.file_name").alias("file"),
        col("_metadata.row_index").alias("index"),
    )
    file_stats = rows.groupBy("file").agg(
        F.min(struct(*BAR_KEY)).alias("first_key"), count("*").alias("rows")
    )
    offset = F.sum("rows").over(Window.orderBy("first_key")) - col("rows")
    with_offsets = join_lookup(
        rows, file_stats.select("file", offset.alias("offset")), ["file"]
    )
    return with_offsets.select(
        *BARS.names, (col("offset") + col("index") + 1).alias("position")
    )


def _split_by_ticker_month_overlap(
    bars: DataFrame, other: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split bars into those that may share a ticker-month with ``other`` and those that cannot."""
    month_filter = BloomFilter.of(other, _TICKER_MONTH).stored()
    return month_filter.may_match(bars), month_filter.cannot_match(bars)
