"""Jobs that load and maintain the warehouse."""

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from factorloom.frequency import FREQUENCY_NAMES, Frequency
from factorloom.functions.dates import date_literal, within_days
from factorloom.operators.feed import (
    deliveries,
    last_delivered,
    normalize,
    filter_by_frequency,
)
from factorloom.operators.rows import resolve_duplicates
from factorloom.plans.common import (
    FINAL_MONTH,
    check_idempotent,
    create_empty_warehouse,
    restated_bars,
    create_warehouse_with_bars,
)
from factorloom.sources.dataset import Dataset
from factorloom.sources.schemas import BAR_KEY
from factorloom.sources.scratch import new_scratch_folder
from factorloom.warehouse.ingest import (
    STEPS,
    backfill,
    ingest_bars,
    ingest_batch,
    ingest_new_files,
    stage_request,
)
from factorloom.warehouse.landing import RawArchive
from factorloom.warehouse.merge import (
    upsert_bars,
    compact,
    insert_new,
    find_new_bars,
    join_annotations,
)

# One range spans batches, one is open-ended and overlaps it, and one predates the feed.
REQUEST_RANGES = (
    (date(2024, 12, 1), date(2025, 1, 31)),
    (date(2025, 1, 15), None),
    (date(2016, 1, 1), date(2019, 12, 31)),
)

# Arrival date ranges of the data in the landing folder for each of three scheduled runs.
ARRIVAL_RANGES = (
    (None, date(2024, 12, 31)),
    (date(2025, 1, 1), date(2025, 1, 31)),
    (date(2025, 2, 1), None),
)


def universe_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the latest snapshot's investable universe and read back the stored copy."""
    records = Dataset(spark, data_dir).asset_records()
    warehouse = create_empty_warehouse(spark)
    warehouse.universe(records)
    return warehouse.universe(records)


def universe_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the universe from the first snapshot to the latest and return the membership diff."""
    records = Dataset(spark, data_dir).asset_records()
    warehouse = create_empty_warehouse(spark)
    warehouse.universe(records, records.agg(F.min("snapshot_date")).first()[0])
    return warehouse.refresh_universe(records)


def ingest_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, merge and archive all landed batches, then return the daily core table."""
    return _ingest_and_read_bars(Dataset(spark, data_dir), "daily")


def ingest_monthly_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, merge and archive all landed batches, then return the monthly core table."""
    return _ingest_and_read_bars(Dataset(spark, data_dir), "monthly")


def backfill_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill both core tables from the feed alone and return row counts per batch."""
    dataset = Dataset(spark, data_dir)
    ingest_args = create_empty_warehouse(spark), dataset.feed(), dataset.asset_records()
    batch_counts = backfill(*ingest_args)
    for frequency in Frequency:
        check_idempotent(ingest_bars(*ingest_args, frequency).inserted)
    return batch_counts


def ingest_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the December 2024 batch, restarting after each step, and return the inserted bars."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse_with_bars(dataset, "daily")
    for step in STEPS:
        ingest_batch(
            warehouse,
            dataset.feed(),
            dataset.asset_records(),
            "daily",
            *FINAL_MONTH,
            step,
        )
    return find_new_bars(
        warehouse.bars("daily", *FINAL_MONTH), dataset.bars("daily", *FINAL_MONTH)
    )


def ingest_date_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest three date ranges and return the inserted daily bars with their request number."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse_with_bars(dataset, "daily")
    ingest_args = warehouse, dataset.feed(), dataset.asset_records(), "daily"
    keys_by_request = [
        ingest_bars(*ingest_args, *request).bars.select(
            *BAR_KEY, lit(request_id).alias("request")
        )
        for request_id, request in enumerate(REQUEST_RANGES, 1)
    ]
    for request in REQUEST_RANGES:
        check_idempotent(ingest_bars(*ingest_args, *request).inserted)
    inserted_keys = reduce(DataFrame.unionByName, keys_by_request)
    return (
        warehouse.core_table("daily")
        .read_around(inserted_keys)
        .join(inserted_keys, BAR_KEY)
    )


def ingest_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three incremental ingests of daily bars and return row counts per run and batch."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_warehouse_with_bars(dataset, "daily")
    landing = new_scratch_folder(spark, "landing")
    run_logs = []
    for run_id, arrival_range in enumerate(ARRIVAL_RANGES, 1):
        landed_rows = dataset.feed().filter(within_days("received_at", *arrival_range))
        landed_rows.write.parquet((landing / f"delivery-{run_id}").path)
        report = ingest_new_files(
            warehouse, landing, dataset.asset_records(), "daily", in_order=True
        )
        metrics = {
            "run": run_id,
            "run_selected": report.selected,
            "run_inserted": report.inserted,
        }
        metric_cols = (
            lit(value).cast("long").alias(name) for name, value in metrics.items()
        )
        run_logs.append(report.by_batch.select(*metric_cols, "*"))
    return reduce(DataFrame.unionByName, run_logs)


def stage_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage every delivered version of the universe's daily bars for December 2024."""
    dataset = Dataset(spark, data_dir)
    warehouse = create_empty_warehouse(spark)
    return stage_request(
        warehouse, dataset.feed(), dataset.asset_records(), "daily", *FINAL_MONTH
    )


def archive_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the feed by batch, re-archive the latest batches and return the archive listing."""
    feed = Dataset(spark, data_dir).feed()
    archive = RawArchive(new_scratch_folder(spark, "archive"))
    archive.store(feed)
    max_end_date = feed.agg(F.max("end_date")).first()[0]
    archive.store(feed.filter(col("end_date") == date_literal(max_end_date)))
    return archive.listing()


def archived_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the feed and read back the raw December 2024 batch by name."""
    archive = RawArchive(new_scratch_folder(spark, "archive"))
    archive.store(Dataset(spark, data_dir).feed())
    return archive.read("DAILY_{}_{}".format(*FINAL_MONTH))


def append_new_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append feed rows with new keys to the monthly core table, even duplicate or invalid rows."""
    dataset = Dataset(spark, data_dir)
    core = create_empty_warehouse(spark).core_table("monthly")
    core.create(dataset.bars("monthly"))
    insert_new(core, normalize(filter_by_frequency(dataset.feed(), "monthly")))
    return core.read()


def upsert_restated_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the vendor's latest corrections and return all daily bars with their merge action."""
    dataset = Dataset(spark, data_dir)
    core = create_warehouse_with_bars(dataset, "daily").core_table("daily")
    latest_bars = resolve_duplicates(
        deliveries(dataset.feed(), "daily"), BAR_KEY, last_delivered
    )
    changes = upsert_bars(core, latest_bars)
    return join_annotations(core.read(), changes).fillna({"action": "kept"})


def restate_split_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the feed into both core tables and return split-adjusted bars with their factors."""
    tables = (
        restated_bars(Dataset(spark, data_dir), name).select(
            lit(name).alias("frequency"), "*"
        )
        for name in FREQUENCY_NAMES
    )
    return reduce(DataFrame.unionByName, tables)


def compact_daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the daily core table: deduplicate, sort by ticker and date, and add row numbers."""
    return compact(
        Dataset(spark, data_dir).bars("daily"), new_scratch_folder(spark, "compacted")
    )


def _ingest_and_read_bars(dataset: Dataset, frequency: str) -> DataFrame:
    warehouse = create_warehouse_with_bars(dataset, frequency)
    ingest_new_files(warehouse, dataset.landing(), dataset.asset_records(), frequency)
    return warehouse.bars(frequency)
