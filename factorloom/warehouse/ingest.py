"""Ingest landed bars into a core table in three steps: stage, insert, archive.

Each step is idempotent, so an interrupted run can be completed by rerunning it. All batches in a
run are processed together, in a fixed number of Spark jobs::

    stage/<frequency>/offer=<fingerprint>_<name>/           raw rows waiting to be merged
    archive/<frequency>/batch=<name>/part=<fingerprint>/    the same folders after the merge

The fingerprint is the row count and checksum of an incoming batch. Checking whether it was already
merged only lists that batch's archive folder, so the cost does not grow with earlier loads.
"""

import logging
from dataclasses import dataclass
from datetime import date
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from factorloom.frequency import Frequency
from factorloom.functions.dates import within, within_days
from factorloom.operators.feed import (
    ARRIVAL_ORDER,
    batch_name,
    first_delivered_bars,
    in_batch_range,
    normalize,
    filter_by_frequency,
)
from factorloom.operators.joins import join_lookup
from factorloom.operators.universe import filter_to_universe
from factorloom.sources.folders import Folder
from factorloom.sources.local import create_local_dataframe
from factorloom.sources.schemas import BAR_FEED, MEASURES, STRING, schema_of
from factorloom.sources.tables import AppendResult, read_or_build
from factorloom.warehouse.batches import (
    BatchStore,
    collect_batch_metadata,
    escape_partition_value,
    write_batches,
)
from factorloom.warehouse.ledger import FileLedger
from factorloom.warehouse.merge import insert_new
from factorloom.warehouse.store import Warehouse

log = logging.getLogger(__name__)

STEPS = ("stage", "insert", "archive")
_STAGED_SCHEMA = StructType([*BAR_FEED, *schema_of(offer=STRING)])


@dataclass(frozen=True)
class IngestReport:
    """A run's counts of ``selected`` raw rows and ``inserted`` bars, plus the inserted ``bars``."""

    selected: int
    inserted: int
    bars: DataFrame

    @property
    def is_empty(self) -> bool:
        """Whether the request matched no feed rows at all, as opposed to no new rows."""
        return not self.selected

    @property
    def by_batch(self) -> DataFrame:
        """The ``inserted_rows`` count per ``batch``."""
        return _count_per_batch(self.bars, "inserted_rows")


class BarIngest:
    """Runs the stage, insert and archive steps for one frequency."""

    def __init__(self, warehouse: Warehouse, frequency: Frequency | str):
        self._frequency = Frequency(frequency)
        self._warehouse = warehouse
        self._stage = warehouse.folder / "stage" / self._frequency.value
        self._archive = BatchStore(warehouse.folder / "archive" / self._frequency.value)

    def staged(self) -> DataFrame:
        """Read the raw rows waiting to be merged or archived, with a ``batch`` column."""
        spark = self._stage.spark
        if self._stage.exists():
            staged_df = spark.read.schema(_STAGED_SCHEMA).parquet(self._stage.path)
        else:
            staged_df = create_local_dataframe(spark, [], _STAGED_SCHEMA)
        return staged_df.selectExpr(
            *BAR_FEED.names, "substr(offer, instr(offer, '_') + 1) AS batch"
        )

    def archived(self, *batches: str) -> DataFrame:
        """Read the merged raw rows of the given batches (default: all), with a ``batch`` column."""
        parts = {
            (name, label) for name in batches for label in self._archive.labels(name)
        }
        return self._archive.read(parts if batches else None)

    def run(
        self, rows: DataFrame, name: Column, ticker_records: DataFrame, stop_after: str
    ) -> IngestReport:
        """Ingest raw rows, batched by ``name``, up to and including the ``stop_after`` step."""
        if stop_after not in STEPS:
            raise ValueError(f"stop_after must be one of {STEPS}, not {stop_after!r}")
        rows = filter_by_frequency(rows, self._frequency)
        selected_count = self.stage(
            filter_to_universe(
                rows, self._warehouse.universe(ticker_records), "symbol"
            ),
            name,
        )
        if not selected_count:
            log.warning(
                "the request is empty: it selects no %s bars", self._frequency.value
            )
        insert_result = self._nothing() if stop_after == "stage" else self.insert()
        report = IngestReport(selected_count, insert_result.count, insert_result.rows)
        log.info("inserted %d %s bars", report.inserted, self._frequency.value)
        if stop_after == "archive":
            self.archive()
        return report

    def stage(self, rows: DataFrame, name: Column) -> int:
        """Stage the batches that are not already staged, and return the input row count.

        For a previously archived batch, only pages that have landed since then are staged.
        """
        incoming = collect_batch_metadata(rows, name)
        staged = self._offers()
        archived = {
            batch: self._archive.labels(batch)
            for batch in incoming.keys() - staged.keys()
        }
        to_stage = {
            b: incoming[b]
            for b in sorted(archived)
            if incoming[b].fingerprint not in archived[b]
        }
        if archived_parts := [
            (batch, label) for batch in to_stage for label in archived[batch]
        ]:
            archived_ids_df = (
                self._archive.read(archived_parts).select("bar_id").distinct()
            )
            # A delivery belongs to only one batch, so rows from new batches skip the anti join.
            in_archived_batch = name.isin(
                sorted({batch for batch, _ in archived_parts})
            )
            late_df = join_lookup(
                rows.filter(in_archived_batch), archived_ids_df, ["bar_id"], "left_anti"
            )
            rows = rows.filter(~in_archived_batch).unionByName(late_df)
        if to_stage:
            targets = {
                batch: self._offer(batch, to_stage[batch].fingerprint)
                for batch in to_stage
            }
            write_batches(rows, to_stage, self._stage, targets.get)
        return sum(batch.rows for batch in incoming.values())

    def insert(self) -> AppendResult:
        """Append the first staged delivery of each new bar, and return the inserted rows and count."""
        core_table = self._warehouse.core_table(self._frequency)
        core_table.create()
        if not self.is_unfinished():
            return self._nothing()
        bars_df = first_delivered_bars(
            normalize(self.staged(), [*ARRIVAL_ORDER, "batch"])
        )
        return insert_new(core_table, bars_df.drop(*ARRIVAL_ORDER))

    def archive(self) -> None:
        """Move all staged batches to the archive, with one rename per batch."""
        for batch, fingerprint in self._offers().items():
            self._offer(batch, fingerprint).move_to(
                self._archive.part(batch, fingerprint)
            )

    def is_unfinished(self) -> bool:
        """Return whether any batch is staged but not yet archived."""
        return bool(self._offers())

    def _offer(self, batch: str, fingerprint: str) -> Folder:
        return self._stage / f"offer={fingerprint}_{escape_partition_value(batch)}"

    def _offers(self) -> dict[str, str]:
        """Return the fingerprint of each staged batch, keyed by batch name."""
        name_parts = (
            name.removeprefix("offer=").split("_", 1)
            for name in self._stage.names("offer=")
        )
        return {unquote(batch): fingerprint for fingerprint, batch in name_parts}

    def _nothing(self) -> AppendResult:
        return AppendResult(normalize(self._archive.read([]), ["batch"]), 0)


def ingest_bars(
    warehouse: Warehouse,
    feed_df: DataFrame,
    ticker_records: DataFrame,
    frequency: Frequency | str,
    start: date | None = None,
    end: date | None = None,
    stop_after: str = "archive",
) -> IngestReport:
    """Merge the universe's bars of one frequency into the warehouse, inserting only new keys.

    ``start`` and ``end`` select bars by date across all batches. Both bounds are inclusive and
    optional. The selected rows are archived under a name derived from the request. If neither
    bound is given, every batch is merged, excluding rows outside the batch's own date range.

    The universe is built from ``ticker_records`` if none is stored. ``stop_after`` ends the run
    early, for example to inspect the staged rows before they are merged.
    """
    if start is None and end is None:
        selected_df = feed_df.filter(in_batch_range())
        name_col = batch_name()
    else:
        selected_df = feed_df.filter(within_days("timestamp", start, end))
        name_col = lit(
            f"{Frequency(frequency).name}_FROM_{start or 'FIRST'}_TO_{end or 'LAST'}"
        )
    return BarIngest(warehouse, frequency).run(
        selected_df, name_col, ticker_records, stop_after
    )


def ingest_batch(
    warehouse: Warehouse,
    feed_df: DataFrame,
    ticker_records: DataFrame,
    frequency: Frequency | str,
    start: date,
    end: date,
    stop_after: str = "archive",
) -> IngestReport:
    """Run ``ingest_bars`` on only the vendor batch requested with these start and end dates."""
    batch_df = feed_df.filter(
        within("start_date", start, start) & within("end_date", end, end)
    )
    return ingest_bars(
        warehouse, batch_df, ticker_records, frequency, stop_after=stop_after
    )


def ingest_new_files(
    warehouse: Warehouse,
    landing: Folder,
    ticker_records: DataFrame,
    frequency: Frequency | str,
    in_order: bool = False,
) -> IngestReport:
    """Run the nightly incremental load, merging the batches in unprocessed landing files.

    The cost of a run scales with the data landed since the last one. To backfill tickers that have
    since joined the universe, call ``ingest_bars`` with their date range.

    Set ``in_order`` if the vendor fills dated folders chronologically, to skip listing the old
    ones; see ``FileLedger.unread``.
    """
    ledger = FileLedger(warehouse.folder / "read_files" / Frequency(frequency).value)
    new_files = ledger.unread(landing, in_order)
    was_interrupted = BarIngest(warehouse, frequency).is_unfinished()
    report = ingest_bars(warehouse, new_files.feed, ticker_records, frequency)
    if was_interrupted:
        # Staged batches are not restaged, so their newer pages need a second run.
        rerun_report = ingest_bars(warehouse, new_files.feed, ticker_records, frequency)
        inserted_count = report.inserted + rerun_report.inserted
        bars_df = report.bars.unionByName(rerun_report.bars)
        report = IngestReport(report.selected, inserted_count, bars_df)
    ledger.record(new_files)
    return report


def backfill(
    warehouse: Warehouse, feed_df: DataFrame, ticker_records: DataFrame
) -> DataFrame:
    """Ingest the full feed into both core tables, creating them if needed, and return an audit log.

    For each batch, the log counts the rows in the feed (``landed_rows``), the rows now in the
    archive (``staged_rows``) and the rows inserted by this run (``inserted_rows``).
    """
    audit_dfs = []
    labeled_df = feed_df.withColumn("batch", batch_name())
    for frequency in Frequency:
        report = ingest_bars(warehouse, feed_df, ticker_records, frequency)
        staged_counts_df = _count_per_batch(
            BarIngest(warehouse, frequency).archived(), "staged_rows"
        )
        landed_counts_df = _count_per_batch(
            filter_by_frequency(labeled_df, frequency), "landed_rows"
        )
        audit_dfs.append(
            landed_counts_df.join(staged_counts_df, "batch", "left").join(
                report.by_batch, "batch", "left"
            )
        )
    return reduce(DataFrame.unionByName, audit_dfs).fillna(0)


def stage_request(
    warehouse: Warehouse,
    feed_df: DataFrame,
    ticker_records: DataFrame,
    frequency: Frequency | str,
    start: date,
    end: date,
) -> DataFrame:
    """Persist the output of ``select_requested_deliveries`` once per request, without merging it."""
    folder = (
        warehouse.folder / "requests" / f"{Frequency(frequency).name}_{start}_{end}"
    )
    return read_or_build(
        folder,
        lambda: select_requested_deliveries(
            feed_df, warehouse.universe(ticker_records), frequency, start, end
        ),
    )


def select_requested_deliveries(
    feed_df: DataFrame,
    universe: DataFrame,
    frequency: Frequency | str,
    start: date,
    end: date,
) -> DataFrame:
    """Return the universe's deliveries in a date range from any batch, deduplicated by ``bar_id``."""
    df = filter_by_frequency(feed_df, frequency).filter(
        within_days("timestamp", start, end)
    )
    df = df.select("bar_id", "symbol", "timestamp", *MEASURES, "received_at")
    return filter_to_universe(df, universe, "symbol").dropDuplicates(["bar_id"])


def _count_per_batch(rows: DataFrame, name: str) -> DataFrame:
    return rows.groupBy("batch").agg(count("*").alias(name))
