"""Raw rows partitioned by batch, so that one batch can be read without listing the others."""

import re
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    pmod,
    regexp_extract,
    spark_partition_id,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from factorloom.operators.feed import REQUEST_KEY
from factorloom.settings import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS
from factorloom.sources.folders import Folder, ManagedFolder
from factorloom.sources.local import create_local_dataframe
from factorloom.sources.schemas import BAR_FEED, DATE, INT, LONG, STRING, schema_of
from factorloom.sources.tables import several_open_files

_SLOTS_SCHEMA = schema_of(
    frequency=STRING, start_date=DATE, end_date=DATE, slot=INT, slot_rows=LONG
)
_PARTITIONED_FEED_SCHEMA = StructType(
    [*BAR_FEED, *schema_of(batch=STRING, part=STRING)]
)

# A batch read by several tasks is rebalanced if its output files would average fewer rows than this.
_MIN_ROWS_PER_FILE = 10_000


class BatchMetadata(NamedTuple):
    """The row count, checksum and ``REQUEST_KEY`` values of one named batch.

    ``pieces`` is the number of distinct (request, input partition) pairs in the batch.
    """

    rows: int
    checksum: float
    requests: list[tuple]
    pieces: int

    @property
    def is_scattered(self) -> bool:
        """Whether writing the batch without a shuffle would produce several small files."""
        return self.pieces > max(self.rows / _MIN_ROWS_PER_FILE, 1)

    @property
    def fingerprint(self) -> str:
        """The row count and checksum as a label, which changes when a row is added or removed."""
        return f"{self.rows}x{self.checksum:.0f}"


@dataclass(frozen=True)
class BatchStore:
    """Stores raw rows under ``batch=<name>/part=<label>`` as immutable, atomically written parts."""

    folder: Folder

    def part(self, batch: str, label: str) -> Folder:
        """Return the folder for a part, whether or not it exists."""
        return self._of(batch) / f"part={label}"

    def labels(self, batch: str) -> list[str]:
        """Return the sorted labels of a batch's parts."""
        return [name.removeprefix("part=") for name in self._of(batch).names("part=")]

    def parts(self) -> DataFrame:
        """Return the ``batch`` and ``part`` of every non-empty part, using Spark's file listing."""
        spark, path = self.folder.spark, self.folder.path
        files_df = spark.read.load(path, "binaryFile") if self.folder.exists() else None
        if files_df is None or "part" not in files_df.columns:
            return create_local_dataframe(spark, [], _PARTITIONED_FEED_SCHEMA).select(
                "batch", "part"
            )
        # Parse the label from the path, since partition type inference would drop leading zeros.
        label = regexp_extract("path", "/part=([^/]*)/[^/]*$", 1)
        return files_df.select(
            col("batch").cast("string"), label.alias("part")
        ).distinct()

    def read(self, parts: Iterable[tuple[str, str]] | None = None) -> DataFrame:
        """Read the given (batch, label) parts, or all parts by default, with a ``batch`` column."""
        if parts is None:
            paths = [self.folder.path] * self.folder.exists()
        else:
            paths = [self.part(*part).path for part in parts]
        if not paths:
            return create_local_dataframe(
                self.folder.spark, [], _PARTITIONED_FEED_SCHEMA
            ).drop("part")
        reader = self.folder.spark.read.schema(_PARTITIONED_FEED_SCHEMA).option(
            "basePath", self.folder.path
        )
        return reader.parquet(*paths).drop("part")

    def _of(self, batch: str) -> Folder:
        return self.folder / f"batch={escape_partition_value(batch)}"


def escape_partition_value(value: str) -> str:
    """Percent-encode a value for use in a partition path, so that Spark reads it back unchanged."""
    return re.sub(
        r"[^\w.\x80-\U0010ffff-]", lambda match: f"%{ord(match[0]):02X}", value
    )


def collect_batch_metadata(
    feed_df: DataFrame, name_col: Column
) -> dict[str, BatchMetadata]:
    """Collect the metadata of each batch to the driver, keyed by batch name.

    The result grows with the number of requested date ranges, not with the row count.
    """
    checksum = F.sum(F.hash("bar_id").cast("double"))
    summary = struct(name_col, count("*"), checksum, count_distinct("task"))
    summary_df = (
        feed_df.withColumn("task", spark_partition_id())
        .groupBy(*REQUEST_KEY)
        .agg(summary)
    )
    batches: dict[str, BatchMetadata] = {}
    for *request, (
        batch_name,
        row_count,
        hash_sum,
        partition_count,
    ) in summary_df.collect():
        existing = batches.get(batch_name, BatchMetadata(0, 0.0, [], 0))
        requests = [*existing.requests, tuple(request)]
        batches[batch_name] = BatchMetadata(
            existing.rows + row_count,
            existing.checksum + hash_sum,
            requests,
            existing.pieces + partition_count,
        )
    return batches


def write_batches(
    df: DataFrame,
    batches: Mapping[str, BatchMetadata],
    base_folder: Folder,
    get_target: Callable[[str], Folder],
) -> None:
    """Write only the given batches in one Spark job, then move each to ``get_target(name)``.

    A small batch is written as one file, and a large one by multiple tasks. Only batches that
    would otherwise produce several small files are shuffled.
    """
    shuffle_slots, direct_slots = [], []
    for slot, batch in enumerate(batches.values()):
        slot_records = shuffle_slots if batch.is_scattered else direct_slots
        slot_records.extend((*request, slot, batch.rows) for request in batch.requests)
    output_dfs = (
        [_with_slots(df, direct_slots)] if direct_slots or not shuffle_slots else []
    )
    if shuffle_slots:
        num_salt_buckets = ceil(col("slot_rows") / MAX_GROUP_ROWS.of(df.sparkSession))
        # Duplicates of a delivery share a salt. Rebalancing splits any skewed partitions by size.
        salt = pmod(xxhash64("bar_id"), num_salt_buckets)
        salted_df = _with_slots(df, shuffle_slots).withColumn("salt", salt)
        output_dfs.append(salted_df.hint("rebalance", "slot", "salt").drop("salt"))
    combined_df = reduce(DataFrame.unionByName, output_dfs).drop("slot_rows")

    temp_folder = ManagedFolder(base_folder, ".draft")
    try:
        with several_open_files(df.sparkSession):
            combined_df.write.parquet(
                temp_folder.path, mode="append", partitionBy="slot"
            )
        for slot, name in enumerate(batches):
            (temp_folder / f"slot={slot}").made().move_to(get_target(name))
    finally:
        temp_folder.discard()


def _with_slots(df: DataFrame, slot_records: list[tuple]) -> DataFrame:
    slots_df = create_local_dataframe(df.sparkSession, slot_records, _SLOTS_SCHEMA)
    if len(slot_records) <= MAX_BROADCAST_ROWS.of(df.sparkSession):
        slots_df = broadcast(slots_df)
    return df.join(slots_df, REQUEST_KEY)
