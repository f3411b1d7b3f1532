"""Landing zone management: archive a raw copy of every batch and quarantine invalid rows."""

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, when

from factorloom.operators.feed import batch_name, with_rejection_reason
from factorloom.sources.folders import Folder
from factorloom.warehouse.batches import (
    BatchStore,
    collect_batch_metadata,
    write_batches,
)

log = logging.getLogger(__name__)


class RawArchive:
    """Stores a versioned, unvalidated copy of each landed batch under ``batch=<name>/part=<number>``.

    Each version is committed with an atomic rename and only the latest is read, so an interrupted
    write never exposes a partial batch. Writing or reading specific batches never lists the others.
    """

    def __init__(self, folder: Folder):
        self._copies = BatchStore(folder)

    def store(self, feed_df: DataFrame) -> None:
        """Archive whole batches, superseding their earlier versions. Other batches are unchanged."""

        def get_next_version_folder(batch: str) -> Folder:
            version = max(map(int, self._copies.labels(batch)), default=-1) + 1
            return self._copies.part(batch, f"{version:010d}")

        write_batches(
            feed_df,
            collect_batch_metadata(feed_df, batch_name()),
            self._copies.folder,
            get_next_version_folder,
        )

    def read(self, *batches: str) -> DataFrame:
        """Read the latest version of the given batches (default: all), with a ``batch`` column."""
        if batches:
            latest_parts = {
                (name, label)
                for name in batches
                for label in self._copies.labels(name)[-1:]
            }
        else:
            # Safe to collect: one row per batch is smaller than Spark's own file listing.
            latest_parts = (
                self._copies.parts().groupBy("batch").agg(F.max("part")).collect()
            )
        return self._copies.read(latest_parts)

    def superseded(self) -> list[Folder]:
        """Return the folders of superseded versions, which the owner's retention policy may delete."""
        latest_part = F.max("part").over(Window.partitionBy("batch"))
        superseded_df = (
            self._copies.parts()
            .withColumn("latest", latest_part)
            .filter("part < latest")
        )
        return [
            self._copies.part(batch, part)
            for batch, part, _ in sorted(superseded_df.collect())
        ]

    def listing(self) -> DataFrame:
        """Return the row count, distinct symbol count and timestamp range of each archived batch."""
        return (
            self.read()
            .groupBy("batch")
            .agg(
                count("*").alias("n_rows"),
                count_distinct("symbol").alias("symbols"),
                F.min("timestamp").alias("first_timestamp"),
                F.max("timestamp").alias("last_timestamp"),
            )
        )


@dataclass(frozen=True)
class FeedValidationResult:
    """The stored accepted and quarantined rows of a validated feed, with rejection counts by reason."""

    accepted: DataFrame
    quarantined: DataFrame
    rejections: dict[str, int]


def validate_and_quarantine(
    feed_df: DataFrame, ticker_records: DataFrame, folder: Folder
) -> FeedValidationResult:
    """Validate every delivery and write the accepted and quarantined rows in a single pass.

    Rows go to the ``verdict=accepted`` and ``verdict=quarantined`` partitions of ``folder``, which
    must not already exist.
    """
    verdict = when(col("reason").isNull(), "accepted").otherwise("quarantined")
    validated_df = with_rejection_reason(feed_df, ticker_records).withColumn(
        "verdict", verdict
    )
    with folder.drafted() as temp_folder:
        validated_df.write.partitionBy("verdict").parquet(temp_folder.path)

    stored_df = folder.spark.read.schema(validated_df.schema).parquet(folder.path)
    accepted_df = stored_df.filter(col("verdict") == "accepted").drop(
        "verdict", "reason"
    )
    quarantined_df = stored_df.filter(col("verdict") == "quarantined").drop("verdict")
    rejection_counts = dict(quarantined_df.groupBy("reason").count().collect())
    log.info("quarantined deliveries by reason: %s", rejection_counts)
    return FeedValidationResult(accepted_df, quarantined_df, rejection_counts)
