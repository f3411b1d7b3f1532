"""A bucketed copy of the core tables, optimised for running many studies."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from factorloom.frequency import Frequency
from factorloom.functions.dates import within
from factorloom.operators.returns import distinct_bars
from factorloom.sources.dataset import BarSource
from factorloom.sources.schemas import BAR_KEY


@dataclass(frozen=True)
class BucketedBars:
    """Bars in the catalog tables ``<name>_daily`` and ``<name>_monthly``, bucketed by ticker.

    The warehouse is partitioned by date for loading, so every study has to shuffle it by ticker.
    This copy is shuffled once on write, so computing returns and signals does not shuffle the bars.
    """

    spark: SparkSession
    name: str

    def copy_from(
        self, source: BarSource, frequency: Frequency | str, buckets: int
    ) -> None:
        """Create one frequency's table. Keep buckets under 1 GB, as a task reads a whole bucket."""
        (
            distinct_bars(source.bars(frequency))
            .repartition(buckets, "ticker")
            .write.format("parquet")
            .bucketBy(buckets, "ticker")
            .sortBy(*BAR_KEY)
            .saveAsTable(self._table(frequency))
        )

    def bars(
        self,
        frequency: Frequency | str,
        start: date | None = None,
        end: date | None = None,
    ) -> DataFrame:
        """Read the bucketed bars for a frequency from ``start`` to ``end``, inclusive."""
        return self.spark.table(self._table(frequency)).filter(
            within("date", start, end)
        )

    def _table(self, frequency: Frequency | str) -> str:
        return f"{self.name}_{Frequency(frequency).value}"
