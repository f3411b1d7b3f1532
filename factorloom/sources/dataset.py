"""Readers for the input tables, each stored as a ``<name>.parquet`` file or directory."""

from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from factorloom.frequency import Frequency
from factorloom.functions.dates import within
from factorloom.sources import schemas
from factorloom.sources.folders import Folder


class BarSource(Protocol):
    """Interface for a source of stored bars, such as a ``Dataset`` or a ``Warehouse``."""

    def bars(
        self,
        frequency: Frequency | str,
        start: date | None = None,
        end: date | None = None,
    ) -> DataFrame:
        """Return bars of the given frequency from ``start`` to ``end``, inclusive."""


@dataclass(frozen=True)
class Dataset:
    """Read-only access to the input tables, each with its declared schema."""

    spark: SparkSession
    folder: str

    def bars(
        self,
        frequency: Frequency | str,
        start: date | None = None,
        end: date | None = None,
    ) -> DataFrame:
        """Read the bars in a date range. Rows sharing a ticker and date are exact duplicates."""
        table_name = f"{Frequency(frequency).value}_bars"
        return self._read(table_name, schemas.BARS).filter(within("date", start, end))

    def feed(self) -> DataFrame:
        """Read the raw vendor bar feed. Rows sharing a ``bar_id`` are exact duplicates."""
        return self._read("bar_feed", schemas.BAR_FEED)

    def landing(self) -> Folder:
        """Return the landing directory for the ``feed`` files."""
        return Folder(self.spark, self._path("bar_feed"))

    def asset_records(self) -> DataFrame:
        """Read all snapshots of the broker's asset list."""
        return self._read("asset_records", schemas.ASSET_RECORDS)

    def stacked_prices(self) -> DataFrame:
        """Read the second vendor's daily prices in long format, one row per date and ticker."""
        return self._read("stacked_prices", schemas.STACKED_PRICES)

    def wide_prices(self) -> DataFrame:
        """Read wide-format prices. There is a column per field and ticker, so infer the schema."""
        return self.spark.read.parquet(self._path("wide_prices"))

    def books(self) -> DataFrame:
        """Read researchers' backtest requests, each with a frequency and a date range."""
        return self._read("books", schemas.BOOKS)

    def book_positions(self) -> DataFrame:
        """Read the position lots submitted for each book."""
        return self._read("book_positions", schemas.BOOK_POSITIONS)

    def _read(self, table_name: str, schema: StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(self._path(table_name))

    def _path(self, table_name: str) -> str:
        return f"{self.folder}/{table_name}.parquet"
