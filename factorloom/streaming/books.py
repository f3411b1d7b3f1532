"""Streaming job that prices positions as researchers submit them."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, nvl2

from factorloom.functions.numeric import finite, total
from factorloom.operators.joins import broadcast_if_small
from factorloom.sources.folders import Folder
from factorloom.sources.schemas import (
    BAR_KEY,
    BOOK_POSITIONS,
    DATE,
    DOUBLE,
    LONG,
    schema_of,
)
from factorloom.sources.scratch import new_scratch_folder
from factorloom.sources.tables import Partitioning, Table
from factorloom.streaming.job import StreamingJob
from factorloom.streaming.totals import RunningTotals

_SUM_COLUMN_TYPES = {"positions": LONG, "priced": LONG, "portfolio_ret": DOUBLE}
_RETURNS_SCHEMA = schema_of(book_id=LONG, date=DATE, **_SUM_COLUMN_TYPES)


class BookReturns(StreamingJob):
    """Computes the return and the number of priced positions per date for each book in ``books``.

    The returns in ``panel`` are computed once, at construction, and stored partitioned by month.
    Each micro-batch reads only the partitions that its positions fall in.
    """

    input_schema = BOOK_POSITIONS

    def __init__(self, folder: Folder, books: DataFrame, panel: DataFrame):
        super().__init__(folder)
        self._books = broadcast_if_small(books.select("book_id"))
        returns_df = panel.filter(col("ret").isNotNull()).select(*BAR_KEY, "ret")
        scratch_folder = new_scratch_folder(folder.spark, "returns")
        self._returns = Table(scratch_folder, returns_df.schema, Partitioning("date"))
        self._returns.create(returns_df)
        aggregations = dict.fromkeys(_SUM_COLUMN_TYPES, F.sum)
        self._totals = RunningTotals(
            folder / "returns", _RETURNS_SCHEMA, aggregations, Partitioning("date")
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.withColumn("weight", finite("weight"))

    def condense(self, df: DataFrame) -> DataFrame:
        return df.groupBy("book_id", "date", "ticker").agg(
            count("*").alias("lots"),
            count("weight").alias("weighted_lots"),
            F.sum("weight").alias("weight"),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        batch_totals_df = (
            batch_df.join(self._books, "book_id", "left_semi")
            .join(self._returns.read_around(batch_df), BAR_KEY, "left")
            .groupBy("book_id", "date")
            .agg(
                F.sum("lots").alias("positions"),
                F.sum(nvl2("ret", "weighted_lots", lit(0))).alias("priced"),
                total(col("weight") * col("ret")).alias("portfolio_ret"),
            )
        )
        self._totals.add(batch_totals_df, batch_id)

    def result(self) -> DataFrame:
        return self._totals.read()
