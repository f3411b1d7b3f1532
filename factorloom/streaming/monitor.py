"""Streaming job that reports data quality metrics for the feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit

from factorloom.functions.dates import utc_date
from factorloom.operators.feed import has_key
from factorloom.sources.folders import Folder
from factorloom.sources.schemas import DATE, INT, LONG, STRING, schema_of
from factorloom.sources.tables import Partitioning, Table
from factorloom.streaming.job import StreamingJob
from factorloom.streaming.totals import RunningTotals

# A delivery is late if it arrives more than this many days after its vendor batch's end date.
LATE_AFTER_DAYS = 5

_REPORT_KEY = ["received_date", "frequency"]
_COUNT_COLUMNS = ["n_rows", "deliveries", "null_keys", "late"]
_SEEN_IDS_SCHEMA = schema_of(received_date=DATE, bar_id=LONG, step=LONG)
_REPORT_SCHEMA = schema_of(
    received_date=DATE,
    frequency=STRING,
    **dict.fromkeys(_COUNT_COLUMNS, LONG),
    max_lag_days=INT
)


class FeedMonitor(StreamingJob):
    """Tracks row counts, distinct deliveries, null keys and lag per received date and frequency.

    A duplicate can arrive in any later micro-batch, so seen IDs are persisted. Duplicates share a
    received date, so each micro-batch looks up only its own date range.
    """

    def __init__(self, folder: Folder):
        super().__init__(folder)
        self._seen = Table(
            folder / "seen",
            _SEEN_IDS_SCHEMA,
            Partitioning("received_date", gather=False),
        )
        aggregations = {**dict.fromkeys(_COUNT_COLUMNS, F.sum), "max_lag_days": F.max}
        self._report = RunningTotals(folder / "report", _REPORT_SCHEMA, aggregations)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        received_date = utc_date("received_at")
        return stream_df.select(
            received_date.alias("received_date"),
            "frequency",
            "bar_id",
            has_key().alias("has_key"),
            datediff(received_date, "end_date").alias("lag_days"),
        )

    def condense(self, df: DataFrame) -> DataFrame:
        return df.groupBy(*df.columns).agg(count("*").alias("copies"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self._seen.create()
        min_date, max_date = batch_df.agg(
            F.min("received_date"), F.max("received_date")
        ).first()
        previous_df = self._seen.read(min_date, max_date).filter(col("step") < batch_id)
        seen_ids_df = (
            previous_df.select("bar_id").distinct().withColumn("known", lit(True))
        )
        is_new = col("known").isNull()
        metrics_df = (
            batch_df.join(seen_ids_df, "bar_id", "left")
            .groupBy(*_REPORT_KEY)
            .agg(
                F.sum("copies").alias("n_rows"),
                count_if(is_new).alias("deliveries"),
                count_if(is_new & ~col("has_key")).alias("null_keys"),
                count_if(is_new & (col("lag_days") > LATE_AFTER_DAYS)).alias("late"),
                F.max("lag_days").alias("max_lag_days"),
            )
        )
        self._report.add(metrics_df, batch_id)
        self._seen.append(
            batch_df.withColumn("step", lit(batch_id).cast("long")).select(
                *_SEEN_IDS_SCHEMA.names
            )
        )

    def result(self) -> DataFrame:
        return self._report.read()
