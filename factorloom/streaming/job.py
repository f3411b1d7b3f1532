"""Shared streaming job logic: landing folder reads, micro-batch processing and checkpointing."""

from abc import ABC, abstractmethod
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from factorloom.sources.folders import Folder
from factorloom.sources.schemas import BAR_FEED
from factorloom.sources.scratch import materialize, scratch_scope


class StreamingJob(ABC):
    """Base class for jobs that stream landed Parquet files into the tables in ``folder``.

    On restart, Spark retries the unfinished micro-batch with the same rows. Every ``apply`` must
    be idempotent, even after a partial run. Together, these give the job exactly-once
    semantics.
    """

    input_schema: StructType = BAR_FEED

    def __init__(self, folder: Folder):
        self.folder = folder

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""

    def condense(self, df: DataFrame) -> DataFrame:
        """Reduce a micro-batch to the rows that ``apply`` needs, such as one row per bar."""
        return df

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Update the stored tables with the output of ``condense`` for one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result. At least one micro-batch must have run."""

    def start(
        self,
        landing: Folder,
        trigger_interval: str | None = None,
        max_files_per_trigger: int | None = None,
    ) -> StreamingQuery:
        """Start or resume reading ``landing`` at a ``trigger_interval`` such as ``"1 minute"``.

        Without an interval, the query processes all available files and then stops.
        """
        reader = self.folder.spark.readStream.schema(self.input_schema)
        if max_files_per_trigger is not None:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(reader.parquet(landing.path))
            .writeStream.outputMode("update")
            .foreachBatch(self._run_step)
            .option("checkpointLocation", (self.folder / "checkpoint").path)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, landing: Folder) -> None:
        """Process all files that have landed since the last run, then stop."""
        self.start(landing).awaitTermination()

    def _run_step(self, batch_df: DataFrame, batch_id: int) -> None:
        spark = self.folder.spark
        with scratch_scope(spark):
            # Materialize the micro-batch so it can be reread without touching streaming state.
            self.apply(materialize(self.condense(batch_df), spark), batch_id)


def replay(
    job: StreamingJob, df: DataFrame, arrival_order: Column, num_batches: int = 2
) -> DataFrame:
    """Replay recorded rows through a job to build its tables, and return its result.

    The rows land in ``num_batches`` chunks of similar size, ordered by the numeric column
    ``arrival_order``. After each chunk the job resumes from its checkpoint, as in a scheduled run.
    """
    probabilities = [i / num_batches for i in range(1, num_batches)]
    boundaries = df.select(arrival_order.alias("arrival")).approxQuantile(
        "arrival", probabilities, 0.01
    )
    landing = job.folder / "landing"
    for lower, upper in pairwise([float("-inf"), *boundaries, float("inf")]):
        batch_df = df.filter(
            (arrival_order > lit(lower)) & (arrival_order <= lit(upper))
        )
        batch_df.write.mode("append").parquet(landing.path)
        job.catch_up(landing)
    return job.result()
