"""Persisted running totals that are updated exactly once per micro-batch."""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from factorloom.sources.folders import Folder
from factorloom.sources.schemas import LONG, schema_of
from factorloom.sources.tables import Partitioning, Table


class RunningTotals:
    """A table that aggregates the columns in ``aggregations``, grouped by all other columns.

    Each row records in ``step`` the last micro-batch to update it, so retries never double-count.
    """

    def __init__(
        self,
        folder: Folder,
        schema: StructType,
        aggregations: Mapping[str, Callable[[str], Column]],
        partitioning: Partitioning | None = None,
    ):
        self._table = Table(
            folder, StructType([*schema, *schema_of(step=LONG)]), partitioning
        )
        self._key = [name for name in schema.names if name not in aggregations]
        self._combine = {**aggregations, "step": F.max}

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a micro-batch's partial aggregates, given as one row per key, into the totals."""
        self._table.merge(
            batch_df.withColumn("step", lit(batch_id).cast("long")), self._add_once
        )

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._table.read().drop("step")

    def _add_once(self, existing_df: DataFrame, new_df: DataFrame) -> DataFrame:
        combined_df = existing_df.unionByName(
            new_df.join(existing_df, [*self._key, "step"], "left_anti")
        )
        agg_exprs = (
            agg_func(name).alias(name) for name, agg_func in self._combine.items()
        )
        return combined_df.groupBy(*self._key).agg(*agg_exprs)
