"""Size thresholds for choosing between a low-overhead plan and one that scales to any input.

Each limit is a regular Spark setting and can be overridden with ``--conf`` or ``spark.conf.set``.
"""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class LimitSetting:
    """A positive integer limit read from the session configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        """Return the limit configured for ``spark``, or the default if unset."""
        value = int(spark.conf.get(self.key, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.key} must be positive, not {value}")
        return value


# Maximum rows of one group to process in a single task. Larger groups are split into slices.
MAX_GROUP_ROWS = LimitSetting("spark.factorloom.maxGroupRows", 500_000)

# Maximum rows in a broadcast lookup table. Larger tables use a shuffle join.
MAX_BROADCAST_ROWS = LimitSetting("spark.factorloom.maxBroadcastRows", 1_000_000)

# Maximum matrix cells (doubles) held by one process. Larger problems are solved in multiple passes.
MAX_MATRIX_CELLS = LimitSetting("spark.factorloom.maxMatrixCells", 8_000_000)
