"""SparkSession factory with the recommended configuration for factorloom jobs."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even if the next operator then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Price histories compress so well that even a 1 MB shuffle partition makes a long-running task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "128k",
    # Unlike the default INT96, this encoding has statistics for predicate pushdown.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Jobs repeat many similar stages, which would be recompiled with the default 100-class cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds classes to its session, so executors can skip remote class lookups during codegen.
    "spark.sql.artifact.isolation.enabled": "false",
    # Case conversion only applies to names like "daily", so avoid building ICU tables in each JVM.
    "spark.sql.icu.caseMappings.enabled": "false",
    # Listing a few years of monthly partitions on the driver is faster than launching a job for it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "128",
    # Capturing a Python call site for every column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Streaming state grows with the number of tickers and books, so store it off-heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession, with ``settings`` overriding the recommended configuration."""
    builder = SparkSession.builder.appName("factorloom")
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()
