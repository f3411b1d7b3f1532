"""Intermediate tables in the cluster's shared checkpoint directory.

A result used by multiple branches of a job is materialized there once. Unlike cached blocks, a
materialized table survives executor loss and truncates the lineage of iterative jobs.
"""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from factorloom.sources.folders import Folder, ManagedFolder

log = logging.getLogger(__name__)

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scope: ContextVar[Folder | None] = ContextVar("scratch_scope", default=None)


def new_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """Return a unique shared path, cleaned up when the application or ``scratch_scope`` exits."""
    return _get_current_folder(spark) / f"{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the block's scratch tables on exit, so long-running processes do not leak storage.

    DataFrames built in the block must not be used after it exits.
    """
    folder = ManagedFolder(_get_current_folder(spark), "scope")
    try:
        with _use_scratch_folder(folder):
            yield
    finally:
        folder.discard()


class IterationScratch:
    """Scratch storage for a loop where each iteration reads only the previous iteration's tables."""

    def __init__(self, spark: SparkSession):
        self._parent = _get_current_folder(spark)
        self._last: ManagedFolder | None = None

    @contextmanager
    def next(self) -> Iterator[None]:
        """Run an iteration in a new scratch directory, then delete the previous iteration's."""
        folder = ManagedFolder(self._parent, "pass")
        with _use_scratch_folder(folder):
            yield
        if self._last is not None:
            self._last.discard()
        self._last = folder


def materialize(df: DataFrame, read_session: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to scratch storage and read it back in ``read_session`` or its own session."""
    spark = read_session or df.sparkSession
    path = new_scratch_folder(spark, "rows").path
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, *aggregates: Column
) -> tuple[DataFrame, list]:
    """Materialize ``df`` and collect aggregate metrics during the write, avoiding an extra job."""
    observation = Observation()
    metric_exprs = {str(index): aggregate for index, aggregate in enumerate(aggregates)}
    materialized_df = materialize(
        df.observe(
            observation, *(expr.alias(name) for name, expr in metric_exprs.items())
        )
    )
    metrics = observation.get
    return materialized_df, [metrics[name] for name in metric_exprs]


def get_shared_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, falling back to a path in its SQL warehouse."""
    checkpoint_dir = (
        spark.conf.get(CHECKPOINT_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    warehouse_dir = spark.conf.get("spark.sql.warehouse.dir")
    if _is_local_path_on_cluster(spark, warehouse_dir):
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    return f"{warehouse_dir}/_scratch"


def _is_local_path_on_cluster(spark: SparkSession, uri: str) -> bool:
    return (
        uri.startswith("file:") and spark.sparkContext.master.split("[")[0] != "local"
    )


@contextmanager
def _use_scratch_folder(folder: Folder) -> Iterator[None]:
    token = _scope.set(folder)
    try:
        yield
    finally:
        _scope.reset(token)


def _get_current_folder(spark: SparkSession) -> Folder:
    return _scope.get() or _get_application_folder(spark, get_shared_root(spark))


@cache
def _get_application_folder(spark: SparkSession, root: str) -> Folder:
    folder = ManagedFolder(Folder(spark, root), "factorloom")
    folder.discard_on_exit()
    if _is_local_path_on_cluster(spark, folder.address[0]):
        log.warning(
            "%s is a local path; it must be a mount that all executors share", root
        )
    return folder
