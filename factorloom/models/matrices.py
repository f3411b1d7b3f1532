"""Matrices computed as sums over DataFrame rows, such as Gram matrices and gradients."""

from collections.abc import Callable, Iterable, Iterator
from datetime import date, timedelta

import numpy as np
import pyarrow as pa
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, unix_date

_EPOCH = date(1970, 1, 1)


def as_matrix(list_array: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow array of equal-length lists to a matrix with one row per list."""
    if isinstance(list_array, pa.ChunkedArray):
        list_array = list_array.combine_chunks()
    return list_array.flatten().to_numpy().reshape(len(list_array), -1)


def as_lists(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to an Arrow array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def array_sum(col_name: str) -> Column:
    """Return an aggregate expression for the element-wise sum of equal-length arrays."""
    return vector_to_array(Summarizer.sum(array_to_vector(col(col_name))))


def sum_matrices(
    df: DataFrame,
    batch_fn: Callable[[pa.RecordBatch], Iterable[tuple[int, np.ndarray]]],
) -> dict[int, np.ndarray]:
    """Sum by key the matrices that ``batch_fn`` yields for each record batch.

    Each task emits one matrix per key and Spark merges them row by row, so only the final sums
    are collected. The caller must bound the number of keys and the size of the matrices.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in filter(len, batches):
            for key, term in batch_fn(batch):
                sums[key] = sums.get(key, 0.0) + term
        if sums:
            keys = np.concatenate(
                [np.full(len(matrix), key) for key, matrix in sums.items()]
            )
            row_indices = np.concatenate(
                [np.arange(len(matrix)) for matrix in sums.values()]
            )
            cells = as_lists(np.concatenate(list(sums.values())))
            yield pa.record_batch({"key": keys, "line": row_indices, "cells": cells})

    merged = (
        df.mapInArrow(sum_partition, "key long, line long, cells array<double>")
        .groupBy("key", "line")
        .agg(array_sum("cells").alias("cells"))
        .toArrow()
        .sort_by([("key", "ascending"), ("line", "ascending")])
    )
    if not len(merged):
        return {}
    keys = np.unique(merged["key"]).tolist()
    return dict(zip(keys, np.split(as_matrix(merged["cells"]), len(keys))))


def sum_matrix(
    df: DataFrame, batch_fn: Callable[[pa.RecordBatch], np.ndarray]
) -> np.ndarray:
    """Sum the matrices that ``batch_fn`` returns for the batches of a non-empty DataFrame."""
    return sum_matrices(df, lambda batch: [(0, batch_fn(batch))])[0]


def compute_gram_by_date(df: DataFrame, vector: Column) -> dict[date, np.ndarray]:
    """Compute ``X'X`` per date, where the rows of ``X`` are that date's low-dimensional vectors."""

    def compute_batch_grams(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray]]:
        batch = batch.sort_by("day")
        days, offsets = np.unique(batch["day"], return_index=True)
        for day, block in zip(
            days.tolist(), np.split(as_matrix(batch["vector"]), offsets[1:])
        ):
            yield day, block.T @ block

    vectors_df = df.select(unix_date("date").alias("day"), vector.alias("vector"))
    sums = sum_matrices(vectors_df, compute_batch_grams)
    return {_EPOCH + timedelta(days=day): gram for day, gram in sums.items()}
