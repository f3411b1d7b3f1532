"""Vectorized processing of blocks of whole texts, with memory use independent of partition size."""

from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

MEGABYTE = 1 << 20

_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_OVERHEAD = 32


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap Arrow batches sent to Python at 4 MB, unless the session already sets a limit."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, 4 * MEGABYTE)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    block_bytes: int = MEGABYTE,
) -> DataFrame:
    """Apply ``func`` to blocks of rows with a ``text`` column. Its output must match ``schema``."""
    limit_arrow_batch_size(df.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_blocks(batches, block_bytes):
            yield pa.record_batch(list(func(block)), schema=output_schema)

    return df.mapInArrow(process_partition, schema)


def iter_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into blocks of about ``block_bytes`` of ``text``, without splitting any text."""
    buffered, buffered_bytes = [], 0
    for batch in batches:
        sizes = text_sizes(batch["text"])
        for row_slice in slice_by_size(sizes, block_bytes // 8 + 1):
            buffered.append(batch[row_slice])
            buffered_bytes += sizes[row_slice].sum()
            if buffered_bytes >= block_bytes:
                block = pa.concat_batches(buffered)
                buffered = []
                buffered_bytes = 0
                yield block
                _release_memory()
    if buffered:
        yield pa.concat_batches(buffered)
    _release_memory()


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a Spark DDL schema string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(schema))


def text_sizes(texts: pa.Array) -> np.ndarray:
    """Return each text's size in bytes plus a per-row overhead, so empty texts also count."""
    return pc.binary_length(texts).to_numpy().astype(np.int64) + _ROW_OVERHEAD


def slice_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Split a sequence into slices that exceed ``limit`` by at most their last element's size."""
    starts = find_run_starts(lengths_to_offsets(sizes)[:-1] // limit).tolist()
    return [slice(start, stop) for start, stop in pairwise([*starts, len(sizes)])]


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to the segment index of each flattened element."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def find_run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal keys."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(is_run_start)


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Return the distinct values in ascending order. Faster than ``np.unique`` for integers."""
    values = np.sort(values)
    return values[find_run_starts(values)]


def python_values(values: pa.Array) -> list:
    """Convert Arrow strings, bytes or numbers to a Python list. Much faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def to_byte_buffer(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the strings' bytes and the offsets that delimit each string."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffer(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets. Inverse of ``to_byte_buffer``."""
    buffers = [
        None,
        pa.py_buffer(np.ascontiguousarray(offsets, np.int64)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def build_list_array(
    values: np.ndarray | pa.Array, offsets: np.ndarray
) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flatten_list_array(list_array: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Invert ``build_list_array`` for numeric values. Null lists are treated as empty."""
    lengths = pc.list_value_length(list_array).fill_null(0).to_numpy()
    return pc.list_flatten(list_array).to_numpy(), lengths_to_offsets(lengths)


def pack_token_ids(ids: pa.ListArray) -> pa.Array:
    """Serialize each list of token ids as little-endian unsigned 32-bit integers."""
    values, offsets = flatten_list_array(ids)
    return from_byte_buffer(values.astype("<u4"), 4 * offsets).cast(pa.binary())


def _release_memory() -> None:
    """Release unused Arrow pool memory so idle workers do not stay at their peak memory usage."""
    pa.default_memory_pool().release_unused()
