"""Compressed on-disk storage for token ids, with random access by document.

A store is a folder of shards in the zstandard seekable format, which together hold all documents in
ascending ``doc_id`` order. A frame holds a few whole documents as little-endian unsigned integers.
The last frame of each shard is its document index, and a Parquet ``manifest`` lists the shards.

Executors read and write shards directly. Each task attempt writes to a unique file name, and only
files in the manifest committed by Spark belong to the store, so failed or retried tasks are safe.
"""

import json
import os
from codecs import charmap_decode
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, pairwise
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    col,
    collect_list,
    expr,
    lit,
    octet_length,
    row_number,
)
from tokenizers import Tokenizer

from factorloom.llm.blocks import (
    MEGABYTE,
    iter_blocks,
    flatten_list_array,
    limit_arrow_batch_size,
    build_list_array,
    lengths_to_offsets,
    pack_token_ids,
    python_values,
    concat_ranges,
    find_run_starts,
    slice_by_size,
    text_sizes,
)
from factorloom.llm.corpus import deduplicate_by_doc_id, select_texts
from factorloom.llm.seekable import SeekableReader, SeekableWriter
from factorloom.llm.segments import SegmentEncoder
from factorloom.operators.groups import GroupedRows, running_sum
from factorloom.sources.folders import Folder

_MANIFEST_SCHEMA = (
    "file string, first_id long, n_docs long, n_tokens long, id_bytes long"
)
_INDEX_ENTRY_DTYPE = np.dtype(
    [("doc_id", "<i8"), ("frame", "<u4"), ("offset", "<u4"), ("n_tokens", "<u4")]
)
_ID_LIST_TYPE = pa.list_(pa.int32())

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 onwards.
_NON_PRINTABLE_BYTES = [*range(0x21), *range(0x7F, 0xA1), 0xAD]
_BYTE_TO_UNICODE = "".join(
    chr(256 + _NON_PRINTABLE_BYTES.index(b) if b in _NON_PRINTABLE_BYTES else b)
    for b in range(256)
)


def write_tokens(
    docs: DataFrame,
    store: Folder,
    tokenizer_file: str,
    end_id: int = 0,
    shard_bytes: int = 64 * MEGABYTE,
    frame_tokens: int = 32_768,
) -> None:
    """Tokenize full texts with a ``tokenizers`` file, append ``end_id`` to each, and store them.

    Null and empty texts are stored as just ``end_id``, and special token strings are encoded as
    ordinary text. Document ids are handled as in ``deduplicate_by_doc_id``. Empty input produces an
    empty store. The folder must not already contain a store, and must be on a file system that both
    Spark and PyArrow can access. A shard exceeds ``shard_bytes`` of text by at most its last
    document.
    """
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")
    address = store.address
    docs = select_texts(deduplicate_by_doc_id(docs))
    limit_arrow_batch_size(docs.sparkSession)

    def write_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = iter_blocks(batches, 4 * MEGABYTE)
        if (first_block := next(blocks, None)) is None:
            return
        encode, max_token_id = _build_encoder(tokenizer_json)
        id_type = np.dtype("<u2" if max(max_token_id, end_id) < 1 << 16 else "<u4")
        file_name = f"shard-{uuid4().hex}.zst"
        fs, folder = _resolve_file_system(address)
        fs.create_dir(folder)
        with fs.open_output_stream(f"{folder}/{file_name}", compression=None) as stream:
            writer = _ShardWriter(SeekableWriter(stream), id_type, end_id, frame_tokens)
            for block in chain([first_block], blocks):
                writer.add(block["doc_id"].to_numpy(), encode(block["text"]))
            summary = writer.finish()
        yield pa.RecordBatch.from_pylist([{"file": file_name, **summary}])

    first_ids = _compute_shard_boundaries(docs, shard_bytes)
    sharded = docs.withColumn("shard", _shard_number(first_ids))
    ordered = sharded.repartitionById(
        max(1, len(first_ids)), "shard"
    ).sortWithinPartitions("doc_id")
    with (store / "manifest").drafted() as staging:
        ordered.mapInArrow(write_shard, _MANIFEST_SCHEMA).write.parquet(staging.path)


def read_tokens(
    store: Folder, doc_ids: DataFrame | None = None, packed: bool = False
) -> DataFrame:
    """Read documents as ``doc_id``, token ``ids`` and ``start``, their global token offset.

    If ``doc_ids`` is given, only the frames containing its ``doc_id`` values are fetched and
    decompressed. Null and unknown ids are ignored, and duplicates return a single row. Corrupt data
    raises an error. With ``packed``, token ids are returned as little-endian 32-bit integer bytes.
    """
    address = store.address
    manifest = store.spark.read.schema(_MANIFEST_SCHEMA).parquet(
        (store / "manifest").path
    )
    # Safe to collect: one row per file, like the file listing Spark keeps for any table.
    first_ids = np.sort(manifest.select("first_id").toArrow().column(0).to_numpy())
    by_first_id = Window.orderBy("first_id")
    shards = manifest.select(
        row_number().over(by_first_id).alias("shard"),
        (F.sum("n_tokens").over(by_first_id) - col("n_tokens")).alias("start"),
        "file",
        "id_bytes",
    )
    if doc_ids is not None:
        distinct_ids = doc_ids.select(col("doc_id").cast("long")).dropna().distinct()
        ids_by_shard = distinct_ids.groupBy(_shard_number(first_ids).alias("shard"))
        shards = shards.join(
            ids_by_shard.agg(collect_list("doc_id").alias("wanted")), "shard"
        )

    def read_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, folder = _resolve_file_system(address)
        for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
            with fs.open_input_file(f"{folder}/{shard['file']}") as stream:
                yield from _read_shard(SeekableReader(stream), shard, packed)

    schema = f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}"
    return shards.repartition(max(1, len(first_ids))).mapInArrow(read_shards, schema)


def _compute_shard_boundaries(docs: DataFrame, shard_bytes: int) -> np.ndarray:
    """Compute the first ``doc_id`` of each shard from a running sum of document sizes."""
    size = (octet_length("text").cast("long") + _INDEX_ENTRY_DTYPE.itemsize).alias(
        "size"
    )
    sizes = GroupedRows.of(
        docs.select(lit(0).alias("store"), "doc_id", size), ["store"]
    )
    cumulative = sizes.ordered(["doc_id"], end=running_sum("size")).rows
    shards = cumulative.groupBy(expr(f"(end - size) div {shard_bytes}")).agg(
        F.min("doc_id")
    )
    return np.sort(shards.toArrow().column(1).to_numpy())


def _shard_number(first_ids: np.ndarray) -> Column:
    """Return the 1-based shard number for each ``doc_id``."""

    @arrow_udf("int")
    def find_shard(doc_ids: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(first_ids, doc_ids.to_numpy(), side="right"), pa.int32()
        )

    return find_shard("doc_id")


class _ShardWriter:
    """Writes documents in frames and builds an index of their locations."""

    def __init__(
        self, writer: SeekableWriter, id_type: np.dtype, end_id: int, frame_tokens: int
    ):
        self._frames, self._id_type = writer, id_type
        self._end_id = end_id
        self._frame_tokens = frame_tokens
        self._entries: list[np.ndarray] = []

    def add(self, doc_ids: np.ndarray, encoded: pa.ListArray) -> None:
        ids, offsets = flatten_list_array(encoded)
        ids = np.insert(ids.astype(self._id_type), offsets[1:], self._end_id)
        offsets += np.arange(len(offsets))
        entries = np.zeros(len(doc_ids), _INDEX_ENTRY_DTYPE)
        entries["doc_id"], entries["n_tokens"] = doc_ids, np.diff(offsets)
        for chunk in slice_by_size(entries["n_tokens"], self._frame_tokens):
            start = offsets[chunk.start]
            end = offsets[chunk.stop]
            entries["frame"][chunk] = self._frames.add(ids[start:end].tobytes())
            entries["offset"][chunk] = offsets[chunk] - start
        self._entries.append(entries)

    def finish(self) -> dict[str, int]:
        """Write the index, finalize the file, and return its manifest metadata."""
        entries = np.concatenate(self._entries)
        self._frames.add(entries.tobytes())
        self._frames.finish()
        return {
            "first_id": int(entries["doc_id"][0]),
            "n_docs": len(entries),
            "n_tokens": int(entries["n_tokens"].sum()),
            "id_bytes": self._id_type.itemsize,
        }


def _read_shard(
    reader: SeekableReader, shard: dict, packed: bool
) -> Iterator[pa.RecordBatch]:
    entries = np.frombuffer(reader.frame(-1), _INDEX_ENTRY_DTYPE)
    starts = shard["start"] + lengths_to_offsets(entries["n_tokens"])[:-1]
    if "wanted" in shard:
        is_requested = np.isin(entries["doc_id"], shard["wanted"])
        entries = entries[is_requested]
        starts = starts[is_requested]
    for first, stop in pairwise([*find_run_starts(entries["frame"]), len(entries)]):
        frame_entries = entries[first:stop]
        ids = np.frombuffer(
            reader.frame(frame_entries["frame"][0]), f"<u{shard['id_bytes']}"
        )
        ids = ids[
            concat_ranges(frame_entries["offset"], frame_entries["n_tokens"])
        ].astype(np.int32)
        ids = build_list_array(ids, lengths_to_offsets(frame_entries["n_tokens"]))
        columns = [
            frame_entries["doc_id"].copy(),
            starts[first:stop],
            pack_token_ids(ids) if packed else ids,
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "ids"])


def _build_encoder(
    tokenizer_json: str,
) -> tuple[Callable[[pa.Array], pa.ListArray], int]:
    """Return a function that encodes texts as token ids, and the vocabulary's maximum token id."""
    # Avoid oversubscribing the CPU: Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    apply_bpe = tokenizer.model.tokenize

    def encode_strings(strings: list[str]) -> list[list[int]]:
        encodings = tokenizer.encode_batch_fast(strings, add_special_tokens=False)
        return [encoding.ids for encoding in encodings]

    def encode_segment(segment: str) -> list[int]:
        if not segment.removeprefix(" ").isalpha():
            return encode_strings([segment])[0]
        # Alphabetic words can skip pre-tokenization, which is slower than the BPE merges.
        return [
            token.id
            for token in apply_bpe(
                charmap_decode(segment.encode(), None, _BYTE_TO_UNICODE)[0]
            )
        ]

    def encode_texts(batch: pa.Array) -> pa.ListArray:
        chunks = (
            python_values(batch[chunk])
            for chunk in slice_by_size(text_sizes(batch), MEGABYTE)
        )
        return pa.concat_arrays(
            [pa.array(encode_strings(chunk), _ID_LIST_TYPE) for chunk in chunks]
        )

    def encode_segments(segments: pa.Array) -> pa.ListArray:
        return pa.array(map(encode_segment, python_values(segments)), _ID_LIST_TYPE)

    encode = (
        SegmentEncoder(encode_segments)
        if _is_plain_byte_bpe(tokenizer)
        else encode_texts
    )
    return encode, max(tokenizer.get_vocab().values())


def _is_plain_byte_bpe(tokenizer: Tokenizer) -> bool:
    """Check for plain byte-level BPE, which allows encoding a text's segments independently."""
    config = json.loads(tokenizer.to_str())
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    unsupported = (
        "dropout",
        "unk_token",
        "continuing_subword_prefix",
        "end_of_word_suffix",
    )
    return (
        config["normalizer"] is None
        and (pre_tokenizer.get("type"), model.get("type")) == ("ByteLevel", "BPE")
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported))
        and sum(len(token) == 1 for token in model["vocab"]) == 256
        and all(token["special"] for token in config["added_tokens"])
    )


def _resolve_file_system(address: tuple[str, str]) -> tuple[pyarrow.fs.FileSystem, str]:
    fs, root = pyarrow.fs.FileSystem.from_uri(address[0])
    return fs, root.rstrip("/") + address[1]
