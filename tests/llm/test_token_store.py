"""Token store tests: round trips checked against ``tokenizers``, partial reads and corruption."""

import io
import json
import random
import struct
import zlib
from itertools import accumulate
from pathlib import Path

import pytest
import zstandard
from tokenizers import Tokenizer

from factorloom.llm.jobs import TOKENIZER_FILE, token_store_round_trip
from factorloom.llm.seekable import SeekableReader, SeekableWriter
from factorloom.llm.token_store import read_tokens, write_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    get_tokenizer_path,
)
from tests.support import frame

FRAMES = [b"first" * 100, b"", random.Random(0).randbytes(300)]


def expected_offsets_and_tokens(texts: list[str | None], path: str) -> list[tuple]:
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    ids = [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        for text in texts
    ]
    return list(zip(accumulate(map(len, ids), initial=0), ids))


def build_seekable_file() -> bytes:
    stream = io.BytesIO()
    writer = SeekableWriter(stream)
    for content in FRAMES:
        writer.add(content)
    writer.finish()
    return stream.getvalue()


def corrupt_byte(data: bytes, offset: int) -> bytes:
    return data[:offset] + bytes([data[offset] ^ 1]) + data[offset:][1:]


def test_frames_support_random_access_and_standard_zstd_decompression():
    reader = SeekableReader(io.BytesIO(build_seekable_file()))
    assert [reader.frame(index) for index in (2, 0, 1)] == [
        FRAMES[2],
        FRAMES[0],
        FRAMES[1],
    ]
    zstd_reader = zstandard.ZstdDecompressor().stream_reader(
        build_seekable_file(), read_across_frames=True
    )
    assert zstd_reader.read() == b"".join(FRAMES)


@pytest.mark.parametrize("at", [100, -10, -1], ids=["content", "checksum", "magic"])
def test_detects_single_bit_corruption(at):
    with pytest.raises(ValueError):
        SeekableReader(io.BytesIO(corrupt_byte(build_seekable_file(), at))).frame(2)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_round_trip_preserves_order_across_frames_and_shards(spark, folder, name):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 50_000),
        *(generate_text(seed, seed) for seed in range(40)),
    ]
    texts.append(" ".join(map(chr, range(0x3100))))
    path = get_tokenizer_path(name)
    write_tokens(
        documents(spark, texts), folder, path, shard_bytes=1500, frame_tokens=100
    )
    assert collect_by_id(
        read_tokens(folder), "start", "ids"
    ) == expected_offsets_and_tokens(texts, path)
    assert len(folder.names("shard-")) > 1


def test_shards_are_split_by_bytes_when_text_lengths_are_skewed(spark, folder):
    docs = documents(spark, ["long " * 2000] * 20 + ["short"] * 2000)
    write_tokens(docs, folder, get_tokenizer_path(TOKENIZER_FILE), shard_bytes=50_000)
    token_counts = collect_by_id(
        spark.read.parquet((folder / "manifest").path), "n_tokens"
    )
    assert sum(token_counts) == 20 * 2002 + 2000 * 2 and max(token_counts) <= 5 * 2002


def test_round_trip_preserves_token_ids_wider_than_16_bits(spark, folder, tmp_path):
    model = {"type": "WordLevel", "vocab": {"?": 1, "large": 70_000}, "unk_token": "?"}
    path = tmp_path / "words.json"
    path.write_text(
        json.dumps({"model": model, "pre_tokenizer": {"type": "Whitespace"}})
    )
    write_tokens(
        documents(spark, ["large other"]), folder / "store", str(path), end_id=2
    )
    assert collect_by_id(read_tokens(folder / "store"), "ids") == [[70_000, 1, 2]]


def test_reads_only_frames_of_requested_documents(spark, folder):
    texts = [generate_text(seed, 100) for seed in range(6)]
    path = get_tokenizer_path(TOKENIZER_FILE)
    write_tokens(documents(spark, texts), folder, path, frame_tokens=50)
    (shard,) = Path(folder.path).glob("shard-*")
    shard.write_bytes(corrupt_byte(shard.read_bytes(), 30))

    requested_ids_df = frame(
        spark, [(4,), (4,), (1,), (None,), (-7,), (99,)], "doc_id long"
    )
    assert (
        collect_by_id(read_tokens(folder, requested_ids_df), "start", "ids")
        == expected_offsets_and_tokens(texts, path)[1::3]
    )
    with pytest.raises(Exception, match="frame 0"):
        read_tokens(folder).collect()


def test_ignores_orphaned_shard_from_failed_task(odd_ids, folder):
    write_tokens(odd_ids, folder, get_tokenizer_path(TOKENIZER_FILE))
    Path(folder.path, "shard-abandoned.zst").write_bytes(b"half")
    assert collect_by_id(read_tokens(folder), "doc_id") == [-(2**63), 1, 2, 2**63 - 1]


def test_empty_input_creates_empty_store_that_cannot_be_overwritten(
    no_documents, odd_ids, folder
):
    write_tokens(no_documents, folder, get_tokenizer_path(TOKENIZER_FILE))
    assert read_tokens(folder).isEmpty() and read_tokens(folder, odd_ids).isEmpty()
    with pytest.raises(FileExistsError):
        write_tokens(odd_ids, folder, get_tokenizer_path(TOKENIZER_FILE))


def test_report_contains_offsets_token_counts_and_checksums(
    spark, corpus, sample_texts
):
    offsets_and_tokens = expected_offsets_and_tokens(
        list(sample_texts.values()), get_tokenizer_path(TOKENIZER_FILE)
    )
    expected = [
        (offset, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for offset, ids in offsets_and_tokens
    ]
    report = token_store_round_trip(spark, corpus.folder)
    assert collect_by_id(report, "start", "n_tokens", "ids_crc32") == expected
