"""Tests for byte-level BPE: parity with ``tiktoken`` and round-trip decoding."""

import base64
import hashlib
import random
import struct
from pathlib import Path

import pytest
import tiktoken

from factorloom.llm import bpe
from factorloom.llm.jobs import RANKS_FILE, bpe_round_trip
from factorloom.llm.segments import SPLIT_PATTERN
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    generate_text,
    get_tokenizer_path,
)
from tests.support import frame


def make_reference_encoder(ranks: dict[bytes, int]):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def expected_ids():
    lines = map(
        bytes.split, Path(get_tokenizer_path(RANKS_FILE)).read_bytes().splitlines()
    )
    return make_reference_encoder(
        {base64.b64decode(token): int(rank) for token, rank in lines}
    )


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary.read(get_tokenizer_path(RANKS_FILE))


@pytest.mark.parametrize("block_bytes", [20_000, 1 << 24])
def test_token_ids_match_tiktoken_and_round_trip(
    spark, vocabulary, expected_ids, block_bytes
):
    rng = random.Random(0)
    fragments = [
        *" \n\t'sltAé1.\u00a0\u2003\u1680\x85\x1c日ß",
        "'re",
        "the",
        "  ",
        "\u0800",
        "\U0001f642",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 50_000),
        " " * 5000 + "x",
        "ab" * 4000,
        "=" * 1000,
    ]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(2000)]
    encoded = bpe.encode(documents(spark, texts), vocabulary, block_bytes)
    actual = collect_by_id(
        encoded.withColumn("bytes", bpe.decoded("ids", vocabulary)), "ids", "bytes"
    )
    assert actual == [(expected_ids(text), (text or "").encode()) for text in texts]


def test_encoding_matches_tiktoken_for_every_code_point(
    spark, vocabulary, expected_ids
):
    characters = list(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    texts = [
        "".join(f"a{c}'s{c}  1" for c in characters[offset::64]) for offset in range(64)
    ]
    actual = collect_by_id(bpe.encode(documents(spark, texts), vocabulary), "ids")
    assert actual == list(map(expected_ids, texts))


@pytest.mark.parametrize("seed", range(3))
def test_encoding_matches_tiktoken_for_random_merge_ranks(spark, seed):
    rng = random.Random(seed)
    merged = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(60)
    )
    ranks = {
        token: rank
        for rank, token in enumerate([*(bytes([b]) for b in range(256)), *merged])
    }
    texts = ["".join(rng.choices("aab", k=rng.randrange(40))) for _ in range(500)]
    actual = collect_by_id(
        bpe.encode(documents(spark, texts), bpe.Vocabulary(ranks)), "ids"
    )
    assert actual == list(map(make_reference_encoder(ranks), texts))


def test_report_contains_token_id_and_text_digests(
    spark, corpus, sample_texts, expected_ids
):
    def build_expected_row(text: str) -> tuple:
        ids = expected_ids(text)
        packed = struct.pack(f"<{len(ids)}I", *ids)
        return len(ids), *(
            hashlib.sha256(data).hexdigest() for data in (packed, text.encode())
        )

    report = bpe_round_trip(spark, corpus.folder)
    assert collect_by_id(report, *report.columns[1:]) == list(
        map(build_expected_row, sample_texts.values())
    )


def test_encodes_every_row_regardless_of_doc_id(odd_ids, no_documents, vocabulary):
    assert collect_by_id(bpe.encode(odd_ids, vocabulary), "doc_id") == collect_by_id(
        odd_ids, "doc_id"
    )
    assert bpe.encode(no_documents, vocabulary).isEmpty()


def test_decode_returns_empty_bytes_for_null_and_raises_on_unknown_id(
    spark, vocabulary
):
    def decode(ids: list[int] | None) -> bytes:
        encoded = frame(spark, [(ids,)], "ids array<int>")
        return encoded.select(bpe.decoded("ids", vocabulary)).first()[0]

    assert decode(None) == b""
    with pytest.raises(Exception, match="not in the vocabulary"):
        decode([vocabulary.none])
