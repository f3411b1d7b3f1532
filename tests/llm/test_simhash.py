"""Test SimHash fingerprints and connected components against a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from factorloom.llm import simhash
from factorloom.llm.gray_index import GrayIndex, gray_rank
from factorloom.llm.jobs import near_duplicate_report
from factorloom.llm.simhash import (
    drop_near_duplicates,
    compute_fingerprints,
    find_hamming_components,
    find_near_duplicates,
)
from tests.llm.support import EDGE_CASE_TEXTS, collect_by_id, documents, generate_text
from tests.support import frame


def fingerprint_of(text: str | None) -> int:
    words = re.findall(
        "[^ \t-\r]+", re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def close_pairs(codes: list[int], distance: int) -> list[tuple[int, int]]:
    codes = np.array(codes, np.uint64)
    is_close = np.bitwise_count(codes[:, None] ^ codes) <= distance
    return list(map(tuple, np.argwhere(np.triu(is_close, 1)).tolist()))


def compute_connected_components(codes: list[int], distance: int = 3) -> list[int]:
    roots = np.arange(len(codes))
    for pair in close_pairs(codes, distance):
        min_root, max_root = sorted(roots[list(pair)])
        roots[roots == max_root] = min_root
    return roots.tolist()


def generate_clustered_fingerprints() -> list[int]:
    """Generate random fingerprints, a chain with Hamming steps of 3 or 4, and one dense cluster."""
    rng = random.Random(0)

    def flip_random_bits(code: int, n_bits: int) -> int:
        return code ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    codes = [rng.getrandbits(64) for _ in range(200)]
    for _ in range(150):
        codes.append(flip_random_bits(codes[-1], rng.choice([3] * 9 + [4])))
    codes += [flip_random_bits(codes[0], rng.randint(0, 6)) for _ in range(400)]
    rng.shuffle(codes)
    return codes


def create_fingerprints_df(spark, codes: list[int]):
    signed_codes = np.array(codes, np.uint64).view(np.int64).tolist()
    return frame(spark, list(enumerate(signed_codes)), "doc_id long, fingerprint long")


def test_fingerprints_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "A b c d",
        "a b a b a b a b",
        generate_text(1, 30_000),
    ]
    actual = collect_by_id(compute_fingerprints(documents(spark, texts)), "fingerprint")
    assert [code % 2**64 for code in actual] == list(map(fingerprint_of, texts))


def test_adjacent_codes_in_gray_order_differ_by_one_bit():
    codes = np.arange(256, dtype=np.uint64) << np.uint64(56)
    sorted_codes = codes[np.argsort(gray_rank(codes))]
    assert set(np.bitwise_count(sorted_codes[1:] ^ sorted_codes[:-1])) == {1}


@given(
    st.lists(st.sets(st.sampled_from([0, 1, 5, 17, 31, 32, 50, 62, 63])), min_size=1),
    st.integers(0, 4),
)
def test_index_finds_every_close_pair_once(bit_sets, distance):
    codes = [sum(1 << bit for bit in bits) for bits in bit_sets]
    batches = GrayIndex(np.array(codes, np.uint64)).close_pairs(distance)
    actual = [tuple(sorted(pair)) for batch in batches for pair in zip(*batch)]
    assert sorted(actual) == close_pairs(codes, distance)


@pytest.mark.parametrize(
    ("distance", "shard_size"), [(3, 4096), (3, 64), (0, 64), (5, 256)]
)
def test_components_are_exact_regardless_of_shard_size(spark, distance, shard_size):
    codes = generate_clustered_fingerprints()
    components_df = find_hamming_components(
        create_fingerprints_df(spark, codes), distance, shard_size
    )
    assert collect_by_id(components_df, "component_id") == compute_connected_components(
        codes, distance
    )


def test_dense_cluster_is_partitioned_into_bounded_cells(spark):
    nodes_df = create_fingerprints_df(
        spark, sorted(set(generate_clustered_fingerprints()))
    ).toDF("node", "fingerprint")
    cell_sizes_df = (
        simhash._partition_into_cells(nodes_df, parts=4, most=64)
        .groupBy("cell")
        .count()
    )
    assert max(size for _, size in cell_sizes_df.collect()) <= 64


def test_report_matches_brute_force_comparison(spark, corpus, sample_texts):
    ids = list(sample_texts)
    codes = list(map(fingerprint_of, sample_texts.values()))
    expected = [
        (f"{code:016x}", ids[root])
        for code, root in zip(codes, compute_connected_components(codes))
    ]
    report = near_duplicate_report(spark, corpus.folder)
    assert collect_by_id(report, "fingerprint", "component_id") == expected


def test_null_and_blank_texts_form_one_component(spark):
    components_df = find_near_duplicates(documents(spark, ["x", None, "", " "]))
    assert collect_by_id(components_df, "component_id") == [0, 1, 1, 1]


def test_deduplicates_ids_and_leaves_retained_rows_unchanged(odd_ids):
    deduplicated_df = drop_near_duplicates(odd_ids)
    assert sorted(deduplicated_df.collect()) == sorted(
        odd_ids.filter("doc_id <= 1").distinct().collect()
    )


def test_empty_input_returns_no_rows(no_documents):
    assert find_near_duplicates(no_documents).isEmpty()
