"""Tests for the conversation trie, checked against a reference that enumerates every prefix.

All chat turns are synthetic test data.
"""

import hashlib
import random
from collections import Counter, defaultdict
from os.path import commonprefix

import pytest
from pyspark.sql.functions import array, col, explode, lit

from factorloom.llm.jobs import summarize_trie
from factorloom.llm.prefix_trie import PrefixTrie
from factorloom.settings import MAX_BROADCAST_ROWS, MAX_GROUP_ROWS
from tests.llm.support import with_clashing_columns
from tests.support import frame, settings, to_sorted_tuples

TURNS_SCHEMA = "conv_id long, turn long, role string, text string"


def expected_trie_nodes(conversations: dict[int, list[tuple[str, str]]]) -> list[tuple]:
    """Return the expected ``summarize_trie`` rows in ascending order."""
    ids_by_prefix = defaultdict(list)
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            ids_by_prefix[tuple(turns[:depth])].append(conv_id)
    child_counts = Counter(prefix[:-1] for prefix in ids_by_prefix if prefix)
    leaf_counts, saved_chars = Counter(), Counter()
    for prefix, ids in ids_by_prefix.items():
        for depth in range(len(prefix) + 1):
            leaf_counts[prefix[:depth]] += not child_counts[prefix]
            saved_chars[prefix[:depth]] += (
                (len(ids) - 1) * len(prefix[-1][1]) if prefix else 0
            )

    def build_row(prefix: tuple, ids: list[int]) -> tuple:
        terminal_ids = ",".join(
            str(c) for c in ids if len(conversations[c]) == len(prefix)
        )
        parent = ids_by_prefix[prefix[:-1]][0] if prefix else None
        totals = (
            len(ids),
            child_counts[prefix],
            leaf_counts[prefix],
            saved_chars[prefix],
        )
        return (
            ids[0],
            len(prefix),
            parent,
            *totals,
            hashlib.sha256(terminal_ids.encode()).hexdigest(),
        )

    return sorted(build_row(*node) for node in ids_by_prefix.items())


def generate_branching_conversations(
    n_conversations: int,
) -> dict[int, list[tuple[str, str]]]:
    """Generate conversations that copy, truncate or branch from an earlier one at any depth."""
    rng = random.Random(12)
    turn_pool = [
        ("user", "hi"),
        ("assistant", "hi"),
        ("user", "é\U0001f642"),
        ("use", "rhi"),
        ("", ""),
    ]
    conversations = [rng.choices(turn_pool, k=37)]
    while len(conversations) < n_conversations:
        base_turns = rng.choice(conversations)
        prefix = base_turns[: rng.randint(0, len(base_turns) + 3)]
        conversations.append(
            prefix + rng.choices(turn_pool, k=rng.choice([0, 1, 2, 5, 11]))
        )
    return dict(zip(rng.sample(range(-9000, 9000), len(conversations)), conversations))


def create_turns_df(spark, conversations: dict[int, list[tuple[str, str]]]):
    rows = [
        (c, 10 * n, *turn)
        for c, turns in conversations.items()
        for n, turn in enumerate(turns)
    ]
    random.Random(0).shuffle(rows)
    return with_clashing_columns(frame(spark, rows, TURNS_SCHEMA)).repartition(3)


def create_conv_ids_df(spark, *ids: int | None):
    return frame(spark, [(conv_id,) for conv_id in ids], "conv_id long")


def test_summary_matches_reference_trie(spark):
    conversations = generate_branching_conversations(300) | {9001: [], -9001: []}
    summary = summarize_trie(
        create_turns_df(spark, conversations), create_conv_ids_df(spark, *conversations)
    )
    assert to_sorted_tuples(summary) == expected_trie_nodes(conversations)


@pytest.mark.parametrize("row_turns", [1, 8])
def test_nodes_match_reference_when_conversations_exceed_row_and_task_limits(
    spark, row_turns
):
    conversations = {
        c: turns for c, turns in generate_branching_conversations(60).items() if turns
    }
    with settings(spark, {MAX_GROUP_ROWS: 16, MAX_BROADCAST_ROWS: 10}):
        nodes = PrefixTrie(
            create_turns_df(spark, conversations), row_turns=row_turns
        ).nodes()
        assert to_sorted_tuples(nodes.drop("node")) == [
            row[:-1] for row in expected_trie_nodes(conversations)
        ]


@pytest.mark.parametrize("broadcast_rows", [1, 1000])
def test_branch_points_match_pairwise_comparison(spark, broadcast_rows):
    conversations = generate_branching_conversations(80) | {9001: [], 9002: []}

    def find_branch_point(conv_id: int, turns: list) -> tuple:
        earlier_ids = (other_id for other_id in conversations if other_id < conv_id)
        matches = (
            (len(commonprefix([turns, conversations[other_id]])), -other_id)
            for other_id in earlier_ids
        )
        depth, negated_id = max(matches, default=(0, 0))
        shared_chars = sum(len(text) for _, text in turns[:depth])
        return conv_id, depth, shared_chars, -negated_id if depth else None

    trie = PrefixTrie(
        create_turns_df(spark, conversations), create_conv_ids_df(spark, *conversations)
    )
    with settings(spark, {MAX_BROADCAST_ROWS: broadcast_rows}):
        points = to_sorted_tuples(trie.branch_points())
    assert points == [
        find_branch_point(*conversation)
        for conversation in sorted(conversations.items())
    ]
    (root,) = (node for node in expected_trie_nodes(conversations) if node[1] == 0)
    assert sum(point[2] for point in points) == root[6]


def test_handles_nulls_ties_and_duplicate_rows_deterministically(spark):
    long_text = "é" * 2_000_000
    rows = [(1, 0, "user", long_text), (1, None, None, None), (1, 0, "user", long_text)]
    rows += [(2, 5, "", ""), (2, 7, "user", long_text), (None, 0, "user", "lost")]
    expected = {
        1: [("", ""), *[("user", long_text)] * 2],
        2: [("", ""), ("user", long_text)],
    }
    assert to_sorted_tuples(
        summarize_trie(frame(spark, rows, TURNS_SCHEMA))
    ) == expected_trie_nodes(expected)

    tied_rows = [
        (1, 0, "user", "a"),
        (1, 0, "user", "b"),
        (2, 0, "user", "b"),
        (2, 0, "user", "a"),
    ]
    assert (
        PrefixTrie(frame(spark, tied_rows, TURNS_SCHEMA))
        .ends()
        .select("node")
        .distinct()
        .count()
        == 1
    )


def test_many_duplicate_conversations_share_a_single_path(spark):
    turn = explode(array(lit(0), lit(1))).alias("turn")
    duplicates = spark.range(-20_000, 20_000).select(col("id").alias("conv_id"), turn)
    duplicates = duplicates.withColumns({"role": lit("user"), "text": lit("hello")})
    expected = expected_trie_nodes(
        dict.fromkeys(range(-20_000, 20_000), [("user", "hello")] * 2)
    )
    assert to_sorted_tuples(summarize_trie(duplicates)) == expected


def test_root_node_requires_at_least_one_conversation(spark):
    empty_turns = frame(spark, [], TURNS_SCHEMA)
    assert (
        summarize_trie(empty_turns).isEmpty()
        and PrefixTrie(empty_turns).branch_points().isEmpty()
    )
    assert to_sorted_tuples(
        summarize_trie(empty_turns, create_conv_ids_df(spark, 4, 4, None))
    ) == expected_trie_nodes({4: []})
