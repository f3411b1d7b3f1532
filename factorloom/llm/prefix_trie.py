"""Prefix trie over conversation turns, used to measure the savings from prefix deduplication.

The trie is built by van Emde Boas recursion. Each sequence is cut at half the trie height, and the
prefix up to the cut is hashed to a node id. The upper halves form one trie, and the lower halves
form a forest with one tree per id. Both are the same problem at half the height, so they are
processed together in one table. At height one, grouping by id produces the nodes.

Totals are then aggregated upward: each lower tree's totals are added to the nodes on the path to
its cut in the upper trie. Exactly one cut separates a node from a given descendant, so nothing is
double-counted and all levels can be aggregated independently. Levels share their shuffles, so the
shuffle count is the same for conversations of two turns or a thousand.

Texts are read once and hashed. Each row holds at most ``row_turns`` turns, and counts are
pre-aggregated before the shuffle, so very large conversations and shared prefixes are supported.
"""

import hashlib
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    bit_xor,
    bool_and,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    count_if,
    element_at,
    explode,
    expr,
    greatest,
    inline,
    least,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    sha2,
    sort_array,
    struct,
    substring,
    try_element_at,
    unhex,
    when,
    xxhash64,
)

from factorloom.llm.blocks import arrow_schema, limit_arrow_batch_size, python_values
from factorloom.llm.corpus import null_to_empty
from factorloom.operators.groups import GroupedRows, rank, size
from factorloom.operators.joins import join_lookup
from factorloom.sources.scratch import materialize

TURNS_PER_ROW = 1024

_ROOT_NODE_ID = bytes(16)
_IDS_PER_ROW = 4096
_ROWS_PER_BATCH = 10_000


class PrefixTrie:
    """Prefix trie built from ``turns`` with columns ``conv_id``, ``turn``, ``role`` and ``text``.

    Each conversation is ordered by ``turn`` (nulls first), with ties broken by a hash of role and
    text. Duplicate rows count as separate turns. Null roles and texts are treated as empty strings,
    and rows with a null id are dropped. ``conversations`` may include ids with no turns, which end
    at the root. If there are no conversations, the trie has no nodes, not even a root.

    ``row_turns`` must be a power of two and does not affect the result.
    """

    def __init__(
        self,
        turns: DataFrame,
        conversations: DataFrame | None = None,
        row_turns: int = TURNS_PER_ROW,
    ):
        if row_turns < 1 or row_turns & (row_turns - 1):
            raise ValueError(f"row_turns must be a power of two, not {row_turns}")
        turns = materialize(
            _hash_turns(_select_with_conv_id(turns, "turn", "role", "text"))
        )
        max_turns = turns.groupBy("conv_id").count().agg(F.max("count")).first()[0] or 1
        # A height greater than the longest conversation maps every depth to exactly one cut.
        height = 1 << max_turns.bit_length()
        visits = _compute_node_visits(
            _build_sequence_chunks(turns, max_turns, row_turns), height, row_turns
        )
        if conversations is not None:
            nonempty_ids = turns.select("conv_id").distinct()
            empty_ids = (
                _select_with_conv_id(conversations)
                .distinct()
                .join(nonempty_ids, "conv_id", "left_anti")
            )
            visits = visits.unionByName(_build_root_visits(empty_ids, is_end=True))
        self._visits = materialize(visits)

    def nodes(self) -> DataFrame:
        """Return one row per distinct prefix, with an opaque ``node`` id and its ``depth``.

        ``n_convs`` counts the conversations with the prefix, ``conv_id`` is their minimum id, and
        ``parent_conv_id`` is the parent node's minimum id. ``n_children`` counts direct children,
        and ``n_leaves`` counts the subtree's leaves. ``saved_tokens`` is the number of code points
        saved by storing the subtree's turns once instead of once per conversation.
        """
        first_turns = self._visits.filter("depth = 1")
        visits = self._visits.unionByName(_build_root_visits(first_turns, is_end=False))
        nodes = materialize(
            visits.groupBy("node", "depth", "cuts", "chars").agg(
                F.min("conv_id").alias("conv_id"),
                count("*").alias("n_convs"),
                bool_and("is_end").cast("long").alias("n_leaves"),
                ((count("*") - 1) * col("chars")).alias("saved_tokens"),
            )
        )
        parents = nodes.filter("n_leaves = 0").select("node", "conv_id")
        nodes = nodes.withColumn("parent", try_element_at("cuts", lit(-1)))
        enriched_nodes = nodes.join(
            parents.toDF("parent", "parent_conv_id"), "parent", "left"
        ).join(_aggregate_subtrees(nodes, visits), "node", "left")
        return enriched_nodes.fillna(
            0, ["n_children", "more_leaves", "more_saved"]
        ).select(
            "node",
            "conv_id",
            "depth",
            "parent_conv_id",
            "n_convs",
            "n_children",
            (col("n_leaves") + col("more_leaves")).alias("n_leaves"),
            (col("saved_tokens") + col("more_saved")).alias("saved_tokens"),
        )

    def ends(self) -> DataFrame:
        """Return the terminal ``node`` of each ``conv_id``. Duplicate conversations share a node."""
        return self._visits.filter("is_end").select("conv_id", "node")

    def branch_points(self) -> DataFrame:
        """Return the longest prefix each ``conv_id`` shares with a conversation with a smaller id.

        ``shared_turns`` and ``shared_chars`` give the prefix length in turns and code points.
        ``shared_with`` is the minimum id with that prefix, or null if no turns are shared. Training
        only on the turns after the prefix covers every node exactly once.
        """
        agg_exprs = F.min("conv_id").alias("owner"), count("*").alias("n")
        owners = self._visits.groupBy("node").agg(*agg_exprs).filter("n > 1").drop("n")
        is_shared = (col("owner") < col("conv_id")) & (col("depth") > 0)
        return (
            join_lookup(self._visits, owners, ["node"], "left")
            .groupBy("conv_id")
            .agg(
                count_if(is_shared).alias("shared_turns"),
                F.sum(when(is_shared, col("chars")).otherwise(0)).alias("shared_chars"),
                # Deeper nodes have fewer conversations, so the deepest shared node has the max owner id.
                F.max(when(is_shared, col("owner"))).alias("shared_with"),
            )
        )

    def end_digests(self) -> DataFrame:
        """Return each terminal ``node`` with ``ends_sha256``, the hash of its sorted, comma-joined ids.

        Ids are concatenated per id range. Partial digests cannot be merged, so each node's ranges
        are streamed through a single hasher without loading them all into memory.
        """
        schema = "node binary, ends_sha256 string"
        batch_schema = arrow_schema(schema)

        def hash_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows = (
                row
                for batch in batches
                for row in zip(*map(python_values, batch.columns))
            )
            digests = (
                (node, _digest_ranges(ids))
                for node, ids in groupby(rows, itemgetter(0))
            )
            while batch_rows := list(islice(digests, _ROWS_PER_BATCH)):
                yield pa.record_batch(list(zip(*batch_rows)), schema=batch_schema)

        limit_arrow_batch_size(self._visits.sparkSession)
        ids = array_join(sort_array(collect_list("conv_id")).cast("array<string>"), ",")
        ranges = self.ends().groupBy(
            "node", expr(f"conv_id div {_IDS_PER_ROW}").alias("range")
        )
        ranges = ranges.agg(ids.cast("binary").alias("ids")).repartition("node")
        return (
            ranges.sortWithinPartitions("node", "range")
            .drop("range")
            .mapInArrow(hash_partition, schema)
        )


def _select_with_conv_id(df: DataFrame, *columns: str) -> DataFrame:
    return df.select(col("conv_id").cast("long"), *columns).filter(
        "conv_id IS NOT NULL"
    )


def _digest_128(*parts: Column | str) -> Column:
    """Return the first 128 bits of the SHA-256 digest of the concatenated parts."""
    return unhex(substring(sha2(concat(*parts), 256), 1, 2 * len(_ROOT_NODE_ID)))


def _hash_turns(turns: DataFrame) -> DataFrame:
    """Hash each turn's role and text into ``symbol`` and store the text length in ``chars``."""
    role = null_to_empty("role")
    text = null_to_empty("text")
    symbol = substring(sha2(concat_ws(":", length(role), role, text), 256), 1, 32)
    # A unique row id breaks ties between duplicates. Their relative order does not affect the result.
    row_id = monotonically_increasing_id().alias("serial")
    char_count = length(text).alias("chars")
    return turns.select("conv_id", "turn", symbol.alias("symbol"), char_count, row_id)


def _build_sequence_chunks(
    turns: DataFrame, max_turns: int, row_turns: int
) -> DataFrame:
    """Split conversations into chunks of ``symbols`` and ``chars`` for the turns after depth ``top``.

    ``cuts`` lists the root ids of the trees a chunk has belonged to, with the current root last.
    ``node`` is the id of the chunk's last node, and is null until a cut is made there.
    """
    ranked_turns = GroupedRows.of(turns, ["conv_id"], at_most=max_turns).ordered(
        ["turn", "symbol", "serial"], depth=rank(), length=size()
    )
    chunk_offset = expr(f"(depth - 1) div {row_turns} * {row_turns}").alias("top")
    sorted_turns = sort_array(collect_list(struct("depth", "symbol", "chars"))).alias(
        "turns"
    )
    return (
        ranked_turns.rows.groupBy("conv_id", "length", chunk_offset)
        .agg(sorted_turns)
        .select(
            "conv_id",
            "length",
            "top",
            unhex(array_join("turns.symbol", "")).alias("symbols"),
            col("turns.chars").alias("chars"),
            array(lit(_ROOT_NODE_ID)).alias("cuts"),
            lit(None).cast("binary").alias("node"),
        )
    )


def _compute_node_visits(pieces: DataFrame, height: int, row_turns: int) -> DataFrame:
    """Return one row for each conversation and each ``node`` on its path."""
    if height > row_turns:
        # The first cuts are too deep to affect conversations that fit in a single row.
        pieces = materialize(pieces)
        is_long = col("length") >= row_turns
        bisected = _bisect_forest(
            pieces.filter(is_long), height, row_turns, _cut_between_rows
        )
        pieces = pieces.filter(~is_long).unionByName(bisected)
        height = row_turns
    depth = col("top") + 1
    return _bisect_forest(pieces, height, 1, _cut_within_rows).select(
        "conv_id",
        depth.alias("depth"),
        "node",
        "cuts",
        col("chars")[0].alias("chars"),
        (depth == col("length")).alias("is_end"),
    )


def _bisect_forest(
    pieces: DataFrame,
    height: int,
    target_height: int,
    cut_fn: Callable[[DataFrame, int], DataFrame],
) -> DataFrame:
    """Recursively split a forest at half its height until it reaches ``target_height``."""
    half = height // 2
    return (
        _bisect_forest(cut_fn(pieces, half), half, target_height, cut_fn)
        if height > target_height
        else pieces
    )


def _cut_within_rows(pieces: DataFrame, half: int) -> DataFrame:
    """Bisect single-row sequences without a shuffle."""
    n_turns = F.size("chars")
    upper_bytes = half * len(_ROOT_NODE_ID)
    upper_symbols = substring("symbols", 1, upper_bytes)
    cut_id = when(n_turns >= half, _digest_128(element_at("cuts", -1), upper_symbols))
    upper = struct(
        "top",
        upper_symbols.alias("symbols"),
        F.slice("chars", 1, half).alias("chars"),
        "cuts",
        col("cut").alias("node"),
    )
    lower = struct(
        (col("top") + half).alias("top"),
        substring("symbols", upper_bytes + 1, upper_bytes).alias("symbols"),
        F.slice("chars", half + 1, half).alias("chars"),
        array_append("cuts", col("cut")).alias("cuts"),
        "node",
    )
    halves = when(n_turns > half, array(upper, lower)).otherwise(array(upper))
    return pieces.withColumn("cut", cut_id).select("conv_id", "length", inline(halves))


def _cut_between_rows(pieces: DataFrame, half: int) -> DataFrame:
    """Bisect multi-row sequences, using an order-independent hash of the rows above each cut."""
    pieces = materialize(pieces)
    cut_depth = expr(f"top div {2 * half} * {2 * half} + {half}")
    pieces = pieces.withColumn("level", cut_depth)
    is_upper = col("top") < col("level")
    hashes = (bit_xor(xxhash64(lit(seed), "top", "symbols")) for seed in range(2))
    cut_id = _digest_128(F.hex("root"), concat_ws(":", *hashes)).alias("cut")
    cuts = (
        pieces.filter(is_upper & (col("length") >= col("level")))
        .groupBy("conv_id", "level", element_at("cuts", -1).alias("root"))
        .agg(cut_id)
    )
    ends_at_cut = col("top") + F.size("chars") == col("level")
    column_updates = {
        "node": when(ends_at_cut, col("cut")).otherwise(col("node")),
        "cuts": when(is_upper, col("cuts")).otherwise(array_append("cuts", col("cut"))),
    }
    with_cut_ids = join_lookup(pieces, cuts.drop("root"), ["conv_id", "level"], "left")
    return with_cut_ids.withColumns(column_updates).drop("level", "cut")


def _build_root_visits(conversations: DataFrame, is_end: bool) -> DataFrame:
    return conversations.select(
        "conv_id",
        lit(0).cast("long").alias("depth"),
        lit(_ROOT_NODE_ID).alias("node"),
        array().cast("array<binary>").alias("cuts"),
        lit(0).alias("chars"),
        lit(is_end).alias("is_end"),
    )


def _aggregate_subtrees(nodes: DataFrame, visits: DataFrame) -> DataFrame:
    """Compute the descendant totals and child count of each ``node``.

    The height of the upper trie ending at a cut is the largest power of two that divides the cut's
    depth. The path to a cut can be recovered from any conversation that passes through it.
    """
    subtrees = nodes.select("*", explode("cuts").alias("cut")).groupBy("cut")
    subtrees = subtrees.agg(
        F.min("conv_id").alias("conv_id"),
        (F.min("depth") - 1).alias("level"),
        count_if(col("cut") == col("parent")).alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"),
        F.sum("saved_tokens").alias("saved_tokens"),
    )
    cut_depth = col("level")
    start_depth = cut_depth - greatest(cut_depth.bitwiseAND(-cut_depth) - 1, lit(0))
    chunk_depths = sequence(
        "first", least(col("first") + (TURNS_PER_ROW - 1), cut_depth)
    )
    paths = (
        subtrees.drop("cut")
        .withColumn(
            "first", explode(sequence(start_depth, cut_depth, lit(TURNS_PER_ROW)))
        )
        .withColumn("depth", explode(chunk_depths))
        .join(
            visits.filter("NOT is_end").select("conv_id", "depth", "node"),
            ["conv_id", "depth"],
        )
    )
    return paths.groupBy("node").agg(
        F.sum(when(col("depth") == cut_depth, col("n_children"))).alias("n_children"),
        F.sum("n_leaves").alias("more_leaves"),
        F.sum("saved_tokens").alias("more_saved"),
    )


def _digest_ranges(ranges: Iterable[tuple[bytes, bytes]]) -> str:
    hasher = hashlib.sha256()
    for i, (_, ids) in enumerate(ranges):
        hasher.update(b"," + ids if i else ids)
    return hasher.hexdigest()
