"""Near-duplicate document detection using SimHash and Gray-order indexes.

Fingerprints are deduplicated, then partitioned into bounded-size shards such that any pair within
the maximum Hamming distance shares at least one shard. Each shard builds a ``GrayIndex``, queries
it with all its fingerprints, and emits only a spanning forest of the matches. Spark then merges the
forests into connected components. No match is missed, even in dense clusters of fingerprints.
"""

import math
from functools import reduce
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_and,
    bit_or,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    transform,
    xxhash64,
)

from factorloom.llm.blocks import map_blocks, python_values
from factorloom.llm.corpus import deduplicate_by_doc_id, select_texts, exclude_documents
from factorloom.llm.gray_index import GrayIndex
from factorloom.operators.components import connected_components
from factorloom.operators.joins import broadcast_if_small, join_lookup
from factorloom.sources.scratch import materialize

_SEED = 42


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return each row's ``doc_id`` and the SimHash of its full text as a signed ``fingerprint``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A bit is set if it is set in
    more than half of the shingles' XXH64 hashes, so ties give 0. A text shorter than a shingle is
    treated as a single shingle. Texts without words, including nulls, have fingerprint 0.
    """

    def hash_block(block: pa.RecordBatch) -> tuple[pa.Array, np.ndarray]:
        encoded = python_values(block["text"].cast(pa.large_binary()))
        packed = b"".join(_compute_simhash(text, shingle_words) for text in encoded)
        return block["doc_id"], np.frombuffer(packed, "<i8")

    return map_blocks(select_texts(docs), hash_block, "doc_id long, fingerprint long")


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Return the ``fingerprint`` and ``component_id`` of each ``doc_id``.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, so all
    texts without words share a component. ``component_id`` is the component's smallest ``doc_id``.
    Document ids are handled as in ``deduplicate_by_doc_id``.
    """
    fingerprints = materialize(
        compute_fingerprints(deduplicate_by_doc_id(docs), shingle_words)
    )
    return find_hamming_components(fingerprints, max_distance)


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 3
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` per ``find_near_duplicates`` component, unchanged."""
    docs = deduplicate_by_doc_id(docs)
    components = find_hamming_components(
        materialize(compute_fingerprints(docs, shingle_words)), max_distance
    )
    return exclude_documents(docs, components.filter("doc_id != component_id"))


def find_hamming_components(
    fingerprints: DataFrame, max_distance: int, shard_size: int = 4096
) -> DataFrame:
    """Add ``component_id`` to a materialized table with one ``fingerprint`` per ``doc_id``.

    ``shard_size`` is the approximate number of fingerprints per index. It never affects the result.
    """
    if shard_size < 2**max_distance:
        raise ValueError(
            f"a distance of {max_distance} needs shards of {2**max_distance} or more"
        )
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min("doc_id").alias("node"), count("*").alias("n")
        )
    )
    cells = _partition_into_cells(distinct.drop("n"), max_distance + 1, shard_size)
    shard = pmod("cell", lit(max(1, math.ceil(cells.count() / shard_size)))).alias(
        "shard"
    )

    def build_shard_forest(shard_rows: pa.Table) -> pa.Table:
        return _build_spanning_forest(shard_rows, max_distance)

    shards = cells.select(shard, "node", "fingerprint").groupBy("shard")
    roots = connected_components(
        shards.applyInArrow(build_shard_forest, "node long, root long")
    )
    duplicates = distinct.join(roots, "node", "left").filter(
        "n > 1 OR root IS NOT NULL"
    )
    duplicates = duplicates.select(
        "fingerprint", coalesce("root", "node").alias("root")
    )
    return join_lookup(fingerprints, duplicates, ["fingerprint"], "left").select(
        "doc_id", "fingerprint", coalesce("root", "doc_id").alias("component_id")
    )


def _compute_simhash(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join, zip(*(words[k:] for k in range(min(shingle_words, len(words)))))
    )
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, 64)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def _partition_into_cells(fingerprints: DataFrame, parts: int, most: int) -> DataFrame:
    """Replicate fingerprints into cells of up to ``most`` rows so every close pair shares a cell.

    The bits are split into ``parts`` bands. Fingerprints that differ in fewer than ``parts`` bits
    must match on a whole band, so cells are keyed by band and band value. Oversized cells are split
    again in the same way, using only the bits that still vary within the cell.
    """
    finalized = []
    band_masks = [
        np.bitwise_or.reduce(1 << np.arange(band, 64, parts)) for band in range(parts)
    ]
    rows = _split_cells(
        fingerprints.withColumn("cell", lit(0)), lit(np.array(band_masks))
    )
    while True:
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        cell_stats = rows.groupBy("cell").agg(
            count("*").alias("n"), varying_bits.alias("varying")
        )
        masks = _build_bit_masks(col("varying"), parts).alias("masks")
        oversized = materialize(
            cell_stats.filter(col("n") > most).select("cell", masks)
        )
        if oversized.isEmpty():
            return reduce(DataFrame.unionByName, finalized, rows)
        oversized = broadcast_if_small(oversized)
        finalized.append(rows.join(oversized, "cell", "left_anti"))
        rows = materialize(_split_cells(rows.join(oversized, "cell"), col("masks")))


def _build_bit_masks(varying_bits: Column, parts: int) -> Column:
    """Distribute the set bits of ``varying_bits`` round-robin over an array of ``parts`` masks."""
    all_bits = expr("transform(sequence(0, 63), place -> shiftleft(1L, place))")
    set_bits = F.filter(all_bits, lambda bit: bit.bitwiseAND(varying_bits) != 0)

    def build_mask(band: Column) -> Column:
        band_bits = F.filter(set_bits, lambda _, i: i % parts == band)
        return aggregate(
            band_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )

    return transform(sequence(lit(0), lit(parts - 1)), build_mask)


def _split_cells(rows: DataFrame, masks: Column) -> DataFrame:
    exploded = rows.select("cell", "node", "fingerprint", explode(masks).alias("mask"))
    cell = xxhash64("cell", "mask", col("fingerprint").bitwiseAND(col("mask")))
    return exploded.select(cell.alias("cell"), "node", "fingerprint")


def _build_spanning_forest(shard_rows: pa.Table, max_distance: int) -> pa.Table:
    """Map each non-root node to the smallest node connected to it in the shard (union-find)."""
    nodes, first_indices = np.unique(shard_rows["node"].to_numpy(), return_index=True)
    index = GrayIndex(
        shard_rows["fingerprint"].to_numpy()[first_indices].view(np.uint64)
    )
    roots = np.arange(len(nodes))
    for left, right in index.close_pairs(max_distance):
        while (needs_merge := roots[left] != roots[right]).any():
            left = roots[left[needs_merge]]
            right = roots[right[needs_merge]]
            np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
            while (roots != (grandparents := roots[roots])).any():
                roots = grandparents
    has_parent = roots != np.arange(len(nodes))
    return pa.table({"node": nodes[has_parent], "root": nodes[roots[has_parent]]})
