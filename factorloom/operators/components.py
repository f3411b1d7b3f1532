"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter, and a
node's neighbours are never collected into an adjacency list.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from factorloom.operators.joins import join_lookup
from factorloom.sources.scratch import IterationScratch, materialize


def connected_components(node_pairs: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``root`` of its component, given a two-column edge list.

    The root is the component's smallest node. Roots and isolated nodes have no row in the output.
    """
    scratch = IterationScratch(node_pairs.sparkSession)
    with scratch.next():
        edges = _materialize_edges(node_pairs)
    while not _is_star_forest(edges):
        with scratch.next():
            edges = _small_star(_large_star(edges))
    return edges.toDF("node", "root")


def _materialize_edges(node_pairs: DataFrame) -> DataFrame:
    """Materialize distinct edges directed from ``high`` to ``low``, dropping self-loops."""
    high = greatest(*node_pairs.columns)
    low = least(*node_pairs.columns)
    edges = node_pairs.filter(high != low).select(high.alias("high"), low.alias("low"))
    return materialize(edges.distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    joined = join_lookup(edges, min_neighbours, ["low"], "left")
    return _materialize_edges(
        joined.select("high", coalesce("least", "low").alias("low"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    source_node = when(col("low") == col("least"), col("high")).otherwise(col("low"))
    return _materialize_edges(
        join_lookup(edges, min_neighbours, ["high"]).select(
            source_node.alias("moved"), "least"
        )
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(
        posexplode(array("low", "high")).alias("points_down", "node")
    )
    violates_star = (F.max("points_down") == 1) & (count("*") > 1)
    nodes = endpoints.groupBy("node").agg(violates_star.alias("busy"))
    return nodes.filter("busy").isEmpty()
