"""Graph algorithms that resolve paths of any length in a logarithmic number of iterations.

Connected components alternate large-star and small-star steps, so no step builds a node's
adjacency list. See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import join_aggregated, join_lookup
from tillbook.session import materialize_table


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Contract each batch of edges into stars with union-find, saving the first few iterations."""

    def contract_batches(batches):
        for batch in batches:
            parents: dict = {}

            def find_root(node):
                while (parent := parents.get(node, node)) != node:
                    parents[node], node = parents.get(parent, parent), parent
                return node

            for endpoints in zip(batch["high"].to_pylist(), batch["low"].to_pylist()):
                low, high = sorted(map(find_root, endpoints))
                if low != high:
                    parents[high] = low
            nodes = list(parents)
            yield pa.record_batch([nodes, list(map(find_root, nodes))], batch.schema)

    return edges.mapInArrow(contract_batches, edges.schema)


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's lower endpoint with that node's minimum neighbour, if it is lower."""
    min_neighbours = edges.groupBy(F.col("high").alias("via")).agg(
        F.min("low").alias("lowest")
    )
    joined = join_aggregated(edges, min_neighbours, "low", "via")
    return joined.select("high", F.coalesce("lowest", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to the minimum among them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
    endpoint = F.when(F.col("low") == F.col("lowest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = join_aggregated(edges, min_neighbours, "high", how="inner")
    return joined.select(
        endpoint.alias("high"), F.col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node is either a star centre or a leaf with one edge to a centre."""
    nodes = edges.select(F.posexplode(F.array("low", "high")).alias("is_high", "node"))
    degrees = nodes.groupBy("node").agg(
        F.max("is_high").alias("is_leaf"), F.count("*").alias("n")
    )
    return degrees.filter((F.col("is_leaf") == 1) & (F.col("n") > 1)).isEmpty()


def find_component_roots(edge_list: DataFrame) -> DataFrame:
    """Compute the connected components of a two-column edge list as (`node`, `root`) rows.

    `root` is the minimum id in the node's component. Roots and isolated nodes have no row.
    """
    endpoints = edge_list.columns
    edges = edge_list.select(
        F.greatest(*endpoints).alias("high"), F.least(*endpoints).alias("low")
    )
    edges = materialize_table(
        _contract_edges(edges.filter(F.col("high") != F.col("low")))
    )
    while not _is_star_forest(edges):
        edges = materialize_table(_small_star(_large_star(edges)))
    return edges.toDF("node", "root")


def find_chain_roots(edges: DataFrame) -> DataFrame:
    """Resolve (node, parent) edges, one per node, to (`node`, `root`) by pointer jumping."""
    edges = materialize_table(edges.toDF("node", "root"))
    while True:
        joined = join_lookup(edges, edges.toDF("root", "beyond"), "root")
        if joined.filter(F.col("beyond").isNotNull()).isEmpty():
            return edges
        edges = materialize_table(
            joined.select("node", F.coalesce("beyond", "root").alias("root"))
        )
