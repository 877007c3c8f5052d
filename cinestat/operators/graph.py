"""Connected components of large graphs as iterative DataFrame jobs.

The graph is an edge DataFrame; components are found with the alternating large-star /
small-star rounds of Kiveris et al. ("Connected Components in MapReduce and Beyond",
SoCC 2014), which converge in a logarithmic number of rounds. Every round is a few
aggregates and joins keyed on nodes, and its edges are checkpointed to shared storage, so
the plan never grows and a lost executor only repeats the current round.

Links from a shared key are added as a star to the key's smallest member, never as all
pairs, so a key shared by many rows adds one edge per row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinestat.session import cut_lineage


def star_edges(keyed: DataFrame, node: str, key: str) -> DataFrame:
    """Edges linking every node that carries a key to the smallest node carrying it.

    ``keyed`` has one row per (node, key) occurrence; NULL keys link nothing.
    """
    pairs = keyed.where(F.col(key).isNotNull()).select(F.col(node).alias("u"), F.col(key).alias("k")).distinct()
    roots = pairs.groupBy("k").agg(F.min("u").alias("v"))
    return pairs.join(roots, "k").where(F.col("u") != F.col("v")).select("u", "v")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    smallest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        both.where(F.col("v") > F.col("u"))
        .join(smallest, "u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    oriented = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where(
        F.col("u") != F.col("v")
    )
    smallest = oriented.groupBy("u").agg(F.min("v").alias("m"))
    joined = oriented.join(smallest, "u")
    neighbours = joined.select(F.col("v").alias("u"), F.col("m").alias("v"))
    selves = smallest.select("u", F.col("m").alias("v"))
    return neighbours.unionByName(selves).where(F.col("u") != F.col("v")).distinct()


def _converged(edges: DataFrame) -> bool:
    """True when every edge points from a node to a root: one target per node, no target is a source."""
    sources = edges.select(F.col("u").alias("w"))
    multi = edges.groupBy("u").agg(F.count_distinct("v").alias("n")).where("n > 1").limit(1).count()
    chained = edges.join(sources, edges["v"] == sources["w"], "left_semi").limit(1).count()
    return multi == 0 and chained == 0


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """Root of every node that appears in ``edges`` (columns u, v): the smallest node of its component.

    Output columns: node, root. Nodes without edges are not in the output.
    """
    current = cut_lineage(edges.select("u", "v").where(F.col("u") != F.col("v")).distinct())
    for _ in range(max_rounds):
        current = cut_lineage(_small_star(_large_star(current)))
        if _converged(current):
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    roots = current.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    members = current.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return members.unionByName(roots)


def label_components(nodes: DataFrame, node: str, edges: DataFrame) -> DataFrame:
    """Every node with its component root (itself when unlinked) and component size.

    ``nodes`` holds one row per node in column ``node``. Output: node, root, size.
    """
    labels = connected_components(edges)
    labelled = nodes.select(F.col(node).alias("node")).join(labels, "node", "left").select(
        "node", F.coalesce("root", "node").alias("root")
    )
    sizes = labelled.groupBy("root").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "root").select("node", "root", "size")
