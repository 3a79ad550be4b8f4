"""Connected components of a large undirected graph, on DataFrames.

Uses the alternating large-star / small-star algorithm of Kiveris, Lattanzi, Mirrokni,
Rastogi and Vassilvitskii ("Connected Components in MapReduce and Beyond", SoCC 2014).
Each round is a few grouped minimums and joins over the edge list and ends when every edge
points from a node to the smallest node of its component. The work per round is linear in
the edges (no pair of neighbours is ever emitted), the number of rounds grows with the log
of the component size, and every round's edges are checkpointed to the shared folder so
lineage stays short and a lost executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwright.session import ensure_checkpoint_dir
from cartwright.operators.joins import lookup_join

MAX_ROUNDS = 200


def _oriented(edges: DataFrame) -> DataFrame:
    """Edges as (src, dst) with src > dst, no self-loops, no repeats."""
    return (edges.select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
                 .filter(F.col("src") != F.col("dst"))
                 .distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than a node to the smallest node of its neighbourhood."""
    both = edges.select("src", "dst").unionByName(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    smallest = both.groupBy("src").agg(F.least(F.min("dst"), F.col("src")).alias("m"))
    return (lookup_join(both, smallest, "src", how="inner")
                .filter(F.col("dst") > F.col("src"))
                .select(F.col("dst").alias("src"), "m")
                .withColumnRenamed("m", "dst")
                .distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    """Link a node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("src").agg(F.min("dst").alias("m"))
    spokes = (lookup_join(edges, smallest, "src", how="inner")
                   .filter(F.col("dst") != F.col("m"))
                   .select(F.col("dst").alias("src"), F.col("m").alias("dst")))
    hubs = smallest.select("src", F.col("m").alias("dst"))
    return spokes.unionByName(hubs).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when no edge points to a node that itself points elsewhere."""
    targets = edges.select(F.col("dst").alias("src")).distinct()
    return targets.join(edges.select("src"), "src", "left_semi").isEmpty()


def connected_components(edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """(node, component) for every node on an edge; component is its smallest node.

    ``edges`` has columns ``src`` and ``dst`` of one orderable type. Nodes without edges are
    not listed; they are their own component.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    current = _oriented(edges).checkpoint()
    for _ in range(max_rounds):
        # Stored in between as well: each star reads its edges several times, which multiplies in one plan.
        current = _small_star(_large_star(current).checkpoint()).checkpoint()
        if _is_star_forest(current):
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    roots = current.select(F.col("dst").alias("node")).distinct()
    return (current.select(F.col("src").alias("node"), F.col("dst").alias("component"))
                   .unionByName(roots.select("node", F.col("node").alias("component"))))
