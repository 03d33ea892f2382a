"""Connected components of a large undirected graph with DataFrame joins.

Alternating "large-star" and "small-star" rounds (Kiveris et al., "Connected
Components in MapReduce and Beyond", SoCC 2014) turn every component into a
star around its smallest node in O(log^2 n) rounds. Each round is a grouped
minimum and a join; no round materializes pairs inside a group, so a hub node
with millions of neighbours costs rows linear in its degree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from backroom.session import materialize


def _canonical(edges: DataFrame) -> DataFrame:
    """Edges as (u, v) with u > v, self loops and repeats removed."""
    return (
        edges.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
        .distinct()
    )


def _large_star(e: DataFrame) -> DataFrame:
    # Connect every larger neighbour of x to the smallest node around x.
    both = e.select(F.col("u").alias("x"), F.col("v").alias("y")).unionByName(
        e.select(F.col("v").alias("x"), F.col("u").alias("y")))
    mins = both.groupBy("x").agg(F.least(F.min("y"), F.first("x")).alias("m"))
    return (
        both.where(F.col("y") > F.col("x")).join(mins, "x")
        .select(F.col("y").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(e: DataFrame) -> DataFrame:
    # Connect x and its smaller neighbours to the smallest of them.
    mins = e.groupBy("u").agg(F.min("v").alias("m"))
    j = e.join(mins, "u")
    spokes = j.where(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    own = mins.select("u", F.col("m").alias("v"))
    return spokes.unionByName(own).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node that has an edge to the smallest node of its component.

    `edges` has long columns a and b. Returns (node, root). Each round's edge
    set is written to the shared checkpoint folder and read back, which cuts
    the lineage and lets a lost executor recompute one round, not the whole
    history.
    """
    e = materialize(_canonical(edges), "components")
    while True:
        e = materialize(_small_star(_large_star(e)), "components")
        # Done when the edges form a star forest: no node is both a leaf (u)
        # and a centre (v), and no leaf hangs off two centres.
        inner = e.select(F.col("v").alias("u")).join(e.select("u"), "u", "left_semi")
        bridging = e.groupBy("u").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1).select("u")
        if inner.unionByName(bridging).isEmpty():
            break
    roots = e.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return e.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
