"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.tables import keep


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node.

    ``edges`` has two columns of type long, ``a`` and ``b``; loops and repeated edges are
    harmless.  Returns ``node`` and ``component`` for every node that has an edge.

    Each round links every node's larger neighbours to its smallest neighbour, then does
    the same for its smaller ones (the alternating large-star and small-star steps of
    Kiveris et al., 2014).  Edges never increase in number, a hub is reduced within each
    task before it is shuffled, and the graph ends as one star per component.
    """
    edges = keep(edges.select(F.least("a", "b").alias("low"), F.greatest("a", "b").alias("high"))
                 .where("low < high").distinct(), "components")
    while True:
        linked = _small_star(keep(_large_star(edges), "components"))
        linked = keep(linked.distinct(), "components")
        if _fingerprint(linked) == _fingerprint(edges):
            break
        edges = linked
    return (linked.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .unionByName(linked.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("high").alias("low"), F.col("low").alias("high")))
    least = both.groupBy(F.col("low").alias("node")).agg(F.least(F.min("high"), F.min("low")).alias("least"))
    # Every edge is seen from its lower end: the higher node moves to that end's least neighbour.
    return (edges.join(least, F.col("low") == F.col("node"))
            .select(F.col("least").alias("low"), "high").distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    moved = edges.join(least, F.col("high") == F.col("node"))
    return (moved.select(F.col("least").alias("low"), F.col("low").alias("high")).where("low < high")
            .unionByName(least.select(F.col("least").alias("low"), F.col("node").alias("high"))))
