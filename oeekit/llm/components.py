"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from oeekit.plans.scratch import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of `edges` (a, b) can reach: (node, component).

    Each pass hangs a node's neighbours under its smallest neighbour, first the larger ones,
    then the smaller ones, until every edge points straight at its component's smallest
    node. The number of edges never grows, the number of passes grows with the logarithm of
    the longest chain, and no group of neighbours is gathered in one place. Loops and rows
    with nulls are ignored; a node without edges to others gets no row.
    """
    current = materialize(_distinct(edges), "components")
    while not _settled(current):
        current = materialize(_distinct(_small_star(_distinct(_large_star(current)))), "components")
    below = current.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return below.union(below.select(F.col("component").alias("node"), "component").distinct())


def _distinct(edges: DataFrame) -> DataFrame:
    """Edges from the larger to the smaller node, each once."""
    return edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node hangs under one node only, which hangs under none."""
    ends = edges.select("a", F.lit(1).alias("up"), F.lit(0).alias("down")).union(
        edges.select("b", F.lit(0), F.lit(1))
    )
    ups = ends.groupBy("a").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return ups.where("up > 1 OR (up = 1 AND down = 1)").isEmpty()


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    hung = edges.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return hung.union(least.select("a", F.col("m").alias("b")))
