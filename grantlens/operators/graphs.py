"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.sinks import persist_stage
from ..sources.storage import new_run_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest reachable node of every node that has an edge to a smaller one.

    edges: columns a and b; direction, loops and repeated rows don't matter. Returns
    (node, component), without the components' own smallest nodes. Alternates large-star
    and small-star steps, each a minimum per node (combined before the shuffle) joined back
    to the edges, until every node hangs on its component's smallest.
    """
    edges = _written(edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
                     .where("u > v").distinct(), "edges")
    while True:
        both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = (both.where("v > u").join(least, "u")
                 .select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.where("m < u").select("u", F.col("m").alias("v"))).distinct())
        large = _written(large, "large-star")
        least = large.groupBy("u").agg(F.min("v").alias("m"), F.count("*").alias("n"))
        small = (large.join(least.where("n > 1"), "u").where("v > m")
                 .select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .union(least.select("u", F.col("m").alias("v"))).distinct())
        edges = _written(small, "small-star")
        if not open_nodes(edges):
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))


def open_nodes(edges: DataFrame) -> bool:
    """Whether any node hangs on two nodes, or on one that itself hangs on another."""
    twice = edges.groupBy("u").count().where("count > 1").select("u")
    inner = edges.select("u").join(edges.select(F.col("v").alias("u")), "u", "left_semi")
    return bool(twice.union(inner).take(1))


def _written(table: DataFrame, name: str) -> DataFrame:
    return persist_stage(table, f"{new_run_dir(table.sparkSession, 'components')}/{name}")
