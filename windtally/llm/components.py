"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from windtally.llm.saved import saved


def connected_components(links: DataFrame) -> DataFrame:
    """`node`, `component` (the smallest node reachable) for every node of `links` (a, b).

    Large-star links each larger neighbour of a node to the smallest node it knows; small-star
    does so for the smaller neighbours and the node itself. In turn they make every component a
    star around its smallest node. A node with very many links is no special case: minima are
    combined before the shuffle and saved, and then Spark can split the join that sends them back.
    Each turn is written to the shared folder. Links with a null end and those from a node to itself
    are ignored; without links the result is empty.
    """
    edges = saved(links.where("a <> b")
                  .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct())
    state = None
    while (now := _state(edges)) != state:
        state = now
        edges = saved(_small_star(_large_star(edges)))
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct()


def _state(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")))
                 .first())


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = saved(both.groupBy("a").agg(F.min("b").alias("m")).select(
        "a", F.least("a", "m").alias("m")))
    return (both.where("b > a").join(least, "a")
            .select(F.col("b").alias("a"), F.col("m").alias("b")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    least = saved(edges.groupBy("a").agg(F.min("b").alias("m")))
    return (edges.join(least, "a").where("b <> m")
            .select(F.col("b").alias("a"), F.col("m").alias("b"))
            .unionByName(least.withColumnRenamed("m", "b")).distinct())
