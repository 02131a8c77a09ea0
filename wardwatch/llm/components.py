"""Connected components of a graph whose edges fill many machines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardwatch.llm.common import respread, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest id each node can reach, as ``node`` and ``component``.

    ``edges`` has two integer columns ``a`` and ``b``; direction, repetition, loops and
    nulls do not matter. Nodes without an edge to another node are left out.

    Alternates two steps until every component is one star around its smallest node:
    first all larger neighbours of a node are tied to its smallest neighbour, then all
    smaller ones. Each step is an aggregate and a join; only one flag reaches the driver.
    """
    tied = stored(
        edges.filter("a <> b")
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
        .distinct(),
        "components",
    )
    while not _all_stars(tied):
        both = tied.union(tied.select("to", "node"))
        nearest = respread(both.groupBy("node").agg(F.min("to").alias("least")))
        tied = (
            both.join(nearest, "node")
            .filter("to > node")
            .select(F.col("to").alias("node"), F.least("node", "least").alias("to"))
            .distinct()
        )
        nearest = respread(tied.groupBy("node").agg(F.min("to").alias("least")))
        tied = stored(
            tied.join(nearest, "node")
            .select(
                F.explode(
                    F.array(
                        F.struct(F.col("node"), F.col("least").alias("to")),
                        F.struct(F.col("to").alias("node"), F.col("least").alias("to")),
                    )
                ).alias("edge")
            )
            .select("edge.*")
            .filter("node <> to")
            .distinct(),
            "components",
        )
    centres = tied.select("to").distinct().select(F.col("to").alias("node"), F.col("to").alias("component"))
    return tied.select("node", F.col("to").alias("component")).union(centres)


def _all_stars(tied: DataFrame) -> bool:
    """Whether no node is tied twice, or is both tied and the centre of others."""
    roles = tied.select("node", F.lit(1).alias("ties")).union(
        tied.select("to", F.lit(0)).distinct()
    )
    per_node = roles.groupBy("node").agg(F.count("*").alias("roles"), F.sum("ties").alias("ties"))
    return per_node.filter("ties > 0 and roles > 1").isEmpty()
