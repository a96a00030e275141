"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snaptally.plans.output import new_version_path, write_table


def _pairs(a: str, b: str) -> F.Column:
    return F.struct(F.col(a).alias("node"), F.col(b).alias("other"))


def _state(edges: DataFrame) -> tuple:
    """A digest of the edges: a round that leaves it unchanged is the last."""
    hashes = F.sum(F.xxhash64("low", "high").cast("decimal(38,0)"))
    return tuple(edges.agg(F.count("*"), hashes).first())


def connected_components(edges: DataFrame, left: str = "src", right: str = "dst") -> DataFrame:
    """(node, component) for every node of an edge; component is its smallest node.

    Edges have no direction; repeated edges and edges from a node to itself
    are harmless, and edges with a NULL end are ignored.

    Each round first hangs a node's larger neighbours on its smallest
    neighbour, then its smaller ones.  That shortens chains exponentially, so
    a chain of n nodes needs about log n rounds.  The edges of each round are
    written to the session's checkpoint folder, which cuts the lineage; only
    counts come to the driver.
    """
    spark = edges.sparkSession
    current = (edges.select(F.least(left, right).alias("low"), F.greatest(left, right).alias("high"))
               .where(F.col(left).isNotNull() & F.col(right).isNotNull()).distinct())
    path = new_version_path(spark, "component_edges")
    current = write_table(current, path)
    loops = current.where("low = high").select(F.col("low").alias("node"))
    current = current.where("low < high")
    seen = _state(current)
    while True:
        both = current.select(F.explode(F.array(_pairs("low", "high"), _pairs("high", "low")))
                              .alias("e")).select("e.*")
        smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("root"))
        hung = (current.join(smallest, current["low"] == smallest["node"])
                .select(F.col("root").alias("low"), "high")
                .where("low < high"))
        # every node of a round stands above its root, so only `high` needs its smallest root
        least = hung.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("root"))
        joined = hung.join(least, hung["high"] == least["node"])
        step = (joined.select(F.explode(F.array(
            F.struct(F.col("root").alias("low"), F.col("high")),
            F.struct(F.least("root", "low").alias("low"), F.greatest("root", "low").alias("high"))))
            .alias("e")).select("e.*").where("low < high").distinct())
        current = write_table(step, new_version_path(spark, "component_edges"))
        state = _state(current)
        if seen == state:
            break
        seen = state
    return (current.select(F.col("high").alias("node"), F.col("low").alias("component"))
            .unionByName(current.select(F.col("low").alias("node"),
                                        F.col("low").alias("component")).distinct())
            .unionByName(loops.join(current.select(F.explode(F.array("low", "high")).alias("node")),
                                    "node", "left_anti")
                         .select("node", F.col("node").alias("component"))))
