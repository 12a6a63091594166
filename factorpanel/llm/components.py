"""Connected components of a graph that only exists as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from factorpanel.llm.text import stored


def components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links`` (``a long, b long``).

    Each step moves every node to the neighbour, or itself, that comes first in an order drawn
    anew for the step, and joins nodes that met. That removes a fixed share of the remaining nodes
    on average, chains included, so the steps grow with the logarithm of the table. Each step is
    written to the shared work folder. Component names are those of one of their nodes.
    """
    links = stored(links.where("a != b").select("a", "b").distinct(), "links")
    names = None
    step = 0
    while not links.isEmpty():
        step += 1
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = lambda c: F.struct(
            F.xxhash64(F.lit(step), c).alias("rank"), F.col(c).alias("key"))
        to = stored(
            both.groupBy("a").agg(F.min(order("b")).alias("_b"))
            .select("a", F.least("_b", order("a"))["key"].alias("to")), "moves")
        moved = stored(
            links.join(to, "a").select(F.col("to").alias("a"), "b")
            .join(to.select(F.col("a").alias("b"), "to"), "b").select("a", F.col("to").alias("b"))
            .where("a != b").distinct(), "links")
        if names is None:
            names = to.select(F.col("a").alias("node"), F.col("to").alias("component"))
        else:
            names = stored(
                names.join(to.withColumnRenamed("a", "component"), "component", "left")
                .select("node", F.coalesce("to", "component").alias("component")), "components")
        links = moved
    if names is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return names
