"""Connected components of a graph given by its links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(links: DataFrame, rounds: int = 100) -> DataFrame:
    """Label each linked node with the smallest node it can reach: node, component.

    ``links`` has columns a and b; nodes without links do not appear.  Large
    stars and small stars alternate: each node's larger, then its smaller
    neighbours are linked to the smallest one, which halves paths until every
    node hangs on its component's smallest node.  The links of each round are
    checkpointed, so that a lost executor costs one round at most.
    """
    edges = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    edges = edges.filter("high != low").distinct().checkpoint()
    previous = None
    for _ in range(rounds):
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("near")).union(
            edges.select(F.col("low").alias("node"), F.col("high").alias("near"))
        )
        least = both.groupBy("node").agg(F.min("near").alias("near")).select("node", F.least("node", "near").alias("to"))
        large = (
            edges.join(least.withColumnRenamed("node", "low"), "low")
            .select("high", F.col("to").alias("low"))
            .distinct()
        )
        smallest = large.groupBy("high").agg(F.min("low").alias("to"))
        small = large.join(smallest, "high").select(
            F.explode(
                F.array(
                    F.struct(F.col("high"), F.col("to").alias("low")),
                    F.struct(F.col("low").alias("high"), F.col("to").alias("low")),
                )
            ).alias("e")
        )
        edges = small.select("e.*").filter("high != low").distinct().checkpoint()
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == previous:
            break
        previous = state
    else:
        raise RuntimeError(f"components are not final after {rounds} rounds")
    hubs = edges.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(hubs)
