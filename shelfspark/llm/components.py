"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfspark.llm.scratch import written


def component_roots(links: DataFrame) -> DataFrame:
    """For links (a, b) each linked node ``id`` but the smallest of its component, with that as ``root``.

    Alternately every node hands its larger and its smaller neighbours to its
    smallest one, until all hang on the component's smallest node.  That takes few
    steps even for long chains.  Nothing but a checksum reaches the driver.
    """
    def hand_over(edges: DataFrame, larger: bool) -> DataFrame:
        """Edges go from a larger to a smaller node."""
        around = edges.select("high", "low")
        if larger:
            around = around.unionByName(edges.select(F.col("low").alias("high"), F.col("high").alias("low")))
        smallest = around.groupBy("high").agg(F.min("low").alias("least"))
        smallest = smallest.select("high", F.least("high", "least").alias("least"))
        moved = around.join(smallest, "high")
        if larger:
            return moved.where("low > high").select(F.col("low").alias("high"), F.col("least").alias("low")).distinct()
        handed = moved.where("low > least").select(F.col("low").alias("high"), F.col("least").alias("low"))
        return handed.unionByName(smallest.select("high", F.col("least").alias("low"))).distinct()

    edges = written(links.where("a != b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
                    .distinct(), "links")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("high").alias("id"), F.col("low").alias("root"))
        before = state
        edges = written(hand_over(hand_over(edges, True), False), "links")
