"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from postmood.llm.common import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) of every node in ``links`` (long columns a and b);
    a component is named after its smallest node.

    Each round every node moves to its smallest neighbour and the links move
    with it, so the graph shrinks until no link is left. All steps are
    aggregations and joins; the driver only learns whether links remain.
    """
    links = staged(links.where("a <> b").select("a", "b"))
    names = links.select(F.col("a").alias("node")).union(links.select("b")).distinct().withColumn("component", F.col("node"))
    while not links.isEmpty():
        both = links.union(links.select("b", "a"))
        moves = staged(both.groupBy(F.col("a").alias("old")).agg(F.min("b").alias("new")).select("old", F.least("old", "new").alias("new")))
        names = (names.join(moves, names["component"] == moves["old"], "left")
                 .select("node", F.coalesce("new", "component").alias("component")))
        names = staged(names)
        links = staged(links.join(moves, F.col("a") == F.col("old")).select(F.col("new").alias("a"), "b")
                       .join(moves, F.col("b") == F.col("old")).select("a", F.col("new").alias("b"))
                       .where("a <> b").distinct())
    return names
