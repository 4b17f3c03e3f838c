"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.llm.shared import stored


def connected(edges: DataFrame) -> DataFrame:
    """(node, root): every node of ``edges`` (a, b) with the smallest node it is connected to.

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then its smaller neighbours likewise. Edges
    never grow in number, and each round is written down before the next.
    """
    def hang(table: DataFrame) -> DataFrame:
        """Edges (node, other) replaced by (other, smallest neighbour of node)."""
        least = table.groupBy("node").agg(F.min("other").alias("least"))
        least = least.select("node", F.least("node", "least").alias("least"))
        return table.join(least, "node")

    edges = stored(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                   .filter("node != other").distinct(), "links")
    last = None
    while True:
        both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = (hang(both).filter("other > node")
                 .select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        small = hang(large)
        edges = stored(small.select(F.col("other").alias("node"), F.col("least").alias("other"))
                       .unionByName(small.select("node", F.col("least").alias("other")))
                       .filter("node != other").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == last:
            roots = edges.select("node", F.col("other").alias("root"))
            return roots.unionByName(roots.select(F.col("root").alias("node"), "root").distinct())
        last = state
