"""Connected components of links between rows, however long the chains."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayscope.sources.files import kept_table


def components(links: DataFrame, folder: str) -> DataFrame:
    """(id, component): for every id of the links (a, b), the smallest id that it is linked with by any chain.

    Each round gives an id the smallest component among its neighbours, and then
    that component's own, so that long chains close in few rounds. The rounds'
    labels are kept under ``folder``, which cuts the lineage.
    """
    both = kept_table(links.select("a", "b").union(links.select("b", "a")).distinct(), f"{folder}/links")
    labels = kept_table(both.groupBy(F.col("a").alias("id")).agg(F.least(F.min("b"), F.col("id")).alias("component")), f"{folder}/labels-0")
    turn, changed = 0, not labels.isEmpty()
    while changed:
        turn += 1
        around = both.join(labels.withColumnRenamed("id", "b"), "b").groupBy(F.col("a").alias("id")).agg(F.min("component").alias("near"))
        least = labels.join(around, "id").select("id", F.least("component", "near").alias("component"), F.col("component").alias("before"))
        onward = labels.select(F.col("id").alias("component"), F.col("component").alias("onward"))
        new = kept_table(least.join(onward, "component").select("id", F.least("component", "onward").alias("component"), "before"),
                         f"{folder}/labels-{turn}")
        changed = not new.where("component != before").isEmpty()
        labels = new.drop("before")
    return labels
