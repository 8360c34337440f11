"""Connected components of links between ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stratum.llm.tables import saved


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each linked id can reach: columns node and component.

    links: columns a and b. Each round points every node at the smallest id among its neighbours'
    and then at that id's own target, so the rounds grow with the logarithm of a chain's length.
    Rounds are written to the shared folder. Only minimums are taken, so a node with very many
    links is no burden to one task.
    """
    both = links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).where("a <> b").distinct()
    edges = saved(both, "links")
    found = saved(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("component")), "components")
    while True:
        targets = found.select(F.col("node").alias("b"), F.col("component").alias("there"))
        offered = edges.join(targets, "b").groupBy(F.col("a").alias("node")).agg(F.min("there").alias("offer"))
        nearer = found.join(offered, "node").select("node", F.least("component", "offer").alias("near"), F.col("component").alias("old"))
        # Besides the node itself, tell its old target of the smaller id: whole trees then merge at once.
        told = nearer.where("near < old").groupBy(F.col("old").alias("node")).agg(F.min("near").alias("told"))
        nearer = saved(nearer.join(told, "node", "left").select("node", F.least("near", "told").alias("near"), "old"), "components")
        jump = nearer.select(F.col("node").alias("near"), F.col("near").alias("target"))
        moved = saved(nearer.join(jump, "near").select("node", F.col("target").alias("component"), "old"), "components")
        found = moved.select("node", "component")
        if moved.where("component <> old").isEmpty():
            return found
