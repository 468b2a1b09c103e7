"""Groups of nodes that links hold together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barflow.session import checkpointed


#: Rows of links in a partition, and the most links whose labels are broadcast: some 10 MB.
PART_LINKS, FEW_LINKS = 50_000, 400_000


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b): each ``node`` in one, with the smallest node of its group as ``component``.

    Each round a node takes the smallest label among its neighbours' and then the
    label of that label, so the number of rounds grows with the logarithm of the
    longest chain. Every round is checkpointed. The labels of few links are broadcast,
    which leaves one small shuffle a round; those of many are shuffled.
    """
    both = checkpointed(links.select("a", "b").union(links.select("b", "a")).union(links.select("a", "a")).union(
        links.select("b", "b")).distinct())
    n = both.count()
    few = n <= FEW_LINKS
    sized = lambda df: df.coalesce(1 + n // PART_LINKS) if few else df
    lookup = F.broadcast if few else lambda df: df
    both = sized(both)
    labels = checkpointed(sized(both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("component"))))
    while True:
        near = both.join(lookup(labels), F.col("b") == F.col("node")).groupBy("a").agg(
            F.min("component").alias("component"))
        further = labels.select(F.col("node").alias("component"), F.col("component").alias("further"))
        before = labels.select(F.col("node").alias("a"), F.col("component").alias("before"))
        moved = checkpointed(sized(near.join(lookup(further), "component").join(lookup(before), "a").select(
            F.col("a").alias("node"), F.least("component", "further").alias("component"), "before")))
        labels = moved.select("node", "component")
        if moved.where("component <> before").isEmpty():
            return labels
