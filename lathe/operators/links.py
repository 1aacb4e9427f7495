"""Connected groups of a link table by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lathe.session import stored


def linked_groups(links: DataFrame) -> DataFrame:
    """``node, group`` for every end of ``links`` (``a, b``: any orderable type); a group is named by its smallest node.

    Each pass gives a node the smallest name among its neighbours and then that node's own name, so the number of
    passes grows with the logarithm of a chain's length.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "edges")
    groups = stored(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("group")), "groups")
    while True:
        near = (edges.join(groups.select(F.col("node").alias("b"), "group"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("group").alias("near")))
        lower = groups.join(near, "node").select("node", F.col("group").alias("old"), F.least("group", "near").alias("via"))
        ahead = groups.select(F.col("node").alias("via"), F.col("group").alias("next"))
        step = stored(lower.join(ahead, "via").select("node", F.least("via", "next").alias("group"), "old"), "groups")
        groups = step.select("node", "group")
        if step.where("group != old").isEmpty():
            return groups
