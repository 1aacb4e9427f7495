"""Connected components of a link table by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lathe.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """``node, label`` for every end of ``links`` (``a, b``: long); the label is the component's smallest node.

    Each pass gives a node the smallest label among its neighbours and then that label's own label, so the
    number of passes grows with the logarithm of a chain's length.  Sums and minima combine before the shuffle,
    so a node with very many links is no hot spot.
    """
    edges = stored(links.select("a", "b").union(links.select("b", "a")).distinct(), "edges")
    labels = stored(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("label")), "labels")
    while True:
        near = (edges.join(labels.select(F.col("node").alias("b"), "label"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        lower = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("via"))
        ahead = labels.select(F.col("node").alias("via"), F.col("label").alias("next"))
        step = stored(lower.join(ahead, "via").select("node", F.least("via", "next").alias("label"), "old"), "labels")
        labels = step.select("node", "label")
        if step.where("label != old").isEmpty():
            return labels
