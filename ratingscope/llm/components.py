"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratingscope.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``label`` (the smallest node of its component) for links ``a``, ``b``.

    A node's smaller neighbours are first tied to the smallest of them instead of
    to the node, so that a large group with many links keeps about one per node.
    Then every node takes the smallest label among its neighbours and that
    label's own label, which halves long chains, until nothing changes.  Each
    round is written to shared storage, so that plans stay short.
    """
    down = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    down = down.join(down.groupBy("a").agg(F.min("b").alias("low")), "a")
    links = down.select("a", F.col("low").alias("b")).union(down.filter("b <> low").select("b", "low")).distinct()
    both = stored(links.union(links.select("b", "a")), "links")
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("a"), F.min("b")).alias("label"))
    while True:
        near = (both.join(labels.select(F.col("node").alias("b"), "label"), "b")
                .groupBy(F.col("a").alias("node")).agg(F.min("label").alias("near")))
        lower = labels.join(near, "node").select("node", F.col("label").alias("old"), F.least("label", "near").alias("via"))
        up = labels.select(F.col("node").alias("via"), "label")
        found = stored(lower.join(up, "via").select("node", "old", "label"), "labels")
        labels = found.select("node", "label")
        if found.filter("old <> label").isEmpty():
            return labels
