"""Groups of rows that are linked directly or through others."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def least_linked(links: DataFrame, stored: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """``node`` and ``least``, the smallest node that it is linked to, for every node of ``links`` (a, b).

    Each round a node takes the smallest label among its neighbours, and then that label's
    own label, so chains close in few rounds. ``stored`` writes a table to shared storage and
    reads it back, which ends its lineage; rounds go on until no label changes.
    """
    both = stored(links.select("a", "b").union(links.select("b", "a")).where("a is not null and b is not null").distinct(), "links")
    labels = stored(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("least")), "labels")
    while True:
        near = (both.join(labels, F.col("b") == F.col("node")).groupBy(F.col("a").alias("near"))
                .agg(F.min("least").alias("offered")))
        taken = labels.join(near, F.col("node") == F.col("near")).select("node", F.col("least").alias("before"), F.least("least", "offered").alias("now"))
        further = labels.select(F.col("node").alias("now"), F.col("least").alias("beyond"))
        moved = stored(taken.join(further, "now").select("node", "before", F.least("now", "beyond").alias("least")), "labels")
        labels = moved.select("node", "least")
        if moved.where("before <> least").isEmpty():
            return labels
