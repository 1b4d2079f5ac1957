"""Connected groups of a graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from signalbox.llm.common import stored


def _star(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Point neighbours at the smallest node around them.

    With ``larger_only`` each node moves its larger neighbours (edges in both directions);
    otherwise each node moves itself and its smaller neighbours.
    """
    if larger_only:
        edges = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = edges.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
    moved = edges.join(least, "a")
    if larger_only:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
    return moved.where("a <> b").distinct()


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of the edges (a, b).

    Alternates large-star and small-star steps until every node points at the smallest of
    its group. Each step joins and aggregates by node, and its result is written to the
    shared folder. Loops (a = b) and NULL ends are ignored.
    """
    now = stored(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                 .distinct(), "edges")
    before = None
    while True:
        seen = now.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
        if seen == before or not seen[0]:
            return now.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                now.select("b", "b").distinct())
        before = seen
        now = stored(_star(_star(now, True), False), "edges")
