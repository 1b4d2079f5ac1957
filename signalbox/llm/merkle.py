"""A manifest of a dataset as a Merkle tree, with proofs that single rows belong to it.

Every row is a leaf: the SHA-256 of its columns. Leaves of one part of the dataset (such as
a source) stand in order; runs of three digests are hashed into one until a single one, the
part's root, is left, and the roots of all parts are hashed the same way into the root of
the dataset. The manifest stores what each digest was made of, as digest-to-children records.

A proof is found by going down: from the root, the digits of a leaf's rank choose the child
to follow, the other children are collected, and the collected levels are turned round in
the end. Records are cut into blocks of eight levels. A block is built and walked in one
task, and all leaves of a block share the way that leads to it, so a part of any size is
spread over many tasks and its upper levels are walked once per block.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from signalbox.llm.common import stored

RUN = 3
LEVELS = 8

PROOF = "array<struct<before:string,after:string>>"
_RECORD = "part string, block long, digest string, children array<string>, height int, total long"


def digest_of(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def row_digest(*columns: Column | str) -> Column:
    """SHA-256 of a row's values, each as its length in bytes, a colon and its text; NULL as a dash."""
    texts = [(F.col(c) if isinstance(c, str) else c).cast("string") for c in columns]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-"))
                             for t in texts]), 256)


def fold(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda below, level: F.sha2(F.concat(level.before, below, level.after), 256))


def proof_text(proof: Column) -> Column:
    """All digests of a proof in order, as one text."""
    return F.array_join(F.transform(proof, lambda level: F.concat(level.before, level.after)), "")


def _ranked(rows: DataFrame, order: Sequence[str]) -> DataFrame:
    """``rows`` with their ``rank`` in their part from 0, and the part's ``total``.

    Rows are dealt out by ranges of (part, order), numbered inside each range, and moved up by
    the sizes of the part's earlier ranges, so that a large part is spread over many tasks.
    """
    dealt = stored(rows.repartitionByRange("part", *order).withColumn("slice", F.spark_partition_id()), "ranges")
    inside = Window.partitionBy("part", "slice").orderBy(*order)
    sizes = dealt.groupBy("part", "slice").agg(F.count("*").alias("size"))
    whole = Window.partitionBy("part")
    before = sizes.select("part", "slice", F.sum("size").over(whole).alias("total"),
                          (F.sum("size").over(whole.orderBy("slice")) - F.col("size")).alias("before"))
    return (dealt.withColumn("inside", F.row_number().over(inside) - 1).join(before, ["part", "slice"])
            .withColumn("rank", F.col("before") + F.col("inside")).drop("slice", "before", "inside"))


def _build_block(rows: pa.Table, levels: int) -> pa.Table:
    """Records of one block; that of its highest digest has the block's height."""
    rows = rows.sort_by("rank")
    part, block, total = (rows[c][0].as_py() for c in ("part", "block", "total"))
    now, made, height = rows["digest"].to_pylist(), {}, 0
    while len(now) > 1 or (total > RUN ** levels and height < levels):
        runs = [now[at:at + RUN] for at in range(0, len(now), RUN)]
        now = [digest_of(*run) for run in runs]
        made.update(zip(now, runs))
        height += 1
    made.setdefault(now[0], [])
    n = len(made)
    return pa.table([
        pa.array([part] * n, pa.string()), pa.array([block] * n, pa.int64()), pa.array(list(made), pa.string()),
        pa.array(list(made.values()), pa.list_(pa.string())),
        pa.array([height if d == now[0] else None for d in made], pa.int32()),
        pa.array([total] * n)], ["part", "block", "digest", "children", "height", "total"])


def _walk(records: pa.Table, asked: pa.Table) -> pa.Table:
    """``asked`` with the way down to each of its ranks, highest level first."""
    children = dict(zip(records["digest"].to_pylist(), records["children"].to_pylist()))
    top = next((r for r in records.select(["digest", "height", "above"]).to_pylist() if r["height"] is not None), None)
    ways = []
    for rank in asked["rank"].to_pylist():
        at, way = top["digest"], list(top["above"])
        for level in reversed(range(top["height"])):
            run, digit = children[at], rank // RUN ** level % RUN
            way.append({"before": "".join(run[:digit]), "after": "".join(run[digit + 1:])})
            at = run[digit]
        ways.append(way)
    kind = pa.list_(pa.struct([("before", pa.string()), ("after", pa.string())]))
    return asked.append_column("way", pa.array(ways, kind))


class Tree:
    """Stored records of the trees over the parts of one table, a folder for every stage of ``levels`` levels."""

    def __init__(self, spark: SparkSession, path: str, levels: int):
        self.spark, self.path, self.levels = spark, path, levels
        self.block, self.n_stages = RUN ** levels, 0

    @classmethod
    def write(cls, leaves: DataFrame, path: str, levels: int) -> Tree:
        """Build the trees over ``leaves`` (part, rank, total, digest)."""
        tree = cls(leaves.sparkSession, path, levels)
        largest = leaves.agg(F.max("total")).first()[0] or 0
        below = leaves.select("part", "rank", "total", "digest")

        def build(rows: pa.Table) -> pa.Table:
            return _build_block(rows, levels)

        while largest:
            blocks = below.withColumn("block", F.floor(F.col("rank") / tree.block)).groupBy("part", "block")
            blocks.applyInArrow(build, _RECORD).write.mode("overwrite").parquet(f"{path}/{tree.n_stages}")
            tree.n_stages += 1
            largest = 0 if largest <= tree.block else -(-largest // tree.block)
            below = tree._lower_tops(tree.n_stages - 1)
        return tree

    def records(self, stage: int) -> DataFrame:
        return self.spark.read.schema(_RECORD).parquet(f"{self.path}/{stage}")

    def _lower_tops(self, stage: int) -> DataFrame:
        """The highest digest of every block that has others beside it, as leaves of the next stage."""
        return self.records(stage).where((F.col("height").isNotNull()) & (F.col("total") > self.block)).select(
            "part", F.col("block").alias("rank"), F.ceil(F.col("total") / self.block).alias("total"), "digest")

    def roots(self) -> DataFrame:
        """``part`` and ``digest`` of the root of every part."""
        found = [self.records(stage).where((F.col("height").isNotNull()) & (F.col("total") <= self.block)).select("part", "digest")
                 for stage in range(self.n_stages)]
        return reduce(DataFrame.unionByName, found)

    def ways(self, asked: DataFrame, above: DataFrame) -> DataFrame:
        """``asked`` (part, rank and any others) with ``way``: the levels from the top down to each rank.

        ``above`` (part, above) has the levels over the root of every part.
        """
        reached = None
        for stage in reversed(range(self.n_stages)):
            records = self.records(stage)
            tops = records.where("height is not null")
            starts = tops.where(F.col("total") <= self.block).join(above, "part")
            if reached is not None:
                starts = starts.unionByName(tops.where(F.col("total") > self.block).join(reached, ["part", "block"]))
            whole = starts.unionByName(records.where("height is null"), allowMissingColumns=True)
            wanted = self._lower_tops(stage - 1).select("part", "rank") if stage else asked
            wanted = wanted.withColumn("block", F.floor(F.col("rank") / self.block))
            schema = wanted.withColumn("way", F.lit(None).cast(PROOF)).schema
            found = (whole.groupBy("part", "block").cogroup(wanted.groupBy("part", "block")).applyInArrow(_walk, schema)
                     .drop("block"))
            if not stage:
                return found
            reached = found.select("part", F.col("rank").alias("block"), F.col("way").alias("above"))
        return asked.withColumn("way", F.lit(None).cast(PROOF))


def _part(column: Column) -> Column:
    # Sorts like the column's text, NULL first, and is never NULL itself.
    return F.coalesce(F.concat(F.lit("="), column.cast("string")), F.lit(""))


def with_proofs(rows: DataFrame, path: str, leaf: str = "leaf", part: str = "source", order: str = "doc_id",
                levels: int = LEVELS) -> DataFrame:
    """Write the manifest of ``rows`` to ``path`` and return them with ``subroot``, ``root`` and ``proof``.

    ``leaf`` holds the rows' digests. Leaves of a part stand in order of ``order``, NULL first,
    then by digest. ``proof`` has one entry per level, from the leaf up to the root: the
    digests that stand before and after in its run. A dataset of one row has an empty proof
    and its leaf as root. Repeated rows are leaves of their own. Every row is returned once
    with all its columns; those named like the new ones are replaced. No rows give no rows.
    """
    spark, names = rows.sparkSession, [c for c in rows.columns if c.lower() not in ("subroot", "root", "proof")]
    plain = rows.select(F.struct(*[F.col(f"`{c}`") for c in names]).alias("row"), _part(F.col(part)).alias("part"),
                        F.col(order).alias("at"), F.col(leaf).alias("digest"),
                        F.monotonically_increasing_id().alias("number"))
    leaves = stored(_ranked(stored(plain, "leaves"), ["at", "digest", "number"]), "ranked-leaves")
    lower = Tree.write(leaves, f"{path}/rows", levels)
    parts = lower.roots() if lower.n_stages else leaves.select("part", "digest")
    parts = stored(_ranked(parts.select(F.lit("").alias("part"), F.col("part").alias("name"), "digest"), ["name"]), "parts")
    upper = Tree.write(parts, f"{path}/parts", levels)
    top = spark.createDataFrame([("", [])], f"part string, above {PROOF}")
    reached = upper.ways(parts, top).select(F.col("name").alias("part"), F.col("digest").alias("subroot"),
                                            F.col("way").alias("above"))
    reached = stored(reached, "part-ways")
    root = fold(F.col("subroot"), F.reverse("above"))
    roots = reached.select("part", "subroot", root.alias("root"))
    found = lower.ways(leaves.select("part", "rank", "row"), reached.select("part", "above"))
    return found.join(roots, "part").select("row.*", "subroot", "root", F.reverse("way").alias("proof"))
