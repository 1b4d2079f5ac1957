"""Secret scans over a history of texts, with a ledger of what was scanned already.

Every version of a text is addressed by its SHA-256, so a text that stands under many
paths or comes back later is one blob. The ledger holds one row per blob and rule version
that was scanned, with the spans found. A run scans only the pairs that the ledger lacks,
appends them, and joins the findings back to every path that holds the blob.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# name: version, words of which a text must hold one (lower case; none: any text), pattern,
# group whose length counts, shortest length. The order is the order of kinds in results.
RULES = {
    "assign": (1, ("password", "passwd", "secret", "token", "apikey", "api_key"), re.compile(
        r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        re.IGNORECASE | re.ASCII), 2, 8),
    "access": (1, ("akia",), re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (1, (), re.compile(r"[0-9a-f]{32,}"), 0, 32),
    "private_key": (1, ("-----begin",), re.compile(r"-----BEGIN [A-Z ]*PRIVATE KEY-----"), 0, 1),
    "web_token": (1, ("eyj",), re.compile(r"eyJ[\w-]+\.[\w-]+\.[\w-]+", re.ASCII), 0, 40),
    "hub_token": (1, ("ghp_", "gho_", "ghs_"), re.compile(r"gh[pos]_[A-Za-z0-9]+"), 0, 40),
}
KINDS = list(RULES)

LEDGER = "blob string, rule string, version int, spans array<struct<start:long,`end`:long>>"


def find(text: str, rule: str) -> list[tuple[int, int]]:
    """Leftmost non-overlapping matches of a rule, as code-point spans; too short ones are dropped."""
    _, needs, pattern, group, least = RULES[rule]
    if needs:
        lower = text.lower()
        if not any(word in lower for word in needs):
            return []
    return [m.span() for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]


def blob_id(text: Column) -> Column:
    """Content address of a text; NULL counts as empty."""
    return F.sha2(F.coalesce(text, F.lit("")), 256)


def scan_unseen(texts: DataFrame, ledger: DataFrame, text_col: str = "text", rules: Iterable[str] = KINDS) -> DataFrame:
    """Ledger rows for the blobs of ``texts`` and current rule versions that ``ledger`` lacks."""
    current = F.array(*[F.struct(F.lit(r).alias("rule"), F.lit(RULES[r][0]).alias("version")) for r in rules])
    seen = ledger.groupBy("blob").agg(F.collect_set(F.struct("rule", "version")).alias("seen"))
    blobs = (texts.select(blob_id(F.col(text_col)).alias("blob"), F.coalesce(F.col(text_col), F.lit("")).alias("body"))
             .groupBy("blob").agg(F.first("body").alias("body")))
    todo = (blobs.join(seen, "blob", "left")
            .select("blob", "body", F.array_except(current, F.coalesce("seen", F.array().cast(
                "array<struct<rule:string,version:int>>"))).alias("todo"))
            .where(F.size("todo") > 0).select("blob", "body", "todo.rule", "todo.version"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            rows = []
            for blob, body, names, versions in zip(*(c.to_pylist() for c in batch.columns)):
                rows += [(blob, r, v, [{"start": a, "end": b} for a, b in find(body, r)]) for r, v in zip(names, versions)]
            made = zip(*rows) if rows else [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(made, (pa.string(), pa.string(), pa.int32(), span))],
                ["blob", "rule", "version", "spans"])

    return todo.mapInArrow(run, LEDGER)


def read_ledger(spark: SparkSession, path: str) -> DataFrame:
    """The ledger at ``path``; empty where none was written yet."""
    try:
        return spark.read.schema(LEDGER).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def scan_history(versions: DataFrame, ledger_path: str, text_col: str = "text") -> DataFrame:
    """Bring the ledger up to date with ``versions`` and return them with their ``secrets``.

    Each input row is returned once, without its text, with the sorted spans of all current
    rules as structs (start, kind_order, end, kind). NULL texts count as empty. A run that
    stops half-way leaves the ledger as it was; one that is repeated scans nothing twice.
    """
    spark = versions.sparkSession
    scan_unseen(versions, read_ledger(spark, ledger_path), text_col).write.mode("append").parquet(ledger_path)
    order = F.create_map(*[F.lit(x) for i, k in enumerate(KINDS) for x in (k, i)])
    now = F.create_map(*[F.lit(x) for k in KINDS for x in (k, RULES[k][0])])
    found = (read_ledger(spark, ledger_path).where((F.col("version") == now[F.col("rule")]) & (F.size("spans") > 0))
             .select("blob", "rule", F.explode("spans").alias("span")).distinct()
             .groupBy("blob").agg(F.array_sort(F.collect_list(F.struct(
                 F.col("span.start").alias("start"), order[F.col("rule")].alias("kind_order"),
                 F.col("span.end").alias("end"), F.col("rule").alias("kind")))).alias("secrets")))
    none = F.array().cast("array<struct<start:long,kind_order:int,`end`:long,kind:string>>")
    keyed = versions.drop("secrets", "blob").withColumn("blob", blob_id(F.col(text_col))).drop(text_col)
    return keyed.join(found, "blob", "left").withColumn("secrets", F.coalesce("secrets", none))
