"""Corpus jobs over a folder of tables: one function per result, ``(spark, base_dir) -> DataFrame``.

``base_dir`` holds ``documents.parquet`` (doc_id, text, lang, source, n_chars) and, where a
job needs them, ``labels``, ``benchmark`` and ``pages``.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from signalbox.llm import (
    decontaminate, langid, line_rules, packing, quality, ranked_search, repeats, secret_scan, simhash, site_lines, toxicity,
)
from signalbox.llm.common import fold, stored, table
from signalbox.session import new_run_dir

POSITIVE_FROM = 0.7


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprint of every document and the smallest id of its near-duplicate group."""
    found = simhash.near_duplicates(table(spark, base_dir, "documents"))
    return found.select("doc_id", F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"), "component_id")


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality score of every document; one fold of four is held out of training."""
    docs, held_out = table(spark, base_dir, "documents"), fold(F.col("doc_id"), 4) == 2
    model = quality.train(docs, table(spark, base_dir, "labels").where(~held_out))
    scored = quality.add_quality(docs.select("doc_id", "text"), model, name="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= POSITIVE_FROM).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document; one fold of five is held out of training."""
    docs, held_out = table(spark, base_dir, "documents"), fold(F.col("doc_id"), 5) == 0
    counts = langid.train(docs.where(~held_out))
    found = langid.add_language(docs.select("doc_id", "text"), counts)
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", F.col("lang_score").alias("score"))


def benchmark_overlap(spark: SparkSession, base_dir: str) -> DataFrame:
    """For every document, how many of its words stand in benchmark passages, and in how many items'."""
    found = decontaminate.find_contamination(
        table(spark, base_dir, "documents").select("doc_id", "text"), table(spark, base_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("contaminated_by").cast("long").alias("n_items"),
                        F.sha2(F.array_join("contaminated_by", ","), 256).alias("items_sha256"),
                        (F.col("n_hit") > 0).alias("contaminated"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity score of every document; one fold of three is held out of training."""
    docs, held_out = table(spark, base_dir, "documents"), fold(F.col("doc_id"), 3) == 1
    model = toxicity.train(docs, table(spark, base_dir, "labels").where(~held_out))
    scored = toxicity.add_toxicity(docs.select("doc_id", "text"), model, name="score")
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= POSITIVE_FROM).cast("int").alias("predicted"))


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def _of_kinds(kinds: list[str]) -> Column:
    return F.filter("secrets", lambda s: s.kind.isin(kinds))


def secret_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in every document, through a new ledger in the shared working folder."""
    found = secret_scan.scan_history(table(spark, base_dir, "documents").select("doc_id", "text"),
                                 new_run_dir(spark, "secret-ledger"))
    base = secret_scan.KINDS[:3]
    return found.select(
        "doc_id", *[F.size(_of_kinds([k])).cast("long").alias(f"n_{k}") for k in base],
        F.sha2(_span_list(_of_kinds(base)), 256).alias("base_sha256"),
        _span_list(F.col("secrets")).alias("spans"))


def packed_sequences(spark: SparkSession, base_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document tokenised and packed into sequences of 2048 tokens.

    ``tokenizer_dir`` defaults to the environment variable ``TOKENIZER_DIR``.
    """
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack_documents(table(spark, base_dir, "documents"), file)


def pages_without_boilerplate(spark: SparkSession, base_dir: str) -> DataFrame:
    """Text of every web page without the lines that its site repeats, and how many lines went."""
    pages = table(spark, base_dir, "pages").select(
        "page_id", site_lines.host(F.col("url")).alias("host"), site_lines.html_lines(F.col("html")).alias("text"))
    pages = stored(pages, "page-texts")  # they are read several times, and parsing pages is the larger part of the work
    count = F.size(F.split("text", "\n"))
    kept = site_lines.drop_site_lines(pages.withColumn("n_lines", count), "host")
    return kept.withColumn("n_kept", F.when(F.col("text") == "", 0).otherwise(count))


def unrepeated_text(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document is left without passages that repeat anywhere in the corpus."""
    found = repeats.drop_repeats(table(spark, base_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def documents_by_line_rules(spark: SparkSession, base_dir: str) -> DataFrame:
    """Measures of every document's words and lines, and whether enough text is left without its faulty lines."""
    found = line_rules.clean_lines(table(spark, base_dir, "documents").select("doc_id", "text"))
    return found.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                        "kept", "chars_removed")


def documents_for_benchmark_items(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search.rank_documents(table(spark, base_dir, "documents"), table(spark, base_dir, "benchmark"))
