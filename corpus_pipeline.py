"""From raw documents to packed training sequences.

``STAGES`` lists the steps in order. Each takes (spark, docs, base_dir) and returns a
DataFrame; all but the last return the columns of ``documents``. ``run`` writes the result
of each stage to the shared working folder and reads it back for the next.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from signalbox.llm import decontaminate, packing, quality, simhash, site_lines
from signalbox.llm.common import stored, table


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that the quality model, trained on the labelled ones, rejects."""
    return quality.keep_good(docs, table(spark, base_dir, "labels"))


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take lines that a source repeats on many of its documents out of their texts.

    Near copies of a document count once, so that the one kept of them later has its whole text.
    """
    return site_lines.drop_site_lines(docs, "source", max_ratio=SOURCE_RATIO, least_pages=SOURCE_LEAST_DOCUMENTS,
                                      near_copies=True)


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document of every group with nearly equal fingerprints."""
    return simhash.keep_one_of_each(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that contain a passage of the benchmark."""
    return decontaminate.remove_contaminated(docs, table(spark, base_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Tokenise what is left and pack it into sequences."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


# A source gathers many sites, so what one of them repeats is a small share of its documents.
SOURCE_RATIO = 0.02
SOURCE_LEAST_DOCUMENTS = 5

STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("near-duplicates", keep_one_near_duplicate),
    ("benchmark decontamination", drop_benchmark_documents),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table."""
    docs = table(spark, base_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, base_dir), name.replace(" ", "-"))
    return docs
