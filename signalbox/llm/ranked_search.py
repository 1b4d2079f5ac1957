"""Rank documents for text queries with whole-number impact scores, by best positions.

Documents are read once and reduced to postings of the terms that queries use. Each task
takes its postings in shards and orders every term's documents by impact. A query then
reads its lists at their first unseen places, looks each document found there up in all the
other lists, and keeps for every list the length of its beginning that has been seen
whole. No unread document can score more than the impacts at these places add up to, so the
query stops when that sum falls strictly below its k-th score. A task's earlier shards raise
that score for its later ones, and only the best k of each task and query are compared at
the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalbox.llm.common import raw_texts, slices, stored
from signalbox.llm.decontaminate import words

# Queries are taken in blocks of about this many characters, one pass over the documents each.
BLOCK_CHARS = 4_000_000
SHARD_POSTINGS = 2_000_000
FIRST_READ = 32


def weight(documents: int, holding: int) -> int:
    """How much a term counts that ``holding`` of all ``documents`` with terms hold."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def impacts(weights: np.ndarray, counts: np.ndarray, lengths: np.ndarray, documents: int, terms: int) -> np.ndarray:
    """What each posting adds to a score: rare terms, repeated ones and short documents count more."""
    length = 25 + 75 * lengths * documents // max(terms, 1)
    return weights * (1_000_000_000 * counts // (1000 * counts + 8 * length))


class Queries:
    """The distinct terms of some queries and, per query, its terms and how often it holds them."""

    def __init__(self, texts: list[bytes]):
        self.known: dict[bytes, int] = {}
        self.terms = []
        for text in texts:
            ids = np.array([self.known.setdefault(w, len(self.known)) for w in words(text)], np.int64)
            self.terms.append(np.unique(ids, return_counts=True))


class ImpactLists:
    """For every term the documents of one shard that hold it, highest impact first."""

    def __init__(self, terms: np.ndarray, docs: np.ndarray, impact: np.ndarray, n_docs: int, n_terms: int):
        by_term = np.argsort(terms, kind="stable")
        terms, self.docs, self.impact, self.n_docs = terms[by_term], docs[by_term], impact[by_term], n_docs
        self.keys = terms * n_docs + self.docs
        self.order = np.lexsort((-self.impact, terms))
        self.place = np.empty_like(self.order)
        self.place[self.order] = np.arange(len(terms))
        self.start = np.searchsorted(terms, np.arange(n_terms + 1))

    def best(self, terms: np.ndarray, repeats: np.ndarray, k: int, held: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Documents and scores that may be among the ``k`` best, where ``held`` has the scores found before."""
        filled = self.start[terms + 1] > self.start[terms]
        terms, repeats = terms[filled], repeats[filled]
        start, length = self.start[terms], self.start[terms + 1] - self.start[terms]
        first = np.cumsum(length) - length  # where a list begins in ``seen``
        seen, scored = np.zeros(length.sum(), bool), np.zeros(self.n_docs, bool)
        upto = np.zeros(len(terms), np.int64)
        found, scores, read, least = [], [], FIRST_READ, 0
        while (upto < length).any():
            places = [s + u + np.flatnonzero(~seen[f + u:f + min(u + read, n)])
                      for s, u, f, n in zip(start, upto, first, length)]
            new = self.docs[self.order[np.concatenate(places)]]
            new = np.unique(new[~scored[new]])
            scored[new] = True
            wanted = terms[:, None] * self.n_docs + new
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            hit = self.keys[at] == wanted
            seen[(self.place[at] + (first - start)[:, None])[hit]] = True
            found.append(new)
            scores.append(repeats @ np.where(hit, self.impact[at], 0))
            held = np.concatenate([held, scores[-1]])
            if len(held) >= k:
                held = np.partition(held, len(held) - k)[-k:]
                least = held.min()
            for i, (u, f, n) in enumerate(zip(upto, first, length)):
                unseen = np.flatnonzero(~seen[f + u:f + min(n, u + 2 * read)])
                upto[i] = u + unseen[0] if len(unseen) else min(n, u + 2 * read)
            last = self.impact[self.order[start + upto - 1]]
            if least > repeats @ np.where(upto < length, last, 0):
                break
            read *= 2
        if not found:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        found, scores = np.concatenate(found), np.concatenate(scores)
        good = scores >= max(least, 1)
        return found[good], scores[good]


def _postings(docs: DataFrame, known, id_col: str, text_col: str) -> DataFrame:
    """``doc``, ``n_terms`` and, for the terms in ``known``, arrays of their numbers and counts."""
    source = docs.select(F.col(f"`{text_col}`").alias("body"), F.col(f"`{id_col}`").alias("doc"))
    schema = T.StructType([source.schema["doc"], T.StructField("n_terms", T.LongType()),
                           T.StructField("terms", T.ArrayType(T.IntegerType())),
                           T.StructField("counts", T.ArrayType(T.IntegerType()))])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number = known.value.get
        for batch in batches:
            for part in slices(batch, 0):
                lengths, ends, terms, counts = [], [0], [], []
                for text in raw_texts(part.column(0)):
                    tokens = words(text)
                    ids, often = np.unique(np.array([i for i in map(number, tokens) if i is not None], np.int32),
                                           return_counts=True)
                    lengths.append(len(tokens))
                    terms.append(ids)
                    counts.append(often.astype(np.int32))
                    ends.append(ends[-1] + len(ids))
                lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(x)))
                         for x in (terms, counts)]
                yield pa.RecordBatch.from_arrays([part.column(1), pa.array(lengths, pa.int64()), *lists],
                                                 schema.fieldNames())

    return source.mapInArrow(run, schema)


def _best_of_tasks(postings: DataFrame, shared, k: int, shard_postings: int) -> DataFrame:
    """``query``, ``doc`` and ``score`` of the ``k`` best documents of each task for every query."""
    schema = T.StructType([T.StructField("query", T.LongType()), postings.schema["doc"],
                           T.StructField("score", T.LongType())])

    def order(pair: tuple) -> tuple:
        return -pair[0], pair[1] is None, pair[1]

    def search(held: list[pa.RecordBatch], best: list[list[tuple]]) -> None:
        queries, weights, documents, terms = shared.value
        shard = pa.Table.from_batches(held).combine_chunks()
        names, lengths = shard["doc"].to_pylist(), shard["n_terms"].to_numpy()
        per_doc = shard["terms"].combine_chunks()
        docs = np.repeat(np.arange(len(names)), np.asarray(per_doc.value_lengths()))
        ids = np.asarray(per_doc.flatten()).astype(np.int64)
        counts = np.asarray(shard["counts"].combine_chunks().flatten()).astype(np.int64)
        worth = impacts(weights[ids], counts, lengths[docs], documents, terms)
        lists = ImpactLists(ids, docs, worth, len(names), len(weights))
        for number, (query, repeats) in enumerate(queries):
            found, scores = lists.best(query, repeats, k, np.array([s for s, _ in best[number]], np.int64))
            pairs = best[number] + [(s, names[d]) for s, d in zip(scores.tolist(), found.tolist())]
            best[number] = sorted(pairs, key=order)[:k]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [[] for _ in shared.value[0]]
        held, size, kind = [], 0, None
        for batch in batches:
            kind = batch.schema.field("doc").type
            held.append(batch)
            size += len(batch.column(2).flatten())
            if size >= shard_postings:
                search(held, best)
                held, size = [], 0
        if size:
            search(held, best)
        rows = [(number, doc, score) for number, pairs in enumerate(best) for score, doc in pairs]
        if rows:
            made = zip(*rows)
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(made, (pa.int64(), kind, pa.int64()))], schema.fieldNames())

    return postings.mapInArrow(run, schema)


def _query_blocks(queries: DataFrame, id_col: str, text_col: str, block_chars: int) -> Iterator[list[tuple]]:
    """Ids and texts of the distinct queries, in blocks of about ``block_chars`` characters."""
    held, size = [], 0
    rows = queries.where(F.col(text_col).isNotNull()).select(id_col, text_col).distinct()
    for name, text in rows.toLocalIterator():
        held.append((name, text.encode()))
        size += len(text)
        if size >= block_chars:
            yield held
            held, size = [], 0
    if held:
        yield held


def rank_documents(docs: DataFrame, queries: DataFrame, k: int = 10, doc_id: str = "doc_id", query_id: str = "item_id",
                   text_col: str = "text", block_chars: int = BLOCK_CHARS,
                   shard_postings: int = SHARD_POSTINGS) -> DataFrame:
    """``query_id``, ``rank``, ``doc_id`` and ``score`` of the ``k`` best documents of every query.

    Terms are runs of letters and digits, with A-Z lower-cased. Equal scores are ranked by
    ascending document id, NULL ids last. Documents that share no term with a query, or only
    terms that nearly all documents hold, score 0 and are not returned; NULL and empty texts
    have no terms. Repeated documents are ranked one by one, repeated queries once; a query
    id with several texts is ranked for each text. Other columns are ignored.
    """
    spark = docs.sparkSession
    names = [queries.schema[query_id], T.StructField("query", T.LongType())]
    out = None
    for block in _query_blocks(queries, query_id, text_col, block_chars):
        asked = Queries([text for _, text in block])
        postings = stored(_postings(docs, spark.sparkContext.broadcast(asked.known), doc_id, text_col), "postings")
        documents, terms = postings.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
        weights = np.zeros(len(asked.known), np.int64)
        # One row per term of the block.
        for term, holding in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
            weights[term] = weight(documents, holding)
        shared = spark.sparkContext.broadcast((asked.terms, weights, documents, terms))
        best = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc"))
        ranked = (_best_of_tasks(postings, shared, k, shard_postings)
                  .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))
        ids = spark.createDataFrame([(name, number) for number, (name, _) in enumerate(block)], T.StructType(names))
        found = ranked.join(ids, "query").select(query_id, "rank", F.col("doc").alias(doc_id), "score")
        out = found if out is None else out.unionByName(found)
    if out is None:
        return spark.createDataFrame([], T.StructType([
            names[0], T.StructField("rank", T.IntegerType()), docs.schema[doc_id], T.StructField("score", T.LongType())]))
    return out
