"""Find and remove documents that contain passages of a benchmark.

Documents are read in shards. Each shard gets a suffix array over its words, restricted
to the suffixes that can start a benchmark window at all, and every benchmark suffix is
looked up in it by binary search. Neighbouring hits are joined into the longest verbatim
matches, with their places in the document and in the benchmark item.

The benchmark is streamed to the driver in blocks of bounded size, and each block is
broadcast in turn; a benchmark of any size is handled, one pass over the documents per
block.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalbox.llm.common import add_text_columns, free_name, raw_texts, stored

WINDOW = 10
BLOCK_CHARS = 4_000_000

# Lower-cases A-Z, keeps a-z, 0-9 and every non-ASCII byte, and makes the rest spaces.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32
              for b in range(256))

MATCH = T.StructType([
    T.StructField("item_id", T.StringType()), T.StructField("doc_word", T.LongType()),
    T.StructField("item_word", T.LongType()), T.StructField("n_words", T.LongType())])


def words(text: bytes | None) -> list[bytes]:
    """Lower-cased runs of ASCII letters, digits and non-ASCII characters."""
    return text.translate(_FOLD).split() if text else []


class BenchmarkBlock:
    """The suffixes of some benchmark items, one group per window length.

    An item shorter than the window is one window of its own length.
    """

    def __init__(self, items: list[tuple[str, bytes]], window: int = WINDOW):
        self.items = [item for item, _ in items]
        self.ids: dict[bytes, int] = {}
        starts = defaultdict(list)
        for number, (_, text) in enumerate(items):
            ids = [self.ids.setdefault(w, len(self.ids) + 1) for w in words(text)]
            length = min(window, len(ids))
            for at in range(len(ids) - length + 1 if ids else 0):
                starts[length].append((ids[at:at + length], number, at))
        self.groups = {}
        for length, found in starts.items():
            keys = _keys(np.array([x[0] for x in found]), length)
            order = np.argsort(keys, kind="stable")
            distinct, first = np.unique(keys[order], return_index=True)
            opens = np.zeros(len(self.ids) + 1, bool)
            opens[[x[0][0] for x in found]] = True
            self.groups[length] = (distinct, np.append(first, len(order)), opens,
                                   np.array([x[1] for x in found])[order], np.array([x[2] for x in found])[order])

    def matches(self, docs: list[list[bytes]]) -> list[list[tuple[str, int, int, int]]]:
        """Longest verbatim matches of each document: (item, word in document, word in item, words)."""
        lengths = np.fromiter(map(len, docs), np.int64, len(docs))
        begins = np.concatenate([[0], np.cumsum(lengths + 1)])
        shard = np.zeros(begins[-1], np.int32)  # 0: a word of no item, or the end of a document
        for begin, doc in zip(begins.tolist(), docs):
            shard[begin:begin + len(doc)] = np.fromiter(map(self.ids.get, doc, repeat(0)), np.int32, len(doc))
        ends = np.where(shard == 0, np.arange(len(shard)), len(shard))
        run = np.minimum.accumulate(ends[::-1])[::-1] - np.arange(len(shard))
        found = [self._search(shard, run, length) for length in self.groups]
        place, item, at, length = (np.concatenate(x) for x in zip(*found)) if found else [np.zeros(0, int)] * 4
        result: list[list] = [[] for _ in docs]
        if len(place):
            doc = np.searchsorted(begins, place, "right") - 1
            order = np.lexsort((place, place - at, item, doc))
            place, item, at, length, doc = (x[order] for x in (place, item, at, length, doc))
            new = np.ones(len(place), bool)
            new[1:] = ((np.diff(doc) != 0) | (np.diff(item) != 0) | (np.diff(place - at) != 0)
                       | (np.diff(place) > length[:-1]))
            first = np.flatnonzero(new)
            last = np.append(first[1:], len(place)) - 1
            for a, b in zip(first.tolist(), last.tolist()):
                result[doc[a]].append((self.items[item[a]], int(place[a] - begins[doc[a]]), int(at[a]),
                                       int(place[b] - place[a] + length[b])))
        return result

    def _search(self, shard: np.ndarray, run: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
        """Binary-search the block's suffixes in the shard's suffix array, compared over ``length`` words."""
        distinct, first, opens, items, places = self.groups[length]
        starts = np.flatnonzero((run >= length) & opens[shard])
        if not len(starts):
            return (np.zeros(0, int),) * 4
        keys = _keys(np.lib.stride_tricks.sliding_window_view(shard, length)[starts], length)
        suffixes = np.argsort(keys, kind="stable")
        keys = keys[suffixes]
        low, high = np.searchsorted(keys, distinct, "left"), np.searchsorted(keys, distinct, "right")
        hit = np.flatnonzero(high > low)
        pairs = [np.zeros((2, 0), int)]
        for window in hit.tolist():
            where = starts[suffixes[low[window]:high[window]]]
            which = np.arange(first[window], first[window + 1])
            pairs.append(np.stack([np.repeat(where, len(which)), np.tile(which, len(where))]))
        where, which = np.concatenate(pairs, axis=1)
        return where, items[which], places[which], np.full(len(where), length)


def _keys(ids: np.ndarray, length: int) -> np.ndarray:
    """Word ids of each window as one byte string, so that windows sort word by word."""
    return np.ascontiguousarray(ids.astype(">u4")).view(f"S{4 * length}").ravel()


def benchmark_blocks(benchmark: DataFrame, window: int, block_chars: int,
                     id_col: str = "item_id", text_col: str = "text") -> Iterator[BenchmarkBlock]:
    """The benchmark in blocks of about ``block_chars`` characters; at least one block."""
    held, size, made = [], 0, False
    rows = benchmark.where(F.col(text_col).isNotNull()).select(
        F.coalesce(F.col(id_col).cast("string"), F.lit("")), F.col(text_col))
    for item, text in rows.toLocalIterator():
        held.append((item, text.encode()))
        size += len(text)
        if size >= block_chars:
            yield BenchmarkBlock(held, window)
            held, size, made = [], 0, True
    if held or not made:
        yield BenchmarkBlock(held, window)


def covered_words(matches: Column) -> Column:
    """How many document words lie in at least one match."""
    start = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("upto"))
    spans = F.array_sort(F.transform(matches, lambda m: F.struct(
        m.doc_word.alias("a"), (m.doc_word + m.n_words).alias("b"))))
    return F.aggregate(
        spans, start,
        lambda seen, s: F.struct(
            (seen.n + F.greatest(F.lit(0).cast("long"), s.b - F.greatest(seen.upto, s.a))).alias("n"),
            F.greatest(seen.upto, s.b).alias("upto")),
        lambda seen: seen.n)


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW,
                       text_col: str = "text", block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with ``n_words``, ``n_hit``, ``contaminated_by`` and ``matches``.

    A word is hit when it lies in a run of ``window`` words that also stands in a benchmark
    item. ``contaminated_by`` holds the distinct ids of those items as sorted text;
    ``matches`` holds the longest verbatim matches. NULL and empty texts have no words and
    no hits; an empty benchmark hits nothing; benchmark rows with a NULL id count under the
    empty id. Existing columns of these names are replaced. Every row is returned once,
    repeated rows included.
    """
    earlier = free_name(docs, "earlier_matches")
    for number, block in enumerate(benchmark_blocks(benchmark, window, block_chars)):
        shared = docs.sparkSession.sparkContext.broadcast(block)

        def scan(texts: pa.Array, shared=shared) -> list[pa.Array]:
            tokens = [words(t) for t in raw_texts(texts)]
            return [pa.array(map(len, tokens), pa.int64()),
                    pa.array([[dict(zip(MATCH.fieldNames(), m)) for m in found]
                              for found in shared.value.matches(tokens)],
                             pa.list_(pa.struct([("item_id", pa.string()), ("doc_word", pa.int64()),
                                                 ("item_word", pa.int64()), ("n_words", pa.int64())])))]

        if number:
            docs = stored(docs.withColumnRenamed("matches", earlier), "benchmark-block")
        docs = add_text_columns(docs, text_col, [
            T.StructField("n_words", T.LongType()), T.StructField("matches", T.ArrayType(MATCH))], scan)
        if number:
            docs = docs.withColumn("matches", F.concat(earlier, "matches")).drop(earlier)
    return (docs.withColumn("n_hit", covered_words(F.col("matches")))
            .withColumn("contaminated_by", F.array_sort(F.array_distinct(F.col("matches.item_id")))))


def remove_contaminated(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The documents that share no window with the benchmark, with their own columns."""
    names = docs.columns
    plain = docs.toDF(*[f"c{i}" for i in range(len(names))])
    text = f"c{[n.lower() for n in names].index('text')}"
    found = find_contamination(plain, benchmark, window, text)
    return found.where(F.col("n_hit") == 0).select(*[F.col(f"c{i}").alias(n) for i, n in enumerate(names)])
