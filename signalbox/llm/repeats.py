"""Remove passages that stand in more than one place of a corpus, byte for byte.

A byte goes when it lies in a string of ``LENGTH`` bytes that also starts anywhere else.
Comparing every such string with every other is avoided in three steps:

1. Each string has an anchor: its piece of ``PIECE`` bytes with the smallest hash. Equal
   strings have equal anchors, and neighbouring strings mostly share one, so there are few.
   Anchor pieces are counted over the corpus; those seen once cannot belong to a repeat.
2. For the others, the surrounding bytes that cover all strings of the anchor (its context)
   are gathered and counted. A context seen twice is repeated as a whole.
3. Only where one anchor piece has several contexts are single strings hashed and counted.

All counting is keyed by content and aggregates before it shuffles, so a passage that a
third of all documents hold costs no more than a rare one.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalbox.llm.common import free_name, raw_texts, slices, stored

LENGTH = 200
PIECE = 56
# Size of the bit table that tells tasks which anchor pieces may be repeated. It is fixed:
# with more repeated pieces than bits, more contexts are gathered than needed, none fewer.
FILTER_BITS = 27
# An anchor piece with more contexts than this is not compared within one task.
CROWDED = 40_000
# Contexts that a task hashes together.
TOGETHER = 2000

_BYTES = np.random.default_rng(20).integers(0, 2 ** 64, 256, np.uint64, endpoint=False) | np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


def _rolling(data: np.ndarray, length: int, base: int = _BASE) -> np.ndarray:
    """Hash of every substring of ``length`` bytes, by joining hashes of powers of two."""
    power, size, result, done = _BYTES[data], 1, None, 0
    while True:
        if length & size:
            if result is None:
                result = power
            else:
                n = len(power) - done
                shift = np.uint64(pow(base, size, 1 << 64))
                result = result[:n] * shift + power[done:done + n]
            done += size
        if done == length:
            return result
        shift = np.uint64(pow(base, size, 1 << 64))
        power = power[:-size] * shift + power[size:]
        size *= 2


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def anchors(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each anchor piece, and the first and last start of the strings that have this anchor."""
    none = np.zeros(0, np.int64)
    if len(text) < LENGTH:
        return none, none, none
    hashes = _mixed(_rolling(np.frombuffer(text, np.uint8), PIECE))
    width = LENGTH - PIECE + 1
    low, at, size = hashes, np.arange(len(hashes)), 1
    while size < width:  # smallest of the next ``size`` pieces, leftmost first
        step = min(size, width - size)
        n = len(low) - step
        other = low[step:] < low[:n]
        low, at = np.where(other, low[step:], low[:n]), np.where(other, at[step:], at[:n])
        size += step
    first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
    # Smallest hashes crowd at the low end; mixing again spreads them over the bit table.
    return _mixed(hashes[at[first]]).view(np.int64), first, np.append(first[1:], len(at)) - 1


def _address(text: bytes) -> bytes:
    return xxhash.xxh3_128_digest(text)


def _pieces(texts: DataFrame) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0):
                found = [anchors(t or b"")[0] for t in raw_texts(part.column(0))]
                yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(found))], ["piece"])

    return texts.mapInArrow(run, "piece long")


def _bit_table(ids: DataFrame) -> np.ndarray:
    """A table of ``2 ** FILTER_BITS`` bits in which the top bits of each long in ``id`` mark one."""
    slot = F.shiftrightunsigned("id", 64 - FILTER_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned(id, {64 - FILTER_BITS}) & 63 as int))")
    found = ids.groupBy(F.shiftright(slot, 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    table = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    table[found.column("word").to_numpy()] = found.column("bits").to_numpy().view(np.uint64)
    return table


def _marked(table: np.ndarray, ids: np.ndarray) -> np.ndarray:
    slot = ids.view(np.uint64) >> np.uint64(64 - FILTER_BITS)
    return (table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def _contexts(texts: DataFrame, bits: np.ndarray) -> DataFrame:
    """Contexts of the anchors that ``bits`` lets through: text, place, and how many strings they cover.

    The bytes of a context are given once for each slice of texts, to spare copies.
    """
    shared = texts.sparkSession.sparkContext.broadcast(bits)
    schema = "text_id binary, start long, strings long, piece long, context_id binary, context binary"
    types = (pa.binary(), pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.binary())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0):
                rows, seen = [], set()
                for text in raw_texts(part.column(0)):
                    piece, first, last = anchors(text or b"")
                    hit = _marked(shared.value, piece)
                    address = _address(text) if hit.any() else None
                    for p, a, b in zip(piece[hit].tolist(), first[hit].tolist(), last[hit].tolist()):
                        context = text[a:b + LENGTH]
                        name = _address(context)
                        rows.append((address, a, b - a + 1, p, name, None if name in seen else context))
                        seen.add(name)
                columns = zip(*rows) if rows else [[]] * len(types)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(columns, types)], [f"c{i}" for i in range(len(types))])

    return texts.mapInArrow(run, schema)


def _string_hashes(contexts: list[bytes], base: int = _BASE) -> np.ndarray:
    """Hash of every string of ``LENGTH`` bytes, context by context."""
    counts = np.array([len(c) - LENGTH + 1 for c in contexts])
    # Strings that would reach from one context into the next are left out.
    inside = np.ones(sum(map(len, contexts)) - LENGTH + 1, bool)
    ends = np.cumsum(counts + LENGTH - 1)[:-1]
    inside[(ends[:, None] - np.arange(1, LENGTH)).ravel()] = False
    return _rolling(np.frombuffer(b"".join(contexts), np.uint8), LENGTH, base)[inside].view(np.int64)


def _string_places(contexts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Context number and place in the context of every string of ``LENGTH`` bytes."""
    counts = np.array([len(c) - LENGTH + 1 for c in contexts])
    owner = np.repeat(np.arange(len(contexts), dtype=np.int32), counts)
    return owner, np.arange(len(owner), dtype=np.int32) - np.repeat((np.cumsum(counts) - counts).astype(np.int32), counts)


RUNS = "context_id binary, first long, last long, crowded_piece long"


def _runs(ids: list[bytes], owner: np.ndarray, place: np.ndarray) -> pa.RecordBatch:
    """Runs of neighbouring places (sorted by owner and place) as rows of ``RUNS``."""
    new = np.flatnonzero(np.append(True, (np.diff(owner) != 0) | (np.diff(place) != 1))[:len(owner)])
    last = np.append(new[1:], len(owner))[:len(new)] - 1
    return pa.RecordBatch.from_arrays(
        [pa.array([ids[i] for i in owner[new].tolist()], pa.binary()), pa.array(place[new], pa.int64()),
         pa.array(place[last], pa.int64()), pa.nulls(len(new), pa.int64())], ["c0", "c1", "c2", "c3"])


def _shared_strings(groups: list[dict[bytes, bytes]]) -> Iterator[pa.RecordBatch]:
    """Runs of strings that stand in more than one context of a group, or twice in one.

    Equal strings have the same anchor, so those of different groups differ. Only hashes are
    held for all contexts together; places are worked out for a few contexts at a time.
    """
    ids = [i for g in groups for i in g]
    contexts = [c for g in groups for c in g.values()]
    starts = range(0, len(contexts), TOGETHER)
    parts = [_string_hashes(contexts[i:i + TOGETHER]) for i in starts]
    ordered = np.concatenate(parts)
    ordered.sort()
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    del ordered
    if not len(twice):
        return
    for i, hashes in zip(starts, parts):
        shared = np.flatnonzero(twice[np.minimum(np.searchsorted(twice, hashes), len(twice) - 1)] == hashes)
        owner, place = _string_places(contexts[i:i + TOGETHER])
        yield _runs(ids[i:i + TOGETHER], owner[shared], place[shared])


def _compare(batches: Iterable[pa.RecordBatch], crowd: int = CROWDED) -> Iterator[pa.RecordBatch]:
    """Shared strings among the contexts of each anchor piece; rows come sorted by piece.

    A piece with more than ``crowd`` contexts is only named, to be compared string by string.
    """
    group: dict[bytes, bytes] = {}
    held: list[dict[bytes, bytes]] = []
    current, crowded = None, False
    for batch in batches:
        for piece, name, context in zip(*(c.to_pylist() for c in batch.columns)):
            if piece != current:
                if len(group) > 1:
                    held.append(group)
                    if sum(map(len, held)) > TOGETHER:
                        yield from _shared_strings(held)
                        held = []
                group, current, crowded = {}, piece, False
            if not crowded:
                group[name] = context
                if len(group) > crowd:
                    group, crowded = {}, True
                    yield pa.RecordBatch.from_arrays(
                        [pa.nulls(1, pa.binary()), pa.nulls(1, pa.int64()), pa.nulls(1, pa.int64()), pa.array([piece])],
                        ["c0", "c1", "c2", "c3"])
    if len(group) > 1:
        held.append(group)
    if held:
        yield from _shared_strings(held)


def _compare_crowded(contexts: DataFrame) -> DataFrame:
    """Shared strings among any number of contexts, by counting the hash of every string."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 1, 200_000):
                ids = part.column(0).to_pylist()
                contexts = part.column(1).to_pylist()
                owner, place = _string_places(contexts)
                one, two = _string_hashes(contexts), _string_hashes(contexts, 0xD6E8FEB86659FD93)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([ids[i] for i in owner.tolist()], pa.binary()), pa.array(place, pa.int64()), pa.array(one), pa.array(two)],
                    ["context_id", "at", "h1", "h2"])

    strings = stored(contexts.groupBy("context_id", "context").agg(F.count("*")).select("context_id", "context")
                     .mapInArrow(run, "context_id binary, at long, h1 long, h2 long"), "repeat-strings")
    twice = strings.groupBy("h1", "h2").agg(F.count("*").alias("n")).where("n > 1").select("h1", "h2")
    return strings.join(twice, ["h1", "h2"]).select("context_id", F.col("at").alias("first"), F.col("at").alias("last"))


def repeated_spans(docs: DataFrame, text_col: str = "text", crowd: int = CROWDED) -> DataFrame:
    """``text_id`` (16-byte address of a text) and its repeated ``spans`` (from, to), which may overlap.

    Texts without a repeat have no row; equal texts have one row together.
    """
    texts = docs.select(F.col(text_col).alias("body"))
    repeated = _pieces(texts).groupBy("piece").agg(F.count("*").alias("n")).where("n > 1")
    contexts = stored(_contexts(texts, _bit_table(repeated.select(F.col("piece").alias("id")))), "repeat-contexts")

    given = contexts.where("context is not null").select("piece", "context_id", "context")
    compared = stored(given.repartition("piece").sortWithinPartitions("piece").mapInArrow(
        partial(_compare, crowd=crowd), RUNS), "repeat-runs")
    crowded = compared.where("crowded_piece is not null").select(F.col("crowded_piece").alias("piece"))
    # A crowded piece takes ``crowd`` different contexts of LENGTH bytes or more: by default, 8 bytes to
    # broadcast for every 8 MB of text. The contexts then need no second shuffle.
    partly = compared.where("crowded_piece is null").select("context_id", "first", "last").union(
        _compare_crowded(given.join(F.broadcast(crowded), "piece", "left_semi")))

    places = contexts.select("text_id", "start", "strings", "context_id")
    whole = places.groupBy("context_id").agg(F.count("*").alias("n"), F.max("strings").alias("strings")).where("n > 1")
    # Read back from files, so that adaptive execution can split the join on a very common context.
    ranges = stored(whole.select("context_id", F.lit(0).cast("long").alias("first"), (F.col("strings") - 1).alias("last")).union(
        partly.join(whole, "context_id", "left_anti")), "repeat-ranges")
    return (places.drop("strings").distinct().join(ranges, "context_id")
            .groupBy("text_id").agg(F.collect_list(F.struct(
                (F.col("start") + F.col("first")).alias("from"), (F.col("start") + F.col("last") + LENGTH).alias("to"))).alias("spans")))


def _top(address: Column) -> Column:
    """The first eight bytes of an address as a long."""
    return F.conv(F.hex(F.substring(address, 1, 8)), 16, -10).cast("long")


def merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order, with overlapping and touching ones joined."""
    result: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if result and a <= result[-1][1]:
            result[-1] = (result[-1][0], max(b, result[-1][1]))
        else:
            result.append((a, b))
    return result


def drop_repeats(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``kept`` (the remaining UTF-8 bytes), ``n_bytes``, ``n_removed`` and ``n_spans``.

    Every place of a repeated string goes, its first one too. Rows stay as they are, also
    repeated ones and those of which nothing is left; NULL texts count as empty. ``kept`` is
    binary because a span may end inside a character. Columns of these names are replaced.
    """
    address, spans, marked, body = (free_name(docs, n) for n in ("text_address", "repeat_spans", "may_repeat", "text_in"))
    found = stored(repeated_spans(docs, text_col), "repeat-spans").toDF(address, spans)
    marks = docs.sparkSession.sparkContext.broadcast(_bit_table(found.select(_top(F.col(address)).alias("id"))))
    others = [c for c in docs.columns if c.lower() not in ("kept", "n_bytes", "n_removed", "n_spans")]
    # The text goes to and from Python once, in the first column, and gets its name and place back at the end.
    texts = docs.select(F.col(text_col).alias(body), *[c for c in others if c.lower() != text_col.lower()])
    addressed = T.StructType([*texts.schema.fields, T.StructField(address, T.BinaryType()), T.StructField(marked, T.BooleanType())])

    def look_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0):
                names = [_address(t or b"") for t in raw_texts(part.column(0))]
                top = np.array([int.from_bytes(n[:8], "big") for n in names], np.uint64)
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(names, pa.binary()), pa.array(_marked(marks.value, top))],
                                                 names=addressed.fieldNames())

    keyed = texts.mapInArrow(look_up, addressed)
    # Only texts that may have spans are shuffled and cut; the rest is finished where it was read.
    joined = keyed.where(marked).join(found, address, "left").select(*texts.columns, spans)
    schema = T.StructType([*texts.schema.fields, T.StructField("kept", T.BinaryType()),
                           *[T.StructField(n, T.LongType()) for n in ("n_bytes", "n_removed", "n_spans")]])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0):
                rows = []
                for text, found in zip(raw_texts(part.column(0)), part.column(part.num_columns - 1).to_pylist()):
                    text, cut = text or b"", merged([(s["from"], s["to"]) for s in found or []])
                    ends = [0, *[b for _, b in cut]]
                    kept = b"".join(text[a:b] for a, b in zip(ends, [*[a for a, _ in cut], len(text)]))
                    rows.append((kept, len(text), len(text) - len(kept), len(cut)))
                made = [pa.array(c, t) for c, t in zip(zip(*rows), (pa.binary(), pa.int64(), pa.int64(), pa.int64()))]
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], *made], names=schema.fieldNames())

    whole = F.coalesce(F.col(body), F.lit("")).cast("binary")
    none = F.lit(0).cast("long")
    result = joined.mapInArrow(run, schema).union(keyed.where(~F.col(marked)).select(
        *texts.columns, whole.alias("kept"), F.octet_length(whole).cast("long").alias("n_bytes"),
        none.alias("n_removed"), none.alias("n_spans")))
    return result.select(*[F.col(body).alias(c) if c.lower() == text_col.lower() else c for c in others],
                         "kept", "n_bytes", "n_removed", "n_spans")
