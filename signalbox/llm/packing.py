"""Pack tokenised documents into as few fixed-length sequences as possible.

Documents become pieces of at most one sequence; only longer documents are cut. Pieces are
dealt into blocks of a few thousand, and each block is packed by a grouping genetic
algorithm on several islands. A solution is a set of sequences. Crossover puts whole
well-filled sequences of one parent into the other, drops the sequences that now hold a
piece twice, and best-fits the displaced pieces. After each epoch every island passes its
best solution on to the next island of the block; the best one of all islands stays.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from signalbox.llm.common import slices, stored

SEQUENCE_TOKENS = 2048
END_OF_TEXT = 0
BLOCK_PIECES = 4000
ISLANDS = 3
EPOCHS = 2
MAX_CACHED_WORDS = 900_000


class WordEncoder:
    """Token ids of whole texts, as little-endian 32-bit bytes, by looking up each word once.

    For byte-level BPE tokenizers that ignore case and white space. A word of letters
    before U+0130 (which lower-case one by one and are always in composed form) goes
    straight to the merges, without the full stop or comma after it; any other word goes
    through the whole tokenizer.
    """

    def __init__(self, tokenizer_file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        # Printable bytes stand for themselves in the vocabulary, the others for the characters from U+0100 on.
        shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
        hidden = [b for b in range(256) if b not in shown]
        self.letters = {**{b: chr(b) for b in shown}, **{b: chr(256 + i) for i, b in enumerate(hidden)}}
        self._forget()

    def _forget(self) -> None:
        self.ids: dict[str, bytes] = {"": b""}
        self._look_up([".", ","])

    def _look_up(self, words: list[str]) -> None:
        for at in range(0, len(words), 20_000):
            part = words[at:at + 20_000]
            for word, made in zip(part, self.tokenizer.encode_batch_fast(part, add_special_tokens=False)):
                self.ids[word] = np.array(made.ids, "<u4").tobytes()

    def _learn(self, words: set[str]) -> None:
        others, merge = [], self.tokenizer.model.tokenize
        for word in words:
            core, mark = (word[:-1], word[-1]) if word[-1] in ".," else (word, "")
            if not (core.isalpha() and max(core) < "\u0130"):
                others.append(word)
                continue
            core = core.lower()
            ids = self.ids.get(core)
            if ids is None:
                plain = core if core.isascii() else "".join(map(self.letters.__getitem__, core.encode()))
                ids = self.ids[core] = b"".join(t.id.to_bytes(4, "little") for t in merge(plain))
            self.ids[word] = ids + self.ids[mark]
        self._look_up(others)

    def encode(self, texts: list[str | None]) -> Iterator[bytes]:
        split = [(t or "").replace("\n", " ").split(" ") for t in texts]
        if len(self.ids) > MAX_CACHED_WORDS:
            self._forget()
        self._learn({w for words in split for w in words if w not in self.ids})
        for words in split:
            yield b"".join(map(self.ids.__getitem__, words))


@lru_cache(maxsize=1)
def _encoder(tokenizer_file: str) -> WordEncoder:
    """One encoder for all tasks that a Python worker runs, so that known words stay known."""
    return WordEncoder(tokenizer_file)


def cut_into_pieces(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                    size: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pieces of each tokenised document, which ends with id 0: piece, start, length and CRC-32 of the ids.

    NULL and empty texts are one piece of length one.
    """
    source = docs.select(F.col(text_col).alias("text"), F.col(id_col).alias("id"))
    schema = T.StructType([
        T.StructField("id", source.schema["id"].dataType), T.StructField("piece", T.IntegerType()),
        T.StructField("start", T.LongType()), T.StructField("length", T.LongType()),
        T.StructField("ids_crc32", T.LongType())])
    end = np.array([END_OF_TEXT], "<u4").tobytes()

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        for batch in batches:
            for part in slices(batch, 0):
                rows = []
                for row, ids in enumerate(encoder.encode(part.column(0).to_pylist())):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * size)):
                        cut = ids[at:at + 4 * size]
                        rows.append((row, piece, at // 4, len(cut) // 4, zlib.crc32(cut)))
                owner, *columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column(1).take(pa.array(owner)),
                     *[pa.array(c, t) for c, t in zip(columns, (pa.int32(), pa.int64(), pa.int64(), pa.int64()))]],
                    names=schema.fieldNames())

    return source.mapInArrow(run, schema)


def best_fit(lengths: np.ndarray, group: np.ndarray, items: np.ndarray, size: int) -> np.ndarray:
    """Put ``items`` (in this order) where the least room is left over; others keep their ``group``."""
    out = np.ones(len(lengths), bool)
    out[items] = False
    names, compact = np.unique(group[out], return_inverse=True)
    result = np.full(len(lengths), -1)
    result[out] = compact
    free = size - np.bincount(compact, lengths[out], len(names)).astype(int)
    count = len(free)
    room = sorted((f << 32) | b for b, f in enumerate(free.tolist()) if f)
    for item, length in zip(items.tolist(), lengths[items].tolist()):
        at = bisect_left(room, length << 32)
        if at == len(room):
            left, bin_ = size - length, count
            count += 1
        else:
            slot = room.pop(at)
            left, bin_ = (slot >> 32) - length, slot & 0xFFFFFFFF
        result[item] = bin_
        if left:
            insort(room, (left << 32) | bin_)
    return result


def fitness(lengths: np.ndarray, group: np.ndarray, size: int) -> float:
    """Fewer sequences first; among equals, fuller ones."""
    fill = np.bincount(group, lengths) / size
    return -len(fill) + float((fill ** 2).mean()) if len(fill) else 0.0


def crossover(lengths: np.ndarray, a: np.ndarray, b: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """``a`` with a random half of the well-filled sequences of ``b``."""
    fill = np.bincount(b, lengths)
    well = (fill >= np.median(fill)) & (rng.random(len(fill)) < 0.5)
    injected = well[b]
    broken = np.zeros(a.max() + 1, bool)
    broken[a[injected]] = True
    displaced = np.flatnonzero(broken[a] & ~injected)
    merged = np.where(injected, b + len(broken), a)
    return best_fit(lengths, merged, displaced[np.argsort(-lengths[displaced], kind="stable")], size)


def mutate(lengths: np.ndarray, a: np.ndarray, size: int, rng: np.random.Generator) -> np.ndarray:
    """``a`` with its emptiest sequences and a few random ones dissolved and packed again."""
    fill = np.bincount(a, lengths)
    gone = rng.random(len(fill)) < 0.03
    gone[np.argsort(fill)[:max(1, len(fill) // 50)]] = True
    loose = np.flatnonzero(gone[a])
    return best_fit(lengths, a, loose[np.argsort(-lengths[loose] * rng.uniform(0.9, 1, len(loose)))], size)


def evolve(lengths: np.ndarray, migrants: list[np.ndarray], seed: list[int], size: int = SEQUENCE_TOKENS,
           population: int = 5, generations: int = 12) -> np.ndarray:
    """The best grouping an island finds, starting from ``migrants`` and perturbed best-fit packings."""
    rng = np.random.default_rng(seed)
    none = np.zeros(len(lengths), int)
    pool = list(migrants)
    while len(pool) < population:
        noise = rng.uniform(0.8, 1, len(lengths)) if pool else 1
        pool.append(best_fit(lengths, none, np.argsort(-lengths * noise, kind="stable"), size))
    least = -(-int(lengths.sum()) // size)
    rated = sorted(((fitness(lengths, g, size), i, g) for i, g in enumerate(pool)), reverse=True)
    for turn in range(generations):
        if rated[0][2].max(initial=-1) + 1 <= least:
            break  # no packing can use fewer sequences
        i, j = rng.choice(population, 2, replace=False)
        child = mutate(lengths, crossover(lengths, rated[min(i, j)][2], rated[max(i, j)][2], size, rng), size, rng)
        rated = sorted([*rated, (fitness(lengths, child, size), population + turn, child)], reverse=True)[:population]
    return rated[0][2]


def pack(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """``pieces`` (with a ``length`` of at most ``size``) with ``sequence_id`` and ``offset``.

    Every piece is placed once, repeated rows included; offsets in a sequence have no gaps.
    The emptiest sequence of every block is opened again, and what those held is packed
    together, until one block is left. An empty table stays empty.
    """
    pieces = stored(pieces, "pieces")
    done = pieces.where(F.col("length") >= size).select(
        *pieces.columns, (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    left, before, turn = pieces.where(F.col("length") < size), None, 0
    while True:
        count = left.count()
        blocks = max(1, -(-count // BLOCK_PIECES))
        packed = stored(_pack_blocks(left, blocks, size, turn), "packed")
        last = blocks == 1 or (before is not None and count > before // 2)
        done = done.union((packed if last else packed.where("not emptiest")).drop("emptiest"))
        if last:
            return done
        left, before, turn = packed.where("emptiest").select(pieces.columns), count, turn + 1


def _pack_blocks(pieces: DataFrame, blocks: int, size: int, turn: int) -> DataFrame:
    """Deal ``pieces`` into blocks and pack each; ``emptiest`` marks the pieces of a block's emptiest sequence."""
    names = pieces.columns
    # Row numbers of a stored table are the same on every read, so a retried task deals alike.
    number = F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(blocks))
    dealt = stored(
        pieces.withColumn("block", number).groupBy("block").agg(F.array_sort(F.collect_list(
            F.struct("length", *[c for c in names if c != "length"]))).alias("pieces")), "packing-blocks")
    lengths = dealt.select("block", F.col("pieces.length").alias("lengths"))
    islands = lengths.withColumn("elites", F.array().cast("array<array<int>>"))

    def live(epoch: int):
        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row in batch.to_pylist():
                    sizes, island, elites = np.array(row["lengths"]), row["island"], row["elites"]
                    migrants = [np.array(elites[i % ISLANDS]) for i in (island, island - 1)] if elites else []
                    best = evolve(sizes, migrants, [row["block"], island, epoch], size)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([row["block"]]), pa.array([island], pa.int32()),
                         pa.array([fitness(sizes, best, size)]), pa.array([best.astype(np.int32)])],
                        ["block", "island", "fitness", "best"])
        return run

    for epoch in range(EPOCHS):
        evolved = (islands.withColumn("island", F.explode(F.array(*[F.lit(i) for i in range(ISLANDS)])))
                   .repartition("block", "island")
                   .mapInArrow(live(epoch), "block long, island int, fitness double, best array<int>"))
        elites = stored(evolved, "packing-elites")
        ring = elites.groupBy("block").agg(F.array_sort(F.collect_list(F.struct("island", "best"))).alias("all"))
        islands = lengths.join(ring.select("block", F.col("all.best").alias("elites")), "block")
    best = elites.groupBy("block").agg(F.max_by("best", F.struct("fitness", "island")).alias("group"))
    place = pa.struct([("group", pa.int32()), ("offset", pa.int64()), ("emptiest", pa.bool_())])

    def offsets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block, group, sizes in zip(*(c.to_pylist() for c in batch.columns)):
                upto, places = [0] * (max(group) + 1), []
                emptiest = int(np.bincount(group, sizes).argmin())
                for bin_, length in zip(group, sizes):
                    places.append({"group": bin_, "offset": upto[bin_], "emptiest": bin_ == emptiest})
                    upto[bin_] += length
                yield pa.RecordBatch.from_arrays([pa.array([block]), pa.array([places], pa.list_(place))], ["block", "places"])

    places = best.join(lengths, "block").select("block", "group", "lengths").mapInArrow(
        offsets, "block long, places array<struct<group:int,offset:long,emptiest:boolean>>")
    first = turn << 56
    return (dealt.join(places, "block").select("block", F.explode(F.arrays_zip("pieces", "places")).alias("x"))
            .select(*[F.col(f"x.pieces.{c}").alias(c) for c in names],
                    (F.lit(first) + F.col("block") * BLOCK_PIECES * 2 + F.col("x.places.group")).cast("long").alias("sequence_id"),
                    F.col("x.places.offset").alias("offset"), F.col("x.places.emptiest").alias("emptiest")))


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenise and pack ``docs``: one row per piece, with its place in a sequence."""
    return pack(cut_into_pieces(docs, tokenizer_file, id_col, text_col)).withColumnRenamed("id", id_col)
