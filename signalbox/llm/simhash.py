"""Near-duplicate documents by SimHash fingerprints, found through Golay-code keys.

Two 64-bit fingerprints are linked when they differ in at most three bits. To find such
pairs without comparing all of them, each fingerprint is cut into four blocks of 16 bits:
three errors leave one block intact. The other 48 bits form two halves, and one of them
has at most one error. That half is decoded with the perfect binary Golay code (23 bits,
distance 7): the codewords within distance four of it, one or six of them, are its fuzzy
keys, and two halves with at most one differing bit always share one. A key is therefore
(block number, exact block, half number, codeword index), about 43 per fingerprint.

Fingerprints that meet under a key are verified by their bit distance. Only links that
join a group are kept, never all pairs of it, and connected groups follow from them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalbox.llm.common import add_text_columns, free_name, raw_texts, stored
from signalbox.llm.components import connected

MAX_BITS = 3
SHINGLE_WORDS = 3
HASH_SEED = 42
# More distinct fingerprints than this under one key are keyed again by 13 of their 16
# four-bit groups. Then 12 bits are free, so no group can exceed 4096.
FULL_GROUP = 4096


def fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of a text's lower-cased word shingles; 0 when it has no words."""
    words = text.lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    begins = np.concatenate([[0], ends[:-1] + 1])
    n = min(shingle_words, len(words))
    cuts = map(slice, begins[:len(words) - n + 1].tolist(), ends[n - 1:].tolist())
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(joined.__getitem__, cuts), repeat(HASH_SEED)),
                         ">u8", len(words) - n + 1)
    ones = sum(np.unpackbits(hashes[i:i + 65536].view(np.uint8)).reshape(-1, 64).sum(0, dtype=np.int64)
               for i in range(0, len(hashes), 65536))
    return int.from_bytes(np.packbits(ones * 2 > len(hashes)).tobytes(), "big")


def add_fingerprints(docs: DataFrame, text_col: str = "text", name: str = "simhash",
                     shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with the 64 fingerprint bits of each whole text as a signed long."""
    def run(texts: pa.Array) -> list[pa.Array]:
        found = np.array([fingerprint(t, shingle_words) for t in raw_texts(texts)], np.uint64)
        return [pa.array(found.view(np.int64))]

    return add_text_columns(docs, text_col, [T.StructField(name, T.LongType())], run)


class GolayKeys:
    """Codeword indices near 23-bit words, by syndrome decoding."""

    def __init__(self) -> None:
        generator = 0b110001110101
        power, syndromes = 1, []
        for _ in range(23):
            syndromes.append(power)
            power <<= 1
            if power & 0x800:
                power ^= generator
        self.high = np.zeros(4096, np.int64)
        for bit in range(12):
            self.high[(np.arange(4096) >> bit) & 1 == 1] ^= syndromes[11 + bit]
        errors: list[list[int]] = [[] for _ in range(2048)]
        for weight in range(5):
            for bits in combinations(range(23), weight):
                at = 0
                for bit in bits:
                    at ^= syndromes[bit]
                errors[at].append(sum(1 << bit for bit in bits))
        self.count = np.array([len(e) for e in errors])
        self.errors = np.array([(e * 6)[:6] for e in errors])

    def near(self, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each word, the positions in ``word`` and indices of the codewords within distance four."""
        syndrome = (word & 0x7FF) ^ self.high[word >> 11]
        count = self.count[syndrome]
        row = np.repeat(np.arange(len(word)), count)
        turn = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
        return row, (word[row] ^ self.errors[syndrome[row], turn]) >> 11


def golay_keys(prints: np.ndarray, golay: GolayKeys) -> tuple[np.ndarray, np.ndarray]:
    """Keys of each fingerprint (uint64): positions in ``prints`` and the keys."""
    rows, keys = [], []
    for block in range(4):
        shift = np.uint64(16 * block)
        exact = (prints >> shift).astype(np.int64) & 0xFFFF
        low = prints & ((np.uint64(1) << shift) - np.uint64(1))
        high = (prints >> shift) >> np.uint64(16)
        rest = ((high << shift) | low).astype(np.int64)
        for half in range(2):
            row, index = golay.near((rest >> (24 * half)) & 0x7FFFFF)
            rows.append(row)
            keys.append(((block * 2 + half) << 28) | (exact[row] << 12) | index)
    return np.concatenate(rows), np.concatenate(keys)


def nibble_keys(prints: np.ndarray, _=None) -> tuple[np.ndarray, np.ndarray]:
    """Keys that leave out three of the sixteen four-bit groups: 560 for each fingerprint."""
    rows, keys = [], []
    for number, left in enumerate(combinations(range(16), MAX_BITS)):
        mask = np.uint64(sum(0xF << (4 * g) for g in range(16) if g not in left))
        mixed = (prints & mask) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(number)
        rows.append(np.arange(len(prints)))
        keys.append(mixed.view(np.int64))
    return np.concatenate(rows), np.concatenate(keys)


def join_group(prints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what is connected at ``MAX_BITS`` bits among distinct fingerprints.

    Spreads from one fingerprint to all it reaches; what is reached is not compared again,
    so a dense group costs little more than one pass.
    """
    roots, members = [], []
    left = prints
    while len(left) > 1:
        root, left = left[0], left[1:]
        front = [root]
        while front and len(left):
            close = np.bitwise_count(left ^ front.pop()) <= MAX_BITS
            if close.any():
                reached = left[close]
                left = left[~close]
                front.extend(reached)
                members.append(reached)
                roots.append(np.full(len(reached), root))
    empty = np.zeros(0, np.uint64)
    return np.concatenate([empty, *roots]), np.concatenate([empty, *members])


LINKS = "a long, b long, full boolean"


def _links(prints: DataFrame, keys_of: Callable, full: int | None) -> DataFrame:
    """Links (a, b) between fingerprints that share a key; rows with ``full`` name members of full groups."""
    def emit(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        golay = GolayKeys()
        for batch in batches:
            found = batch.column(0).to_numpy(zero_copy_only=False).view(np.uint64)
            for at in range(0, len(found), 2000):
                part = found[at:at + 2000]
                row, key = keys_of(part, golay)
                yield pa.RecordBatch.from_arrays([pa.array(key), pa.array(part[row].view(np.int64))], ["key", "simhash"])

    def link(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def made(a, b, over):
            return pa.RecordBatch.from_arrays(
                [pa.array(a.view(np.int64)), pa.array(b.view(np.int64)), pa.array(np.full(len(a), over))],
                ["a", "b", "full"])

        held_key, held, passing = None, [], False  # the group that may go on in the next batch
        def close() -> Iterator[pa.RecordBatch]:
            if not passing and held and sum(map(len, held)) > 1:
                yield made(*join_group(np.concatenate(held)), False)

        for batch in batches:
            key = batch.column(0).to_numpy()
            value = batch.column(1).to_numpy().view(np.uint64)
            if not len(key):
                continue
            first = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
            size = np.diff(np.append(first, len(key)))
            roots, members = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)]
            pairs = first[1:-1][size[1:-1] == 2]
            pairs = pairs[np.bitwise_count(value[pairs] ^ value[pairs + 1]) <= MAX_BITS]
            roots.append(value[pairs])
            members.append(value[pairs + 1])
            large = np.flatnonzero(size > 2).tolist()
            for group in sorted({0, len(first) - 1, *large}):
                begin, n = first[group], size[group]
                if 0 < group < len(first) - 1:
                    if full and n > full:
                        yield made(value[begin:begin + n], value[begin:begin + n], True)
                    else:
                        a, b = join_group(value[begin:begin + n])
                        roots.append(a)
                        members.append(b)
                    continue
                if key[begin] != held_key:
                    yield from close()
                    held_key, held, passing = key[begin], [], False
                held.append(value[begin:begin + n])
                if full and (passing or sum(map(len, held)) > full):
                    passing = True
                    for part in held:
                        yield made(part, part, True)
                    held = []
            yield made(np.concatenate(roots), np.concatenate(members), False)
        yield from close()

    return (prints.mapInArrow(emit, "key long, simhash long").repartition("key")
            .sortWithinPartitions("key", "simhash").mapInArrow(link, LINKS))


def near_fingerprints(prints: DataFrame, full: int = FULL_GROUP) -> DataFrame:
    """Links between distinct fingerprints (column ``simhash``) that connect all within ``MAX_BITS`` bits."""
    links = stored(_links(prints, golay_keys, full), "simhash-links")
    crowded = links.where("full").select(F.col("a").alias("simhash")).distinct()
    return (links.where("not full").select("a", "b")
            .union(_links(crowded, nibble_keys, None).select("a", "b")).distinct())


def with_components(prints: DataFrame) -> DataFrame:
    """Rows of distinct fingerprints (``simhash``) with the ``component`` that connects near ones."""
    groups = connected(near_fingerprints(prints.select("simhash")))
    return prints.join(groups.withColumnRenamed("node", "simhash"), "simhash", "left") \
        .withColumn("component", F.coalesce("component", "simhash"))


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """One row per document: its id, ``simhash`` and ``component_id``.

    ``component_id`` is the smallest id reachable through fingerprints at most three bits
    apart, the document's own included. NULL, empty and blank texts have fingerprint 0 and
    are linked like any other. Repeated rows and ids are each returned; NULL ids count as
    larger than any id. An empty table gives an empty result.
    """
    prints = stored(add_fingerprints(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body")),
                                     "body", shingle_words=shingle_words).drop("body"), "simhash")
    linked = with_components(prints.groupBy("simhash").agg(F.min("id").alias("first_id")))
    smallest = linked.groupBy("component").agg(F.min("first_id").alias("component_id"))
    found = linked.join(smallest, "component").select("simhash", "component_id")
    return prints.join(found, "simhash").select(F.col("id").alias(id_col), "simhash", "component_id")


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``docs`` with one row of every near-duplicate group: the one with the smallest id.

    NULL ids count as larger than any id. Among rows of a group with equal ids a hash of the
    row decides. Rows of different groups all stay, also where they share an id or have none.
    """
    key, row, rank = (free_name(docs, n) for n in ("id_key", "row_hash", "rank_in_row"))
    marked = docs.withColumns({key: F.coalesce(F.col(id_col).cast("string"), F.lit("")),
                               row: F.xxhash64(*[F.col(f"`{c}`") for c in docs.columns])})
    prints = stored(add_fingerprints(
        marked.select(F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.col(key).alias(key),
                               F.col(row).alias(row)).alias("first"), F.col("text").alias("body")),
        "body", shingle_words=shingle_words).drop("body"), "simhash")
    first = F.min("first").alias("first")
    kept = (with_components(prints.groupBy("simhash").agg(first)).groupBy("component").agg(first)
            .select(f"first.{key}", f"first.{row}"))
    same = Window.partitionBy(key, row).orderBy(row)
    return (marked.join(kept, [key, row], "left_semi")
            .withColumn(rank, F.row_number().over(same)).where(F.col(rank) == 1).select(docs.columns))
