"""Compare versions of texts by invertible Bloom lookup sketches of their paragraphs.

A text is cut into paragraphs: lines, and sentences within lines; a very long sentence is
cut again. Their 64-bit digests go into a small table, each into three cells that hold a
count, a sum of digests and a sum of checksums. Subtracting the tables of two versions
cancels what they share. Cells left with one digest reveal it, which frees others in turn,
until the digests that differ are recovered. If cells remain, the tables were too small
for the difference, and larger ones are built.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalbox.llm.common import slices

CELLS = 12
MAX_WORDS = 16

_BREAK = re.compile(rb"(?<=[.!?])\s+|\n")


def digests(text: bytes | None) -> np.ndarray:
    """Distinct digests of a text's paragraphs, in order; none for a blank text."""
    found = set()
    for part in _BREAK.split(text or b""):
        words = part.split()
        for at in range(0, len(words), MAX_WORDS):
            found.add(xxhash.xxh3_64_intdigest(b" ".join(words[at:at + MAX_WORDS])))
    return np.array(sorted(found), np.uint64)


def _mix(x: np.ndarray, salt: np.ndarray | int) -> np.ndarray:
    x = (x + np.asarray(salt).astype(np.uint64)) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


class Sketches:
    """Lookup tables of several texts side by side; text i has ``cells[i]`` cells, a multiple of three."""

    def __init__(self, cells: np.ndarray):
        self.cells = cells
        self.begin = np.cumsum(cells) - cells
        self.count = np.zeros(cells.sum(), np.int64)
        self.keys = np.zeros(cells.sum(), np.uint64)
        self.checks = np.zeros(cells.sum(), np.uint64)

    def places(self, owner: np.ndarray, keys: np.ndarray) -> np.ndarray:
        """The three cells of each key, one in each third of its text's table."""
        third = self.cells[owner] // 3
        return np.stack([self.begin[owner] + i * third
                         + (_mix(keys, self.cells[owner] * 3 + i) % third.astype(np.uint64)).astype(np.int64) for i in range(3)])

    def add(self, owner: np.ndarray, keys: np.ndarray, sign: np.ndarray | int = 1) -> None:
        """Add keys to their texts' tables, or take them out with ``sign`` -1."""
        signs = np.broadcast_to(np.asarray(sign, np.int64), len(keys))
        factor = signs.astype(np.uint64)  # -1 wraps around, as the sums do
        for place in self.places(owner, keys):
            np.add.at(self.count, place, signs)
            np.add.at(self.keys, place, keys * factor)
            np.add.at(self.checks, place, _mix(keys, 7) * factor)

    def peel(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The recovered digests (text, digest, sign), and whether each text's table came out empty."""
        owner_of = np.repeat(np.arange(len(self.cells)), self.cells)
        recovered = [(np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64))]
        while True:
            single = np.flatnonzero(np.abs(self.count) == 1)
            sign = self.count[single]
            key = self.keys[single] * sign.astype(np.uint64)
            pure = self.checks[single] * sign.astype(np.uint64) == _mix(key, 7)
            owner, key, sign = owner_of[single[pure]], key[pure], sign[pure]
            if not len(key):
                break
            _, first = np.unique(np.stack([owner.astype(np.uint64), key]), axis=1, return_index=True)
            owner, key, sign = owner[first], key[first], sign[first]
            self.add(owner, key, -sign)
            recovered.append((owner, key, sign))
        left = (self.count != 0) | (self.keys != 0) | (self.checks != 0)
        owner, key, sign = map(np.concatenate, zip(*recovered))
        return owner, key, sign, np.bincount(owner_of[left], minlength=len(self.cells)) == 0


def _flat(sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    return (np.repeat(np.arange(len(sets)), [len(s) for s in sets]),
            np.concatenate([np.zeros(0, np.uint64), *sets]))


def fingerprints(sets: list[np.ndarray]) -> list[str]:
    """The smallest table of each text as Base64: counts, sums of digests, and 32 bits of each checksum."""
    tables = Sketches(np.full(len(sets), CELLS))
    tables.add(*_flat(sets))
    rows = zip(tables.count.astype("<i4").reshape(-1, CELLS), tables.keys.astype("<u8").reshape(-1, CELLS),
               tables.checks.astype("<u4").reshape(-1, CELLS))
    return [base64.b64encode(b"".join(x.tobytes() for x in row)).decode() for row in rows]


def differences(ours: list[np.ndarray], theirs: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The digests in which each pair of texts differs: pair, digest, and 1 if only ours has it or -1 if only theirs."""
    found, open_, cells = [], np.arange(len(ours)), CELLS
    while len(open_):
        tables = Sketches(np.full(len(open_), cells))
        tables.add(*_flat([ours[i] for i in open_]))
        tables.add(*_flat([theirs[i] for i in open_]), -1)
        owner, key, sign, done = tables.peel()
        whole = done[owner]
        found.append((open_[owner[whole]], key[whole], sign[whole]))
        open_, cells = open_[~done], cells * 4
    pair, key, sign = map(np.concatenate, zip(*found)) if found else (np.zeros(0, np.int64),) * 3
    order = np.lexsort((key, pair))
    return pair[order], key[order], sign[order]


def likeness(ours: list[np.ndarray], theirs: list[np.ndarray], pair: np.ndarray) -> np.ndarray:
    """Shared paragraphs over all paragraphs of each pair, given the pair of every difference; 1 for two blank texts."""
    total = np.array([len(a) + len(b) for a, b in zip(ours, theirs)], np.int64)
    differ = np.bincount(pair, minlength=len(ours))
    return np.where(total > 0, (total - differ) / np.maximum(total + differ, 1), 1.0)


def _lists(pair: np.ndarray, key: np.ndarray, pairs: int) -> pa.Array:
    """Digests as one list for each pair; a digest's 64 bits are read as a signed number."""
    ends = np.searchsorted(pair, np.arange(pairs + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(key.astype(np.uint64).view(np.int64)))


def sketch_versions(rows: DataFrame, text_col: str, version_cols: list[str]) -> DataFrame:
    """Sketch a text and other versions of it that stand in the same row.

    Adds ``<column>_sketch`` for every text column and, for every version,
    ``<version>_likeness`` (0 to 1) and the digests of the paragraphs that only the text
    (``<version>_removed``) or only the version (``<version>_added``) has, and leaves the
    texts out. ``digests`` gives the digests of a text to look them up in. Equal texts have equal sketches and likeness
    1; NULL, empty and blank texts have no paragraphs. Rows stay as they are; existing
    columns of the added names are replaced.
    """
    texts = [text_col, *version_cols]
    added = [T.StructField(f"{c}_sketch", T.StringType()) for c in texts] + \
            [T.StructField(f"{c}_{name}", kind) for c in version_cols for name, kind in (
                ("likeness", T.DoubleType()), ("removed", T.ArrayType(T.LongType())), ("added", T.ArrayType(T.LongType())))]
    gone = {c.lower() for c in [*texts, *[f.name for f in added]]}
    source = rows.select(*[F.col(c).alias(f"text_{i}") for i, c in enumerate(texts)],
                         *[F.col(f"`{c}`") for c in rows.columns if c.lower() not in gone])
    schema = T.StructType([*source.schema.fields[len(texts):], *added])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, 0, 1_000_000):
                sets = [[digests(t) for t in part.column(i).cast(pa.binary()).to_pylist()] for i in range(len(texts))]
                made = [pa.array(fingerprints(s), pa.string()) for s in sets]
                for other in sets[1:]:
                    pair, key, sign = differences(sets[0], other)
                    made.append(pa.array(likeness(sets[0], other, pair)))
                    made += [_lists(pair[sign == side], key[sign == side], len(other)) for side in (1, -1)]
                yield pa.RecordBatch.from_arrays([*part.columns[len(texts):], *made], names=schema.fieldNames())

    return source.mapInArrow(run, schema)
