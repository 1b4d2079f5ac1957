"""Text quality by a generalised additive model with pairwise interactions.

A text becomes a dozen numbers that describe its form (shares of letters, capitals and
symbols, repetition, word and line lengths). Training cycles over the features; each turn
boosts a shallow tree on one feature and adds it to that feature's lookup table. The pairs
of features that explain most of the remaining error then get two-dimensional tables in the
same way. A score is the sum of one table entry per feature and pair.

Fitting runs on the driver over a bounded sample of labelled texts; features and scores of
the corpus are computed in Spark tasks.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalbox.llm.common import add_text_columns, free_name, labelled_sample, raw_texts

SAMPLE_ROWS = 12_000
KEEP_FROM = 0.7

FEATURES = ["log_words", "word_length", "distinct_words", "repeated_words", "capitals", "symbols", "digits",
            "marks", "spaces", "words_per_line", "distinct_lines", "marked_words", "one_letter_words"]

_CLASS = np.full(256, 5, np.uint8)  # 0 lower case and non-ASCII, 1 capital, 2 digit, 3 common mark, 4 space, 5 other
_CLASS[97:123] = 0
_CLASS[128:] = 0
_CLASS[65:91] = 1
_CLASS[48:58] = 2
_CLASS[[ord(c) for c in ".,;:'-\""]] = 3
_CLASS[[9, 10, 11, 12, 13, 32]] = 4
_MARKS = tuple(bytes([b]) for b in b"!*#$%&|?~^_=+<>@")


def features(text: bytes | None) -> list[float]:
    """The numbers named in ``FEATURES``; all zero for a text without words."""
    words = text.split() if text else []
    if not words:
        return [0.0] * len(FEATURES)
    size, n = len(text), len(words)
    kinds = np.bincount(_CLASS[np.frombuffer(text, np.uint8)], minlength=6) / size
    lines = [x for x in text.split(b"\n") if x]
    lengths = np.fromiter(map(len, words), np.int64, n)
    return [np.log1p(n), lengths.mean(), len(set(words)) / n ** 0.8, sum(map(eq, words, words[1:])) / n,
            kinds[1], kinds[5], kinds[2], kinds[3], kinds[4], np.log1p(n / len(lines)), len(set(lines)) / len(lines),
            sum(w.endswith(_MARKS) for w in words) / n, (lengths == 1).mean()]


@dataclass
class AdditiveModel:
    """Bin edges, one table per feature, and one table per chosen pair of features."""

    intercept: float = 0.0
    edges: list[np.ndarray] = field(default_factory=list)
    tables: list[np.ndarray] = field(default_factory=list)
    pairs: list[tuple[int, int]] = field(default_factory=list)
    pair_tables: list[np.ndarray] = field(default_factory=list)

    @property
    def constant(self) -> bool:
        """Whether every text gets the same score, as after training on no labels or on equal ones."""
        return not any(t.any() for t in [*self.tables, *self.pair_tables])

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, j], "right") for j, e in enumerate(self.edges)])

    def margin(self, bins: np.ndarray) -> np.ndarray:
        total = np.full(bins.shape[1], self.intercept)
        for row, table in zip(bins, self.tables):
            total += table[row]
        for (i, j), table in zip(self.pairs, self.pair_tables):
            total += table[bins[i], bins[j]]
        return total

    def score(self, x: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row of features."""
        return _sigmoid(self.margin(self.bins(x))) if len(x) else np.zeros(0)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def _gain(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _tree(g: np.ndarray, h: np.ndarray, depth: int) -> np.ndarray:
    """A regression tree over ordered bins, as the value of each bin; g, h: sums of gradients and weights."""
    left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
    if depth and len(g) > 1:
        gains = _gain(left_g, left_h) + _gain(g.sum() - left_g, h.sum() - left_h)
        at = int(np.argmax(gains)) + 1
        if gains[at - 1] > _gain(g.sum(), h.sum()) + 1e-9:
            return np.concatenate([_tree(g[:at], h[:at], depth - 1), _tree(g[at:], h[at:], depth - 1)])
    return np.full(len(g), g.sum() / (h.sum() + 1.0))


def _grid_tree(g: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, float]:
    """A tree over a grid: one cut across the first feature, then one across the second on each side."""
    best, value = -np.inf, None
    up_g, up_h = np.cumsum(g, 0), np.cumsum(h, 0)
    for at in range(1, len(g)):
        gain, rows = 0.0, []
        for a, b in ((up_g[at - 1], up_h[at - 1]), (up_g[-1] - up_g[at - 1], up_h[-1] - up_h[at - 1])):
            side = _tree(a, b, 1)
            gain += float((2 * side * a - side * side * (b + 1.0 / len(a))).sum())
            rows.append(side)
        if gain > best:
            best, value = gain, np.concatenate([np.tile(rows[0], (at, 1)), np.tile(rows[1], (len(g) - at, 1))])
    return (value, best) if value is not None else (np.zeros_like(g), 0.0)


def fit(x: np.ndarray, y: np.ndarray, bins: int = 24, rounds: int = 120, pairs: int = 4,
        pair_rounds: int = 30, rate: float = 0.15) -> AdditiveModel:
    """Fit by cyclic boosting. With a single label in ``y``, or no rows, every score is the smoothed share of ones."""
    ones = (y.sum() + 0.5) / (len(y) + 1.0)
    model = AdditiveModel(float(np.log(ones / (1 - ones))))
    width = x.shape[1]
    model.edges = [np.unique(np.quantile(x[:, j], np.linspace(0, 1, bins + 1)[1:-1])) if len(x) else np.zeros(0)
                   for j in range(width)]
    model.tables = [np.zeros(len(e) + 1) for e in model.edges]
    if not len(y) or y.min() == y.max():
        return model
    binned = model.bins(x)
    margin = model.margin(binned)

    def sums(cells: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
        p = _sigmoid(margin)
        return np.bincount(cells, y - p, size), np.bincount(cells, p * (1 - p), size)

    for _ in range(rounds):
        for j in range(width):
            step = rate * _tree(*sums(binned[j], len(model.tables[j])), depth=2)
            model.tables[j] += step
            margin += step[binned[j]]

    def grid(i: int, j: int) -> tuple[np.ndarray, float]:
        shape = len(model.tables[i]), len(model.tables[j])
        g, h = sums(binned[i] * shape[1] + binned[j], shape[0] * shape[1])
        return _grid_tree(g.reshape(shape), h.reshape(shape))

    ranked = sorted(((grid(i, j)[1], i, j) for i in range(width) for j in range(i + 1, width)), reverse=True)
    model.pairs = [(i, j) for _, i, j in ranked[:pairs]]
    model.pair_tables = [np.zeros((len(model.tables[i]), len(model.tables[j]))) for i, j in model.pairs]
    for _ in range(pair_rounds):
        for (i, j), table in zip(model.pairs, model.pair_tables):
            step = rate * grid(i, j)[0]
            table += step
            margin += step[binned[i], binned[j]]
    return model


def train(docs: DataFrame, labels: DataFrame, label_col: str = "quality", sample_rows: int = SAMPLE_ROWS) -> AdditiveModel:
    """Fit on at most ``sample_rows`` labelled documents; labels and ids only choose the rows."""
    def run(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([features(t) for t in raw_texts(texts)], pa.list_(pa.float64()))]

    sample = add_text_columns(labelled_sample(docs, labels, label_col, sample_rows), "text",
                              [T.StructField("x", T.ArrayType(T.DoubleType()))], run)
    rows = sorted((r.x, r.label) for r in sample.select("x", "label").toLocalIterator())
    return fit(np.array([x for x, _ in rows]).reshape(-1, len(FEATURES)), np.array([y for _, y in rows], float))


def add_quality(docs: DataFrame, model: AdditiveModel, text_col: str = "text", name: str = "quality_score") -> DataFrame:
    """``docs`` with the probability that a text is of good quality, from its whole text.

    NULL, empty and blank texts get the score of all-zero features. Rows are kept as they
    are, repeated ones included; an existing column ``name`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(texts: pa.Array) -> list[pa.Array]:
        found = np.array([features(t) for t in raw_texts(texts)]).reshape(-1, len(FEATURES))
        return [pa.array(shared.value.score(found))]

    return add_text_columns(docs, text_col, [T.StructField(name, T.DoubleType())], run)


def keep_good(docs: DataFrame, labels: DataFrame, keep_from: float = KEEP_FROM) -> DataFrame:
    """The documents that score at least ``keep_from``, with their own columns.

    The model learns from the labelled documents. Where they teach no difference, because there
    are none or all have the same label, no score speaks against a text and all are kept. Texts
    without any word are rejected in every case.
    """
    name = free_name(docs, "quality_score")
    model, worded = train(docs, labels), docs.where(F.col("text").rlike(r"\S"))
    if model.constant:
        return worded
    return add_quality(worded, model, name=name).where(F.col(name) >= keep_from).select(docs.columns)
