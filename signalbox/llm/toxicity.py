"""Toxicity by a linear classifier on character n-grams scaled by naive Bayes ratios.

Each text becomes the set of its hashed character n-grams. From labelled texts, every
n-gram gets the log ratio of its smoothed share in toxic and in other texts; logistic
regression is then fitted on features that are zero or that ratio. A text's score is the
sum of the weights of the n-grams it holds.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalbox.llm.common import add_text_columns, labelled_sample, raw_texts, stored

SIZES = (4, 5, 6)
BITS = 20
SAMPLE_ROWS = 16_000
MAX_FEATURES = 20_000

# A-Z in lower case; white space, digits and ASCII marks all count as one word border.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def grams(text: bytes | None, seen: np.ndarray) -> np.ndarray:
    """Distinct hashed n-grams of a text (bytes, lower case, single borders); ``seen`` is scratch space."""
    plain = b" ".join((text or b"").translate(_FOLD).split())
    if not plain:
        return np.zeros(0, np.int64)
    codes = np.frombuffer(b" " + plain + b" ", np.uint8).astype(np.uint64)
    rolled, found = codes, []
    for size in range(2, max(SIZES) + 1):
        if len(codes) < size:
            break
        rolled = rolled[:-1] * np.uint64(257) + codes[size - 1:]
        if size in SIZES:
            mixed = (rolled + np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15)
            found.append((mixed >> np.uint64(64 - BITS)).astype(np.int64))
    if not found:
        return np.zeros(0, np.int64)
    every = np.concatenate(found)
    turn = np.arange(len(every), dtype=np.int32)
    seen[every] = turn
    return every[seen[every] == turn]


@dataclass
class ToxicityModel:
    """Intercept, and a weight for each hashed n-gram (zero for most)."""

    intercept: float
    weights: np.ndarray

    def score(self, texts: list[bytes | None]) -> np.ndarray:
        seen = np.zeros(1 << BITS, np.int32)
        total = np.array([self.weights[grams(t, seen)].sum() for t in texts], float) + self.intercept
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit_weights(rows: list[np.ndarray], y: np.ndarray, ratio: np.ndarray, penalty: float = 1e-3,
                steps: int = 150) -> tuple[float, np.ndarray]:
    """Logistic regression on ``ratio`` where a row has a feature, by accelerated gradient steps."""
    lengths = np.array([len(r) for r in rows])
    columns = np.concatenate([np.zeros(0, np.int64), *rows])
    owner = np.repeat(np.arange(len(rows)), lengths)
    value = ratio[columns]
    balance = np.where(y == 1, 0.5 / max(y.mean(), 1e-9), 0.5 / max(1 - y.mean(), 1e-9)) ** 0.5
    norm = np.bincount(owner, value * value, len(rows)).max(initial=0) + 1
    rate = 4 / (norm * (balance.max() if len(y) else 1))
    weights, ahead, bias, ahead_bias = np.zeros(len(ratio)), np.zeros(len(ratio)), 0.0, 0.0
    for step in range(steps):
        margin = np.bincount(owner, value * ahead[columns], len(rows)) + ahead_bias
        error = balance * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y)
        slope = np.bincount(columns, value * error[owner], len(ratio)) / len(rows) + penalty * ahead / norm
        scale = rate * 20
        new, new_bias = ahead - scale * slope, ahead_bias - scale * error.mean()
        push = step / (step + 3)
        ahead, ahead_bias = new + push * (new - weights), new_bias + push * (new_bias - bias)
        weights, bias = new, new_bias
    return bias, weights * ratio


def train(docs: DataFrame, labels: DataFrame, label_col: str = "toxic", sample_rows: int = SAMPLE_ROWS,
          max_features: int = MAX_FEATURES) -> ToxicityModel:
    """Fit on at most ``sample_rows`` labelled documents and the ``max_features`` n-grams that tell most.

    Document frequencies are counted in Spark; the regression runs on the driver over the
    selected n-grams only. With no toxic or no other text, every score is the smoothed share.
    """
    def hashed(texts: pa.Array) -> list[pa.Array]:
        seen = np.zeros(1 << BITS, np.int32)
        return [pa.array([grams(t, seen).astype(np.int32) for t in raw_texts(texts)], pa.list_(pa.int32()))]

    sample = stored(add_text_columns(
        labelled_sample(docs, labels, label_col, sample_rows), "text",
        [T.StructField("grams", T.ArrayType(T.IntegerType()))], hashed).drop("text"), "toxicity-sample")
    sizes = {r.label: r.n for r in sample.groupBy("label").agg(F.count("*").alias("n")).collect()}
    toxic, other = sizes.get(1, 0), sizes.get(0, 0)
    share = (toxic + 0.5) / (toxic + other + 1)
    weights = np.zeros(1 << BITS, np.float32)
    if not toxic or not other:
        return ToxicityModel(float(np.log(share / (1 - share))), weights)
    counts = (sample.select("label", F.explode("grams").alias("gram")).groupBy("gram")
              .agg(F.sum("label").alias("p"), F.count("*").alias("n")).where("n >= 5")
              .withColumn("ratio", F.log((F.col("p") + 1) / (toxic + 2)) - F.log((F.col("n") - F.col("p") + 1) / (other + 2)))
              .withColumn("weight", F.abs("ratio") * F.abs(F.col("p") / toxic - (F.col("n") - F.col("p")) / other)))
    chosen = counts.orderBy(F.desc("weight"), "gram").limit(max_features).select("gram", "ratio").toPandas()
    gram, ratio = chosen["gram"].to_numpy(), chosen["ratio"].to_numpy()
    place = np.full(1 << BITS, -1, np.int32)
    place[gram] = np.arange(len(gram))
    lookup = sample.sparkSession.sparkContext.broadcast(place)

    def project(batches):
        for batch in batches:
            held = batch.column(0)
            place = lookup.value[held.flatten().to_numpy()]
            ends = np.append(0, np.cumsum(held.value_lengths().to_numpy()))
            kept = np.append(0, np.cumsum(place >= 0))[ends]  # selected n-grams up to the end of each row
            rows = pa.ListArray.from_arrays(pa.array(kept, pa.int32()), pa.array(place[place >= 0]))
            yield pa.RecordBatch.from_arrays([rows, batch.column(1)], ["x", "label"])

    rows = sample.select("grams", "label").mapInArrow(project, "x array<int>, label int").toArrow()
    x = [np.array(r, np.int64) for r in rows.column("x").to_pylist()]
    bias, fitted = fit_weights(x, rows.column("label").to_numpy().astype(float), ratio)
    weights[gram] = fitted
    return ToxicityModel(float(bias), weights)


def add_toxicity(docs: DataFrame, model: ToxicityModel, text_col: str = "text", name: str = "toxicity") -> DataFrame:
    """``docs`` with the probability that a text is toxic, from its whole text.

    NULL, empty and letterless texts hold no n-gram and get the intercept's score. Rows are
    kept as they are; an existing column ``name`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    return add_text_columns(docs, text_col, [T.StructField(name, T.DoubleType())],
                            lambda texts: [pa.array(shared.value.score(raw_texts(texts)))])
