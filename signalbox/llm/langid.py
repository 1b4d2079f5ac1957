"""Language identification by known words first, then by shorter and shorter n-grams.

A word seen in training scores by its log frequency in each language. An unseen word is
cut into character n-grams with word borders; the longest length at which any n-gram is
known decides, and shorter ones are tried only when none is.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalbox.llm.common import add_text_columns, labelled_sample

SAMPLE_ROWS = 6_000
LONGEST = 5
MAX_CACHED = 300_000
UNDETERMINED = "und"

_WORD = re.compile(r"[^\W\d_]+")


class LanguageModel(dict):
    """Maps a word to its row in a matrix of per-language scores; unseen words are added when looked up.

    ``counts`` holds (word, language, count).
    """

    def __init__(self, counts: list[tuple[str, str, int]]):
        super().__init__()
        self.languages = sorted({lang for _, lang, _ in counts})
        at = {lang: i for i, lang in enumerate(self.languages)}
        known: dict[str, np.ndarray] = {}
        grams: dict[str, np.ndarray] = {}
        for word, lang, n in counts:
            for held, keys in ((known, [word]), (grams, self._grams(word))):
                for key in keys:
                    if key not in held:
                        held[key] = np.zeros(len(at), np.float32)
                    held[key][at[lang]] += n
        self.grams = self._log_shares(grams, by_size=True)
        shares = self._log_shares(known, by_size=False)
        self.scores = np.zeros((len(shares) + MAX_CACHED, len(at)), np.float32)
        for row, (word, score) in enumerate(shares.items()):
            self[word] = row
            self.scores[row] = score
        self.known = len(self)

    @staticmethod
    def _grams(word: str) -> list[str]:
        word = f"^{word}$"
        return [word[i:i + n] for n in range(1, LONGEST + 1) for i in range(len(word) - n + 1)]

    def _log_shares(self, counts: dict[str, np.ndarray], by_size: bool) -> dict[str, np.ndarray]:
        """Smoothed log frequency in each language, less the mean over languages."""
        if not counts:
            return {}
        sizes = np.array([len(k) if by_size else 0 for k in counts])
        table = np.stack(list(counts.values()))
        for size in np.unique(sizes):
            part = table[sizes == size] + 0.5
            part = np.log(part / part.sum(0))
            table[sizes == size] = part - part.mean(1, keepdims=True)
        return dict(zip(counts, table))

    def __missing__(self, word: str) -> int:
        padded, row = f"^{word}$", len(self)
        self.scores[row] = 0
        for n in range(LONGEST, 0, -1):
            found = [s for i in range(len(padded) - n + 1) if (s := self.grams.get(padded[i:i + n])) is not None]
            if found and (n > 1 or len(found) > 2):
                self.scores[row] = np.mean(found, axis=0)
                break
        self[word] = row
        return row

    def predict(self, text: str | None) -> tuple[str, float]:
        """The likeliest language of a whole text and its share of the probability."""
        words = _WORD.findall(text.lower()) if text else []
        # Fractions and raised digits count as word characters, but are no letters.
        if not words or not self.languages or not any(map(str.isalpha, text)):
            return UNDETERMINED, 0.0
        total = np.zeros(len(self.languages))
        for at in range(0, len(words), 50_000):
            part = words[at:at + 50_000]
            if len(self) + len(part) > len(self.scores):  # forget the unseen words, keep the learned ones
                for old in list(self)[self.known:]:
                    del self[old]
            rows = np.fromiter(map(self.__getitem__, part), np.int64, len(part))
            total += self.scores[rows].sum(0)
        share = np.exp(total - total.max())
        best = int(np.argmax(total))
        return self.languages[best], float(share[best] / share.sum())


def train(docs: DataFrame, lang_col: str = "lang", text_col: str = "text", id_col: str = "doc_id",
          sample_rows: int = SAMPLE_ROWS, least: int = 2) -> list[tuple[str, str, int]]:
    """Word counts per language over at most ``sample_rows`` documents of known language.

    Words are counted in Spark; those seen fewer than ``least`` times in a language are left
    out and later handled by their n-grams.
    """
    def run(texts: pa.Array) -> list[pa.Array]:
        return [pa.array([_WORD.findall(t.lower()) if t else [] for t in texts.to_pylist()], pa.list_(pa.string()))]

    sample = labelled_sample(docs, docs, lang_col, sample_rows, id_col, text_col)
    counts = (add_text_columns(sample, "text", [T.StructField("words", T.ArrayType(T.StringType()))], run)
              .select(F.col("label").alias("lang"), F.explode("words").alias("word")).groupBy("word", "lang").count()
              .where(F.col("count") >= least))
    return sorted(map(tuple, counts.toLocalIterator()))


def add_language(docs: DataFrame, counts: list[tuple[str, str, int]], text_col: str = "text",
                 name: str = "lang_pred", score_name: str = "lang_score") -> DataFrame:
    """``docs`` with the predicted language of each whole text and its probability.

    NULL texts and texts without a letter get ``und`` and score 0; so does every text when
    nothing was learned. Equal scores go to the language first in order. Rows are kept as
    they are; existing columns of these names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(counts)
    held: list[LanguageModel] = []

    def run(texts: pa.Array) -> list[pa.Array]:
        if not held:
            held.append(LanguageModel(shared.value))
        found = [held[0].predict(t) for t in texts.to_pylist()]
        return [pa.array([x for x, _ in found], pa.string()), pa.array([s for _, s in found], pa.float64())]

    return add_text_columns(docs, text_col, [
        T.StructField(name, T.StringType()), T.StructField(score_name, T.DoubleType())], run)
