"""Clean texts line by line, then reject the documents that lose too much of theirs.

Each line with a word is held against three rules; one that breaks any of them goes:

* punctuation: some word must end a sentence, and few words may end in runs of marks;
* navigation: few words may be mere separators, as in menus and breadcrumbs;
* boilerplate: a short line must not hold a stock phrase of web pages.

A document is kept when it is long enough, does not repeat itself much and the lines left
hold most of its text. Lines are split at line feeds, words at ASCII white space.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from signalbox.llm.common import add_text_columns, raw_texts

LEAST_WORDS = 50
# Percentages: words inside repeated runs, and characters in lines that were removed.
MOST_REPEATED = 50
MOST_LOST = 40
RUN = 3

SYMBOLS = b"#*$%&|<>"
_NOT_COUNTED = b" \t\n\x0b\x0c\r" + bytes(range(0x80, 0xC0))  # white space and UTF-8 continuation bytes

_SENTENCE_END = re.compile(r"""(?:[.!?:;…]|[。！？；：؟।])["'’”»)\]]*(?=[ \t\x0b\x0c\r]|$)""".encode())
_MARKS = re.compile(rb"[!?#*$%&=~^_]{2,}(?=[ \t\x0b\x0c\r]|$)")
_SEPARATORS = frozenset("| / > › » • · ::".encode().split())
# One word in so many may end in a run of marks, or be a separator.
MARKED_ONE_IN = 5
SEPARATOR_ONE_IN = 8
BOILERPLATE_WORDS = 25
BOILERPLATE = re.compile(
    rb"all rights reserved|click here|cookie policy|enable javascript|licensed under|log in|lorem ipsum|"
    rb"privacy policy|read more|sign up|skip to content|subscribe to our|terms of service|terms of use", re.IGNORECASE)


def fault(line: bytes) -> str | None:
    """The rule that a line breaks, if any; ``line`` holds at least one word."""
    words = line.split()
    n = len(words)
    if sum(map(_SEPARATORS.__contains__, words)) * SEPARATOR_ONE_IN > n:
        return "navigation"
    if not _SENTENCE_END.search(line) or len(_MARKS.findall(line)) * MARKED_ONE_IN > n:
        return "punctuation"
    if n <= BOILERPLATE_WORDS and BOILERPLATE.search(line):
        return "boilerplate"
    return None


def n_characters(text: bytes) -> int:
    """Code points of UTF-8 text that are not ASCII white space."""
    return len(text.translate(None, _NOT_COUNTED))


def n_in_repeated_runs(words: list[bytes], run: int = RUN) -> int:
    """How many words lie in a run of ``run`` words that the text holds twice or more."""
    n = len(words) - run + 1
    if n < 2:
        return 0
    known: dict[bytes, int] = {}
    ids = np.fromiter([known.setdefault(w, len(known)) for w in words], np.int64, len(words))
    runs, distinct = ids[:n], len(known)
    for at in range(1, run):
        if distinct * len(known) >= 1 << 63:
            runs, distinct = np.unique(runs, return_inverse=True)[1], n
        runs, distinct = runs * len(known) + ids[at:at + n], distinct * len(known)
    ordered = np.sort(runs)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    covered = np.zeros(len(words), bool)
    found = np.isin(runs, twice)
    for at in range(run):
        covered[at:at + n] |= found
    return int(covered.sum())


def judge(text: bytes) -> tuple:
    """The fields of ``FIELDS`` for one text."""
    words = text.split()
    lines, seen, again, lost, left = text.split(b"\n"), set(), 0, 0, []
    for line in lines:
        if not line or line.isspace():
            left.append(line)
            continue
        again += line in seen
        seen.add(line)
        if fault(line):
            lost += n_characters(line)
        else:
            left.append(line)
    chars, repeated = n_characters(text), n_in_repeated_runs(words)
    failed = len(words) < LEAST_WORDS or 100 * repeated > MOST_REPEATED * len(words)
    return (len(words), chars, len(text) - len(text.translate(None, SYMBOLS)), again, repeated, lost, failed,
            not failed and 100 * lost <= MOST_LOST * chars, b"\n".join(left))


FIELDS = [T.StructField(name, kind) for name, kind in [
    ("n_words", T.LongType()), ("word_chars", T.LongType()), ("n_symbols", T.LongType()), ("n_dup_lines", T.LongType()),
    ("n_repeat_words", T.LongType()), ("chars_removed", T.LongType()), ("base_failed", T.BooleanType()),
    ("kept", T.BooleanType()), ("clean_text", T.StringType())]]


def clean_lines(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``clean_text``, the measures of the whole text, and whether to keep the document.

    Every row is returned once, repeated rows included. NULL texts count as empty: no words,
    so they fail, and their clean text is empty. Lines without a word stay. Existing columns
    with names of the new ones are replaced.
    """
    types = [pa.int64()] * 6 + [pa.bool_()] * 2 + [pa.binary()]

    def run(texts: pa.Array) -> list[pa.Array]:
        made = zip(*[judge(t or b"") for t in raw_texts(texts)])
        columns = [pa.array(values, kind) for values, kind in zip(made, types)]
        return [*columns[:-1], columns[-1].cast(pa.string())]

    return add_text_columns(docs, text_col, FIELDS, run)


def keep_clean(docs: DataFrame) -> DataFrame:
    """The documents that pass, with their own columns and the faulty lines taken out of ``text``."""
    names = docs.columns
    plain = docs.toDF(*[f"c{i}" for i in range(len(names))])
    text = f"c{[n.lower() for n in names].index('text')}"
    found = clean_lines(plain.withColumn("body", F.col(text)), "body").where("kept")
    return found.select(*[F.col("clean_text" if f"c{i}" == text else f"c{i}").alias(n) for i, n in enumerate(names)])
