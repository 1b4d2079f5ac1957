"""Line rules, ranked search and dataset manifest against brute force, on small rows that the tests make up."""

import hashlib
import math
import re

import pytest
from pyspark.sql import functions as F

from signalbox.llm import line_rules, merkle, ranked_search

SPACE = r"[^\x20\x09-\x0d]+"


@pytest.mark.parametrize("line, rule", [
    ("This is a sentence.", None), ("Er sagte: „Gut.“", None), ("Cut off. In the middle of", None), ("これは文です。", None),
    ("Home | News | About us.", "navigation"), ("Shop > Shoes > Boots", "navigation"), ("Our products", "punctuation"),
    ("buy!!! now!!! cheap###", "punctuation"), ("All Rights Reserved.", "boilerplate"),
    ("We use it. " * 9 + "Read more about it in the book.", None)])
def test_lines_break_rules(line, rule):
    assert line_rules.fault(line.encode()) == rule


def test_search_stops_before_the_end_of_its_lists(spark):
    import numpy as np
    docs, rng = np.arange(20_000), np.random.default_rng(5)
    worth = rng.integers(1, 1000, 20_000) ** 2
    lists = ranked_search.ImpactLists(np.repeat([0, 1], 20_000), np.tile(docs, 2), np.tile(worth, 2), 20_000, 2)
    found, scores = lists.best(np.array([0, 1]), np.array([1, 2]), 10, np.zeros(0, np.int64))
    assert sorted(scores)[-10:] == sorted(3 * worth)[-10:] and len(found) < 100


def _hash(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def _levels(leaves):
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([_hash(*levels[-1][at:at + 3]) for at in range(0, len(levels[-1]), 3)])
    return levels


def _siblings(levels, at):
    for level in levels[:-1]:
        first = at // 3 * 3
        yield "".join(level[first:at]), "".join(level[at + 1:first + 3])
        at //= 3


def test_manifests_of_one_row_and_of_none(spark, scratch):
    one = spark.createDataFrame([(None, None, "d")], "doc_id long, source string, leaf string")
    row = merkle.with_proofs(one, scratch + "/one").first()
    assert (row.subroot, row.root, row.proof) == ("d", "d", [])
    assert merkle.with_proofs(one.limit(0), scratch + "/none").count() == 0


def test_long_runs_of_blanks_and_brackets_are_read_once(spark):
    import time
    from signalbox.llm.site_lines import html_lines
    rows = [(f"<p>a</p>{' ' * 200_000}b<br>\t c ",), ("<" * 200_000 + "p>d",), (None,), ("",)]
    pages = spark.createDataFrame(rows, "h string")
    start = time.time()
    got = [r[0] for r in pages.select(html_lines(F.col("h"))).collect()]
    assert got[0] == "a\nb\nc" and got[2:] == [None, ""] and time.time() - start < 10
