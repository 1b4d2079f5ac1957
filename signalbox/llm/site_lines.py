"""Drop lines that a large share of a site's pages repeat.

A line counts once per page, and copies of a page count as one page. A line's number of
pages is divided by the site's number of pages; above a ratio the line is boilerplate of that
site and is dropped from all its pages.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from signalbox.llm.common import free_name, stored
from signalbox.llm.simhash import add_fingerprints, with_components

# A menu or footer stands on more than a tenth of a site's pages, whatever the site's size.
# Two pages may share a line by chance, so repetition starts at three.
MAX_RATIO = 0.1
LEAST_PAGES = 3

_BLOCKS = "p|div|li|ul|ol|br|hr|h[1-6]|tr|td|th|table|nav|article|section|header|footer|title|body|head|html|form|pre|blockquote"


def html_lines(html: Column) -> Column:
    """Text of an HTML page, one line per block element; scripts, styles and comments are left out."""
    bare = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", "")
    cut = F.regexp_replace(bare, rf"(?i)</?(?:{_BLOCKS})\b[^<>]*>", "\n")
    # Lines are trimmed one by one: a pattern for blanks around line ends reads long runs of them again and again.
    lines = F.transform(F.split(F.regexp_replace(cut, r"<[^<>]*>", ""), "\n"), lambda x: F.btrim(x, F.lit(" \t\r\f\x0b")))
    text = F.array_join(F.filter(lines, lambda x: x != ""), "\n")
    for name, char in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "), ("&amp;", "&")):
        text = F.replace(text, F.lit(name), F.lit(char))
    return text


def host(url: Column) -> Column:
    """Lower-case host of a URL without port; NULL where there is none."""
    found = F.lower(F.regexp_extract(url, r"^[A-Za-z][\w+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(found != "", found)


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _one_of_near_copies(pages: DataFrame) -> DataFrame:
    """``site`` and ``keys`` of one page for every near-duplicate group of a site."""
    one = F.min("keys").alias("keys")
    prints = stored(add_fingerprints(pages, "body").drop("body").groupBy("site", "simhash").agg(one), "site-pages")
    groups = with_components(prints.select("simhash").distinct())
    return prints.join(groups, "simhash").groupBy("site", "component").agg(one).drop("component")


def boilerplate(docs: DataFrame, site_col: str, text_col: str = "text", max_ratio: float = MAX_RATIO,
                least_pages: int = LEAST_PAGES, near_copies: bool = False) -> DataFrame:
    """``site`` and ``lines`` (64-bit hashes) of the lines above the ratio.

    Pages of a site with the same lines count as one, with ``near_copies`` also those with
    nearly equal fingerprints. Counting aggregates before it shuffles, so one site may hold
    most pages. A site keeps at most (mean lines per page / ratio) hashes.
    """
    lines = F.filter(F.split(F.col(text_col), "\n"), lambda x: F.trim(x) != "")
    keys = docs.select(F.col(site_col).alias("site"), F.array_distinct(F.transform(lines, _key)).alias("keys"),
                       F.col(text_col).alias("body"))
    keys = _one_of_near_copies(keys) if near_copies else keys.select("site", "keys").distinct()
    pages = keys.groupBy("site").agg(F.count("*").alias("pages"))
    counts = keys.select("site", F.explode("keys").alias("line")).groupBy("site", "line").agg(F.count("*").alias("n"))
    often = counts.where(F.col("n") >= least_pages).join(pages, "site").where(F.col("n") > max_ratio * F.col("pages"))
    return often.groupBy("site").agg(F.collect_list("line").alias("lines"))


def drop_site_lines(docs: DataFrame, site_col: str, text_col: str = "text", max_ratio: float = MAX_RATIO,
                    least_pages: int = LEAST_PAGES, near_copies: bool = False) -> DataFrame:
    """``docs`` with the boilerplate lines of their site taken out of the text.

    Every row stays, repeated rows included, also when nothing is left of its text. Blank
    lines are never boilerplate. Pages without a site and NULL texts are left as they are.
    A line that fewer than ``least_pages`` pages hold is kept whatever its ratio. A text that
    a site repeats as a whole is one page, so its lines stay. ``near_copies`` extends this to
    nearly equal texts; it suits a corpus that keeps one of them afterwards, as pages that
    differ in little beside their menu then count as one too.
    """
    site, lines = free_name(docs, "line_site"), free_name(docs, "site_lines")
    # Read back from files, its size is known: Spark broadcasts it, or splits the join on a large site.
    found = stored(boilerplate(docs.where(F.col(site_col).isNotNull()), site_col, text_col, max_ratio, least_pages,
                               near_copies), "site-boilerplate").toDF(site, lines)
    kept = F.array_join(F.filter(F.split(F.col(text_col), "\n"),
                                 lambda x: (F.trim(x) == "") | ~F.array_contains(F.col(lines), _key(x))), "\n")
    return (docs.join(found, docs[site_col] == found[site], "left")
            .withColumn(text_col, F.when(F.col(lines).isNull(), F.col(text_col)).otherwise(kept))
            .select(docs.columns))
