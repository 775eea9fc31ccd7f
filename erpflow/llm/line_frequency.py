"""Removal of boilerplate lines: lines that recur on much of their site.

For every site, the share of pages that contain a line is the number of its
pages with that line over the number of its pages.  Pages with the same text
count once, so that a page which was copied many times doesn't turn its own
content into boilerplate.  Lines above a share are taken out of all pages of
that site.

Short lines can recur by chance, long ones hardly: the share falls with the
square of a line's length, down to a hundredth of that of short lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from erpflow.llm.tables import stored

#: Share of a site's pages from which a short line is boilerplate, and the pages it must be on at least.
BOILERPLATE_RATIO = 0.1
MIN_PAGES = 5
#: Characters up to which a line is short, and the smallest part of the ratio that holds for long ones.
SHORT_LINE = 60
LONG_LINE_PART = 0.01


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _needed_share(characters: Column, ratio: float) -> Column:
    part = F.pow(F.lit(float(SHORT_LINE)) / F.greatest(characters, F.lit(SHORT_LINE)), 2)
    return ratio * F.greatest(part, F.lit(LONG_LINE_PART))


def boilerplate_lines(
    docs: DataFrame, *, site_col: str = "source", text_col: str = "text", ratio: float = BOILERPLATE_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """(``site``, ``line_keys``): hashes of each site's boilerplate lines.

    A site's number of them is limited by the mean length of its pages, whatever
    its size, so the array stays short.
    """
    pages = docs.select(F.col(site_col).alias("site"), F.col(text_col).alias("text")).where("site is not null and text is not null")
    lines = F.array_distinct(F.transform(F.split("text", "\n"), lambda line: F.struct(_line_key(line).alias("line"), F.length(F.trim(line)).alias("characters"))))
    keyed = pages.select("site", F.xxhash64("text").alias("page"), F.inline(lines)).where("characters > 0")
    on_pages = keyed.distinct().groupBy("site", "line").agg(F.count("*").alias("n"), F.max("characters").alias("characters")).where(F.col("n") >= min_pages)
    totals = pages.select("site", F.xxhash64("text").alias("page")).distinct().groupBy("site").agg(F.count("*").alias("pages"))
    frequent = stored(on_pages, "line-counts").join(stored(totals, "site-pages"), "site").where(F.col("n") > _needed_share(F.col("characters"), ratio) * F.col("pages"))
    return frequent.groupBy("site").agg(F.collect_list("line").alias("line_keys"))


def drop_boilerplate_lines(
    docs: DataFrame, *, site_col: str = "source", text_col: str = "text", ratio: float = BOILERPLATE_RATIO, min_pages: int = MIN_PAGES
) -> DataFrame:
    """``docs`` with boilerplate lines taken out of ``text_col``.

    All rows and columns stay, in their order; ``dropped_lines`` (int) is added,
    or replaced.  Lines end at ``\\n`` and are compared without the spaces
    around them; blank lines never count.  A page of which nothing is left has
    an empty text.  Texts that are null or have no site are left as they are,
    and so are sites where no line is on ``min_pages`` pages.
    """
    drop = stored(boilerplate_lines(docs, site_col=site_col, text_col=text_col, ratio=ratio, min_pages=min_pages), "boilerplate")
    drop = drop.select(F.col("site").alias("__site"), F.col("line_keys").alias("__line_keys"))
    joined = docs.join(drop, docs[site_col] == F.col("__site"), "left")
    lines = F.split(F.col(text_col), "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("__line_keys", _line_key(line)))
    changed = F.col("__line_keys").isNotNull() & F.col(text_col).isNotNull()
    return joined.withColumns(
        {
            text_col: F.when(changed, F.array_join(kept, "\n")).otherwise(F.col(text_col)),
            "dropped_lines": F.when(changed, F.size(lines) - F.size(kept)).otherwise(F.lit(0)),
        }
    ).drop("__site", "__line_keys")


def documents_without_boilerplate(spark: SparkSession, source_dir: str) -> DataFrame:
    """All documents without the lines that recur across their source."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    return drop_boilerplate_lines(docs).select("doc_id", "source", "dropped_lines", "text")
