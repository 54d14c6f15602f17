"""Removal of lines that a site repeats across its pages.

A line's frequency is the number of a host's pages with the line over all its pages. Copies of a page
count once, edited ones too: otherwise a page that is copied often enough would make its own lines
boilerplate. Edited copies are told by their least word hashes, which edits seldom change, and each page is linked
with the smallest page it shares some with, not with all.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.session import job_folder

# A line is boilerplate if it is on this share of its host's different pages, and on at least two.
BOILERPLATE_RATIO = 0.03

# A page's distinct words are dealt into so many bands, and the least hashes of each band are its key.
BANDS = 4
BAND_WORDS = 4

_SPACE = " \t\r\x0b\x0c"


def _has_text(line: Column) -> Column:
    return F.btrim(line, F.lit(_SPACE)) != ""


def page_copies(pages: DataFrame) -> DataFrame:
    """Each page with a page that it's a copy of, as (page, original), from ``page``, an integer, and ``text``.

    Pages that agree in a band's ``BAND_WORDS`` least hashes are taken for copies. Pages with one
    changed word in twenty still agree in one of the bands nearly always, unrelated ones hardly ever. A band
    with fewer words tells nothing; pages of so few words stand for themselves.
    """
    words = F.array_sort(F.array_distinct(F.transform(F.split("text", r"[\x20\x09-\x0D]+"), lambda word: F.xxhash64(word))))
    hashed = pages.select("page", words.alias("words"))

    def key(band: int) -> Column:
        return F.slice(F.filter("words", lambda h: F.pmod(h, F.lit(BANDS)) == band), 1, BAND_WORDS)

    keys = F.array(*map(key, range(BANDS)))
    bands = hashed.select("page", F.explode(keys).alias("key")).filter(F.size("key") == BAND_WORDS).select("page", F.xxhash64("key").alias("key"))
    first = bands.groupBy("key").agg(F.min("page").alias("original"), F.count("*").alias("n")).filter("n > 1").drop("n")
    return bands.join(first, "key").groupBy("page").agg(F.min("original").alias("original"))


def boilerplate_lines(pages: DataFrame, host: str, ratio: float) -> DataFrame:
    """Per host, the 64-bit hashes of its boilerplate lines: (host, lines).

    A host has at most (mean lines per page) / ratio such lines.
    """
    seen = pages.select(F.col(host).cast("string").alias("host"), F.xxhash64("text").alias("page"), "text").filter("text IS NOT NULL")
    copies = page_copies(seen.select("page", "text"))
    copies.write.parquet(folder := job_folder(pages.sparkSession, "page-copies"))
    copies = pages.sparkSession.read.schema("page long, original long").parquet(folder)

    def originals(rows: DataFrame) -> DataFrame:
        return rows.join(copies, "page", "left").withColumn("page", F.coalesce("original", "page")).drop("original")

    totals = originals(seen.select("host", "page")).groupBy("host").agg(F.countDistinct("page").alias("total"))
    distinct = F.array_distinct(F.transform(F.filter(F.split("text", "\n"), _has_text), lambda line: F.xxhash64(line)))
    lines = originals(seen.select("host", "page", F.explode(distinct).alias("line")))
    found = lines.groupBy("host", "line").agg(F.countDistinct("page").alias("found")).filter("found > 1").alias("l")
    often = found.join(totals.alias("t"), F.col("l.host").eqNullSafe(F.col("t.host"))).filter(F.col("found") >= ratio * F.col("total"))
    return often.groupBy("l.host").agg(F.collect_list("line").alias("lines"))


def drop_boilerplate(pages: DataFrame, host: str = "source", ratio: float = BOILERPLATE_RATIO) -> DataFrame:
    """``pages`` with boilerplate lines cut from ``text``, and ``n_dropped``, their number.

    Lines end at a line feed and are compared whole. Lines of white space stay. A NULL text stays
    NULL with nothing dropped; a text of boilerplate alone becomes empty; pages without a host
    are one host. Other columns are kept, except one named ``n_dropped``, which is replaced.

    The boilerplate of all hosts is written first, so that Spark knows its size and moves the
    texts only if it is too large to send to every task.
    """
    spark = pages.sparkSession
    boilerplate_lines(pages, host, ratio).write.parquet(folder := job_folder(spark, "boilerplate"))
    known = spark.read.schema("host string, lines array<long>").parquet(folder)
    names = [c for c in pages.columns if c != "n_dropped"]
    # The page's own columns stand in a struct, so that no name can clash.
    held = pages.select(F.struct(*names).alias("page"), F.col(host).cast("string").alias("own_host"), F.split("text", "\n").alias("own"))
    joined = held.join(known, F.col("own_host").eqNullSafe(F.col("host")), "left")
    kept = F.filter("own", lambda line: ~_has_text(line) | ~F.array_contains("lines", F.xxhash64(line)))
    cut = joined.select("page", F.size("own").alias("before"), F.when(F.col("lines").isNotNull(), kept).alias("kept"))
    dropped = F.when(F.col("kept").isNull(), 0).otherwise(F.col("before") - F.size("kept")).cast("long")
    text = F.when(dropped > 0, F.array_join("kept", "\n")).otherwise(F.col("page.text"))
    return cut.select(*(text.alias(c) if c == "text" else F.col("page")[c].alias(c) for c in names), dropped.alias("n_dropped"))


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's text without the lines that its source repeats across documents."""
    documents = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    return drop_boilerplate(documents.select("doc_id", "source", "text"))
