"""Sessions of click events.

Gap-based sessions are rebuilt with ``lag`` over each visitor's events ordered by
time, a flag where the gap exceeds the limit, and a running sum of the flags. The
window is partitioned by visitor, so one task holds one visitor's clicks at a time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.functions.dates import micros_between


def viewed_product(uri: Column | str) -> Column:
    """The product id of a product page, ``/product/<digits>`` before any '?'; NULL for other pages and
    for numbers beyond 64 bits, which name no product."""
    path = F.split(uri, r"\?", 2).getItem(0)
    return F.regexp_extract(path, r"^/product/([0-9]+)$", 1).try_cast("long")


def gap_sessions(events: DataFrame, key: str, time: str, tie: str, gap_seconds: int) -> DataFrame:
    """Number the visits of each ``key``: a new visit starts when more than
    ``gap_seconds`` passed since the key's previous event (ordered by ``time``, then
    ``tie``). Adds ``visit_number`` (1, 2, ...)."""
    w = Window.partitionBy(key).orderBy(time, tie)
    prev = F.lag(time).over(w)
    gap = micros_between(prev, F.col(time))
    starts = F.when(prev.isNull() | (gap > F.lit(gap_seconds * 1_000_000)), 1).otherwise(0)
    flagged = events.withColumn("_start", starts)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return flagged.withColumn("visit_number", F.sum("_start").over(running).cast("long")).drop("_start")
