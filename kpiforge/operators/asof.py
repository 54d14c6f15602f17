"""As-of join: each row with the latest earlier row of the same key.

A plain join on the key with a condition on the times pairs every row of a busy key with all its
earlier ones. Here both sides are put in one order instead, and the latest row seen so far is
carried along. Keys are cut into calendar days, so that a key with a large part of all rows is worked on
by many tasks; from one day to the next only each day's last row is carried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(rows: DataFrame, history: DataFrame, key: str, time: str, tie: str, values: list[str], name: str = "latest") -> DataFrame:
    """Every row of ``rows`` with the row of ``history`` that has the same ``key`` and the latest ``time``
    not after its own; of several at that time the one with the largest ``tie``.

    ``rows`` and ``history`` both have ``key`` and ``time``, ``history`` also ``tie`` and ``values``. The result
    has the columns of ``rows`` and ``name``, a struct of the time, the tie and the values found; it is NULL if
    there is no such row, or if ``key`` or ``time`` is. Each row comes back once, in no order; rows of
    ``history`` that repeat change nothing.
    """
    columns = rows.columns
    placed = F.col(key).isNotNull() & F.col(time).isNotNull()
    day = F.to_date(time).alias("day")
    found = F.struct(F.col(time).alias("at"), F.col(tie).alias("tie"), *values)
    past = history.filter(placed).select(F.col(key).alias("key"), day, F.col(time).alias("at"), F.col(tie).alias("tie"), found.alias("past"))
    own = rows.filter(placed).select(F.col(key).alias("key"), day, F.col(time).alias("at"), F.struct(*columns).alias("row"))

    both = past.unionByName(own, allowMissingColumns=True)
    # At the same time history comes first, so that it counts as earlier.
    through_day = Window.partitionBy("key", "day").orderBy("at", F.col("row").isNotNull(), "tie").rowsBetween(Window.unboundedPreceding, 0)
    today = both.withColumn("today", F.last("past", ignorenulls=True).over(through_day)).filter(F.col("row").isNotNull())

    # One row per key and day, for days on which either side has rows.
    days = both.groupBy("key", "day").agg(F.max("past").alias("past"), F.max(F.col("row").isNotNull()).alias("asks"))
    until_day = Window.partitionBy("key").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    before = days.withColumn("before", F.last("past", ignorenulls=True).over(until_day)).filter("asks AND before IS NOT NULL").select("key", "day", "before")

    joined = today.select("key", "day", "row", "today").join(before, ["key", "day"], "left")
    matched = joined.select("row.*", F.coalesce("today", "before").alias(name))
    return matched.unionByName(rows.filter(~placed), allowMissingColumns=True)


def with_next(rows: DataFrame, key: str, time: str, tie: str, values: list[str], name: str = "next") -> DataFrame:
    """Every row with the next one of the same ``key`` by ``time``, ties by ``tie``: a struct of ``values``, NULL
    after the last. ``key`` and ``time`` must not be NULL, and ``tie`` must tell a key's rows apart."""
    found = F.struct(*values)
    dated = rows.withColumn("_day", F.to_date(time))
    within_day = Window.partitionBy(key, "_day").orderBy(time, tie)
    today = dated.withColumn(name, F.lead(found).over(within_day))
    days = dated.groupBy(key, "_day").agg(F.min(F.struct(F.col(time).alias("at"), F.col(tie).alias("tie"), found.alias("row"))).alias("first"))
    later = days.withColumn("_later", F.lead("first").over(Window.partitionBy(key).orderBy("_day"))).select(key, "_day", "_later.row")
    joined = today.join(later, [key, "_day"])
    return joined.select(*rows.columns, F.coalesce(name, "row").alias(name))
