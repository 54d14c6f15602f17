"""How long buyers take to order again, as a survival curve."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions.dates import micros_between
from kpiforge.operators.cleaning import placed_orders
from kpiforge.sources.tables import read_table

_DAY = 86_400_000_000


def waits(orders: DataFrame) -> DataFrame:
    """Per shopper the whole days from the first order to the second (reordered = 1), or, after a single
    order, to the latest order of all (reordered = 0)."""
    placed = placed_orders(orders.select("order_id", "user_id", "created_at")).filter("user_id IS NOT NULL")
    # The two earliest times per shopper, from partial results per task; two orders may share a time.
    first = placed.groupBy("user_id", "created_at").agg(F.count("*").alias("n")).groupBy("user_id").agg(F.min(F.struct("created_at", "n")).alias("first"), F.count("*").alias("times"))
    later = placed.join(first.filter("times > 1 AND first.n = 1"), "user_id").filter(F.col("created_at") > F.col("first.created_at")).groupBy("user_id").agg(F.min("created_at").alias("second"))
    last = placed.agg(F.max("created_at").alias("last"))
    second = F.when(F.col("first.n") > 1, F.col("first.created_at")).otherwise(F.col("second"))
    ends = first.join(later, "user_id", "left").crossJoin(F.broadcast(last)).select("user_id", "first.created_at", second.alias("second"), "last")
    days = F.floor(micros_between(F.col("created_at"), F.coalesce("second", "last")) / F.lit(_DAY)).cast("long")
    return ends.select("user_id", days.alias("days"), F.col("second").isNotNull().cast("long").alias("reordered"))


def survival_curve(waits: DataFrame) -> DataFrame:
    """The Kaplan-Meier estimate from one row per subject with ``days`` and ``reordered`` (1, or 0 if that
    hadn't happened when observation ended).

    One row per number of days at which someone reordered: at_risk, who had been observed that long without
    a reorder before; reordered; and waiting_share, the share still waiting afterwards.
    """
    counts = waits.groupBy("days").agg(F.count("*").alias("all"), F.sum("reordered").alias("reordered"))
    # One row per day from here on, a few thousand for any number of shoppers.
    onwards = Window.orderBy(F.desc("days"))
    at_risk = counts.withColumn("at_risk", F.sum("all").over(onwards)).filter("reordered > 0")
    share = F.product(1 - F.col("reordered") / F.col("at_risk")).over(Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0))
    return at_risk.select("days", "at_risk", "reordered", share.alias("waiting_share"))


def repeat_purchase_survival(spark: SparkSession, folder: str) -> DataFrame:
    """Share of buyers still without a second order after each number of days."""
    return survival_curve(waits(read_table(spark, folder, "shop_orders", "order_id", "user_id", "created_at")))


REPEAT_PURCHASE_SURVIVAL_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, created_at FROM shop_orders WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
r AS (SELECT user_id, created_at, lead(created_at) OVER w AS second, row_number() OVER w AS n FROM o WINDOW w AS (PARTITION BY user_id ORDER BY created_at, order_id)),
w AS (SELECT (epoch_us(coalesce(second, (SELECT max(created_at) FROM o))) - epoch_us(created_at)) // 86400000000 AS days, second IS NOT NULL AS again FROM r WHERE n = 1),
d AS (SELECT days, (SELECT count(*) FROM w v WHERE v.days >= w.days) AS at_risk, count(*) AS reordered FROM w WHERE again GROUP BY days)
SELECT days, at_risk, reordered, product(1 - reordered / at_risk) OVER (ORDER BY days) AS waiting_share FROM d
"""
