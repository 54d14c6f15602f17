"""Shopper-level reports: lifetime summaries, RFM scores, first versus repeat revenue,
demographics and duplicate accounts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions.dates import micros_between, month_key
from kpiforge.functions.numbers import money
from kpiforge.operators.cleaning import one_per_key, placed_orders, strip_space
from kpiforge.operators.ranking import quintile_score
from kpiforge.plans import sqltext as q
from kpiforge.session import checkpoint_root
from kpiforge.sources.tables import read_table

def _zero():
    return F.lit(0).cast("decimal(28,4)")


def shopper_orders_with_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Placed orders with a shopper (one per order_id) and their lines' exact revenue
    and line count (lines one per id; an order without lines has 0 and NULL).

    Orders and per-order line totals are both keyed by order_id, so the join reuses
    the partitioning of the two aggregations.
    """
    orders = placed_orders(
        read_table(spark, folder, "shop_orders", "order_id", "user_id", "created_at").filter(
            F.col("user_id").isNotNull()
        )
    )
    items = one_per_key(read_table(spark, folder, "order_items", "id", "order_id", "sale_price"), "id")
    per_order = items.groupBy("order_id").agg(F.sum("sale_price").alias("revenue"), F.count(F.lit(1)).alias("lines"))
    return orders.join(per_order, "order_id", "left").withColumn("lines", F.coalesce("lines", F.lit(0)))


_ORDERS_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, created_at FROM shop_orders
           WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
l AS (SELECT order_id, sum(sale_price) AS revenue, count(*) AS lines
      FROM (SELECT DISTINCT id, order_id, sale_price FROM order_items) GROUP BY order_id)
SELECT o.*, l.revenue, coalesce(l.lines, 0) AS lines FROM o LEFT JOIN l USING (order_id)
"""


def customer_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Lifetime purchase summary per shopper with at least one placed order."""
    o = shopper_orders_with_revenue(spark, folder)
    g = o.groupBy("user_id").agg(
        F.min("created_at").alias("first_order_at"),
        F.max("created_at").alias("last_order_at"),
        F.count(F.lit(1)).alias("orders"),
        F.sum("lines").cast("long").alias("lines"),
        F.coalesce(F.sum("revenue"), _zero()).alias("rev"),
    )
    return g.select("user_id", "first_order_at", "last_order_at", "orders", "lines", money("rev").alias("revenue"))


CUSTOMER_SUMMARY_SQL = """
WITH o AS ({orders})
SELECT user_id, min(created_at) AS first_order_at, max(created_at) AS last_order_at, count(*) AS orders,
       CAST(sum(lines) AS BIGINT) AS lines, CAST(round(coalesce(sum(revenue), 0), 2) AS DOUBLE) AS revenue
FROM o GROUP BY user_id
""".format(orders=_ORDERS_SQL)

# Point in time from which recency is measured.
RFM_AS_OF = dt.datetime(2026, 1, 1)


def rfm_measures(spark: SparkSession, folder: str, as_of: dt.datetime = RFM_AS_OF) -> DataFrame:
    """Per buying shopper: recency_days (whole days from the last order to ``as_of``),
    frequency (orders) and monetary (exact revenue of their lines, rounded, 0 if none)."""
    o = shopper_orders_with_revenue(spark, folder)
    per = o.groupBy("user_id").agg(
        F.max("created_at").alias("last"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("revenue"), _zero()).alias("mon"),
    )
    ref = F.lit(as_of).cast("timestamp_ntz")
    per = per.withColumn("recency_days", F.floor(micros_between("last", ref) / F.lit(86_400_000_000)).cast("long"))
    return per.select("user_id", "recency_days", "frequency", "mon", money("mon").alias("monetary"))


def rfm_segments(spark: SparkSession, folder: str, as_of: dt.datetime = RFM_AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores from 1 to 5 for every buying shopper.

    A score is ``1 + floor(5 * (shoppers strictly worse) / N)``, so ties share a
    score and 5 is best. "Strictly worse" counts come from a distributed histogram
    rank (:func:`kpiforge.operators.ranking.quintile_score`), never from a window over
    all shoppers in one task.
    """
    checkpoint_root(spark)
    per = rfm_measures(spark, folder, as_of).checkpoint()
    scored = quintile_score(per, "recency_days", "r_score", descending=True)
    scored = quintile_score(scored, "frequency", "f_score")
    scored = quintile_score(scored, "mon", "m_score")
    return scored.select("user_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


RFM_SEGMENTS_SQL = """
WITH o AS ({orders}),
p AS (SELECT user_id, CAST(floor(date_diff('second', max(created_at), TIMESTAMP '2026-01-01 00:00:00') / 86400) AS BIGINT)
             AS recency_days, count(*) AS frequency, coalesce(sum(revenue), 0) AS mon FROM o GROUP BY user_id)
SELECT user_id, recency_days, frequency, CAST(round(mon, 2) AS DOUBLE) AS monetary,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY recency_days DESC) - 1) / count(*) OVER ()) AS INTEGER) AS r_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY frequency) - 1) / count(*) OVER ()) AS INTEGER) AS f_score,
       CAST(1 + floor(5 * (rank() OVER (ORDER BY mon) - 1) / count(*) OVER ()) AS INTEGER) AS m_score
FROM p
""".format(orders=_ORDERS_SQL)


def new_vs_returning_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly revenue from shoppers' first orders versus their later orders.

    A shopper's first order is the earliest, ties by smaller order_id; it is found
    with a per-shopper ``min`` of (created_at, order_id), an aggregation rather than
    a window, so a very active shopper is no hot spot.
    """
    o = shopper_orders_with_revenue(spark, folder)
    first = o.groupBy("user_id").agg(F.min(F.struct("created_at", "order_id")).alias("f")).select(
        F.col("f.order_id").alias("first_order_id")
    )
    tagged = o.join(first, o["order_id"] == first["first_order_id"], "left").withColumn(
        "is_first", F.col("first_order_id").isNotNull()
    )
    g = tagged.groupBy(month_key("created_at").alias("Month")).agg(
        F.count(F.when(F.col("is_first"), 1)).alias("new_customers"),
        F.coalesce(F.sum(F.when(F.col("is_first"), F.col("revenue"))), _zero()).alias("new_rev"),
        F.coalesce(F.sum(F.when(~F.col("is_first"), F.col("revenue"))), _zero()).alias("ret_rev"),
    )
    return g.select("Month", "new_customers", money("new_rev").alias("new_revenue"), money("ret_rev").alias("returning_revenue"))


NEW_VS_RETURNING_REVENUE_SQL = """
WITH o AS ({orders}),
f AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY created_at, order_id) = 1 AS is_first FROM o)
SELECT strftime(created_at, '%Y-%m') AS Month, count(CASE WHEN is_first THEN 1 END) AS new_customers,
       CAST(round(coalesce(sum(CASE WHEN is_first THEN revenue END), 0), 2) AS DOUBLE) AS new_revenue,
       CAST(round(coalesce(sum(CASE WHEN NOT is_first THEN revenue END), 0), 2) AS DOUBLE) AS returning_revenue
FROM f GROUP BY 1
""".format(orders=_ORDERS_SQL)


def demographic_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue, orders and buyers by shopper age band ('20-29', 'unknown') and gender."""
    o = shopper_orders_with_revenue(spark, folder)
    s = read_table(spark, folder, "shoppers", "id", "age", "gender").withColumnRenamed("id", "user_id")
    j = o.join(s, "user_id")
    lo = (F.floor(F.col("age") / 10) * 10).cast("long")
    band = F.when(F.col("age").isNull(), F.lit("unknown")).otherwise(F.concat(lo.cast("string"), F.lit("-"), (lo + 9).cast("string")))
    g = j.groupBy(band.alias("age_band"), "gender").agg(
        F.countDistinct("user_id").alias("buyers"),
        F.count(F.lit(1)).alias("orders"),
        F.coalesce(F.sum("revenue"), _zero()).alias("rev"),
    )
    return g.select("age_band", "gender", "buyers", "orders", money("rev").alias("revenue"))


DEMOGRAPHIC_REVENUE_SQL = """
WITH o AS ({orders}),
j AS (SELECT o.*, s.age, s.gender FROM o JOIN shoppers s ON o.user_id = s.id)
SELECT CASE WHEN age IS NULL THEN 'unknown'
            ELSE CAST(CAST(floor(age / 10) * 10 AS BIGINT) AS VARCHAR) || '-' || CAST(CAST(floor(age / 10) * 10 + 9 AS BIGINT) AS VARCHAR) END AS age_band,
       gender, count(DISTINCT user_id) AS buyers, count(*) AS orders,
       CAST(round(coalesce(sum(revenue), 0), 2) AS DOUBLE) AS revenue
FROM j GROUP BY ALL
""".format(orders=_ORDERS_SQL)


def duplicate_shopper_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """E-mail addresses (trimmed, lower-cased) registered by two or more shopper ids.

    The ids of one address are gathered with ``collect_list``; an address is shared by
    a handful of accounts, so each list stays small.
    """
    s = read_table(spark, folder, "shoppers", "id", "email", "created_at").filter(F.col("email").isNotNull())
    keyed = s.withColumn("email_key", F.lower(strip_space("email")))
    g = keyed.groupBy("email_key").agg(
        F.count(F.lit(1)).alias("accounts"),
        F.array_sort(F.collect_list("id")).alias("shopper_ids"),
        F.min(F.struct("created_at", "id")).alias("k"),
    )
    return g.filter(F.col("accounts") >= 2).select("email_key", "accounts", "shopper_ids", F.col("k.id").alias("kept_id"))


DUPLICATE_SHOPPER_ACCOUNTS_SQL = """
WITH s AS (SELECT id, lower(trim(email)) AS email_key, created_at FROM shoppers WHERE email IS NOT NULL)
SELECT email_key, count(*) AS accounts, list(id ORDER BY id) AS shopper_ids,
       arg_min(id, (created_at, id)) AS kept_id
FROM s GROUP BY email_key HAVING count(*) >= 2
"""
