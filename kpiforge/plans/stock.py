"""How much of each product its distribution center should hold."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.operators.cleaning import strip_space
from kpiforge.operators.joins import sold_lines
from kpiforge.sources.tables import read_table

PERIOD_DAYS = 14
PAST_DAYS = 365
COVERED_PERCENT = 95


def stock_levels_frame(lines: DataFrame) -> DataFrame:
    """Per product the least stock that covers the demand of 95 percent of its periods.

    A period is any run of 14 days within the 365 days before the latest day with a sale, which may be
    unfinished. A product's periods start with its first sale at the earliest. Cancelled lines are no
    demand. Lines are counted per product and day first, so what follows is bounded by the catalog.
    """
    wanted = lines.filter(F.coalesce(F.lower(strip_space("status")) != "cancelled", F.lit(True)))
    keys = ["product_id", "distribution_center_id"]
    sold = wanted.groupBy(*keys, F.to_date("order_created_at").alias("day")).agg(F.count("*").alias("units"))
    latest = sold.agg(F.max("day").alias("latest"))
    first_sale = F.min("day").over(Window.partitionBy("product_id"))
    days = sold.withColumn("first_sale", first_sale).crossJoin(F.broadcast(latest)).select(
        *keys, "day", "units",
        F.greatest("first_sale", F.date_sub("latest", PAST_DAYS)).alias("first_start"),
        F.date_sub("latest", PERIOD_DAYS).alias("last_start"),
    )
    # A sale counts in every period around it; days outside all periods keep their product in the result.
    low, high = F.greatest(F.date_sub("day", PERIOD_DAYS - 1), "first_start"), F.least("day", "last_start")
    periods = (F.date_diff("last_start", "first_start") + 1).cast("long").alias("periods")
    starts = F.explode_outer(F.when(low <= high, F.sequence(low, high))).alias("start")
    demand = days.filter("first_start <= last_start").select(*keys, "units", periods, starts).groupBy(*keys, "periods", "start").agg(F.sum("units").alias("demand"))
    # At most 352 periods per product have a demand; the others have none.
    found = demand.groupBy(*keys, "periods").agg(F.sort_array(F.collect_list(F.when(F.col("start").isNotNull(), F.col("demand")))).alias("demands"))
    covered = F.ceil(F.col("periods") * COVERED_PERCENT / F.lit(100)).cast("int")
    place = covered - (F.col("periods").cast("int") - F.size("demands"))
    level = F.when(place > 0, F.get("demands", place - 1)).otherwise(F.lit(0))
    return found.select(*keys, "periods", level.cast("long").alias("stock_level"), F.coalesce(F.array_max("demands"), F.lit(0)).cast("long").alias("peak_demand"))


def product_stock_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Units of each product to hold, so that 95 percent of two-week periods of the past year are covered."""
    tables = (read_table(spark, folder, name) for name in ("order_items", "shop_orders", "products"))
    return stock_levels_frame(sold_lines(*tables, item_columns=("status",), product_columns=("distribution_center_id",)))


PRODUCT_STOCK_LEVELS_SQL = """
WITH u AS (SELECT DISTINCT i.id, i.product_id, p.distribution_center_id, CAST(o.created_at AS DATE) AS day
           FROM order_items i JOIN shop_orders o ON o.order_id = i.order_id JOIN products p ON p.id = i.product_id
           WHERE o.created_at IS NOT NULL AND NOT regexp_full_match(lower(i.status), '\\s*cancelled\\s*')),
p AS (SELECT product_id, distribution_center_id, min(day) AS first FROM u GROUP BY ALL),
s AS (SELECT CAST((SELECT max(day) FROM u) - CAST(n AS INTEGER) AS DATE) AS start FROM range(14, 366) r(n)),
d AS (SELECT p.product_id, p.distribution_center_id, s.start, count(u.id) AS demand
      FROM p JOIN s ON s.start >= p.first LEFT JOIN u ON u.product_id = p.product_id AND u.day BETWEEN s.start AND s.start + 13
      GROUP BY ALL)
SELECT product_id, distribution_center_id, count(*) AS periods,
       CAST(list_sort(list(demand))[(95 * count(*) + 99) // 100] AS BIGINT) AS stock_level, max(demand) AS peak_demand
FROM d GROUP BY product_id, distribution_center_id
"""
