"""Order-level reports: volumes, status mix, cancellations, fulfilment times, basket
sizes, declared-versus-recorded lines and per-product sale spans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions.dates import micros_between, month_key
from kpiforge.functions.numbers import money, percent_value, ratio_value
from kpiforge.operators.cleaning import canonical_status, one_per_key, placed_orders, strip_space
from kpiforge.operators.joins import catalog
from kpiforge.operators.ranking import discrete_percentile
from kpiforge.plans import sqltext as q
from kpiforge.sources.tables import read_table


def _orders(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return placed_orders(read_table(spark, folder, "shop_orders", "order_id", "created_at", *columns))


def _line_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Per order_id: lines (one per line id) and their exact revenue."""
    items = one_per_key(read_table(spark, folder, "order_items", "id", "order_id", "sale_price"), "id")
    return items.filter(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("sale_price").alias("revenue")
    )


def order_kpis_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly orders, buying orders, lines, revenue, average order value and lines per order."""
    o = _orders(spark, folder).join(_line_counts(spark, folder), "order_id", "left")
    g = o.groupBy(month_key("created_at").alias("Month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("lines").alias("buying_orders"),
        F.coalesce(F.sum("lines"), F.lit(0)).cast("long").alias("lines"),
        F.sum("revenue").alias("rev"),
    )
    return g.select(
        "Month", "orders", "buying_orders", "lines", money("rev").alias("revenue"),
        ratio_value("rev", "buying_orders").alias("avg_order_value"),
        ratio_value("lines", "buying_orders").alias("lines_per_order"),
    )


_ORDERS_LINES_SQL = """
WITH o AS (SELECT DISTINCT order_id, created_at FROM shop_orders WHERE created_at IS NOT NULL),
l AS (SELECT order_id, count(*) AS lines, sum(sale_price) AS revenue
      FROM (SELECT DISTINCT id, order_id, sale_price FROM order_items) WHERE order_id IS NOT NULL GROUP BY order_id),
j AS (SELECT o.*, l.lines, l.revenue FROM o LEFT JOIN l USING (order_id))
"""

ORDER_KPIS_MONTHLY_SQL = _ORDERS_LINES_SQL + """
SELECT strftime(created_at, '%Y-%m') AS Month, count(*) AS orders, count(lines) AS buying_orders,
       CAST(coalesce(sum(lines), 0) AS BIGINT) AS lines, CAST(round(sum(revenue), 2) AS DOUBLE) AS revenue,
       {aov} AS avg_order_value, {lpo} AS lines_per_order
FROM j GROUP BY 1
""".format(aov=q.ratio_value("sum(revenue)", "count(lines)"), lpo=q.ratio_value("sum(lines)", "count(lines)"))


def basket_size_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly count and share of orders by number of lines (0 for orders without lines)."""
    o = _orders(spark, folder).join(_line_counts(spark, folder), "order_id", "left")
    g = o.groupBy(month_key("created_at").alias("Month"), F.coalesce("lines", F.lit(0)).cast("long").alias("basket_size")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    month_orders = F.sum("orders").over(Window.partitionBy("Month"))
    return g.withColumn("share_pct", percent_value(F.col("orders"), month_orders))


BASKET_SIZE_DISTRIBUTION_SQL = _ORDERS_LINES_SQL + """,
g AS (SELECT strftime(created_at, '%Y-%m') AS Month, CAST(coalesce(lines, 0) AS BIGINT) AS basket_size,
             count(*) AS orders FROM j GROUP BY ALL)
SELECT Month, basket_size, orders, {pct} AS share_pct FROM g
""".format(pct=q.pct_value("orders", "sum(orders) OVER (PARTITION BY Month)"))


def order_status_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly count and share of orders per canonical status."""
    o = _orders(spark, folder, "status")
    g = o.groupBy(month_key("created_at").alias("Month"), canonical_status("status").alias("status")).agg(
        F.count(F.lit(1)).alias("orders")
    )
    return g.withColumn("share_pct", percent_value(F.col("orders"), F.sum("orders").over(Window.partitionBy("Month"))))


_STATUS_SQL = """CASE lower(trim(status)) WHEN 'processing' THEN 'Processing' WHEN 'shipped' THEN 'Shipped'
  WHEN 'complete' THEN 'Complete' WHEN 'cancelled' THEN 'Cancelled' WHEN 'returned' THEN 'Returned'
  ELSE trim(status) END"""

ORDER_STATUS_MIX_SQL = """
WITH o AS (SELECT DISTINCT order_id, created_at, status FROM shop_orders WHERE created_at IS NOT NULL),
g AS (SELECT strftime(created_at, '%Y-%m') AS Month, {status} AS status, count(*) AS orders FROM o GROUP BY ALL)
SELECT Month, status, orders, {pct} AS share_pct FROM g
""".format(status=_STATUS_SQL, pct=q.pct_value("orders", "sum(orders) OVER (PARTITION BY Month)"))


def cancellation_rate_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly share of orders cancelled (status compared trimmed, ignoring case)."""
    o = _orders(spark, folder, "status")
    g = o.groupBy(month_key("created_at").alias("Month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.lower(strip_space("status")) == "cancelled", 1)).alias("cancelled_orders"),
    )
    return g.withColumn("cancel_rate_pct", percent_value("cancelled_orders", "orders"))


CANCELLATION_RATE_MONTHLY_SQL = """
WITH o AS (SELECT DISTINCT order_id, created_at, status FROM shop_orders WHERE created_at IS NOT NULL),
g AS (SELECT strftime(created_at, '%Y-%m') AS Month, count(*) AS orders,
             count(CASE WHEN lower(trim(status)) = 'cancelled' THEN 1 END) AS cancelled_orders FROM o GROUP BY 1)
SELECT Month, orders, cancelled_orders, {pct} AS cancel_rate_pct FROM g
""".format(pct=q.pct_value("cancelled_orders", "orders"))


def _hours(later: str, earlier: str):
    """Exact hours between two timestamps as a decimal (microsecond precision)."""
    return micros_between(earlier, later).cast("decimal(20,0)") / F.lit(3_600_000_000).cast("decimal(20,0)")


def fulfillment_times(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly shipping and delivery lead times in hours (mean, median, maximum).

    The median is the smallest value with at least half of the month's values at or
    below it, found exactly by :func:`kpiforge.operators.ranking.discrete_percentile`
    with one-hour buckets.
    """
    o = _orders(spark, folder, "shipped_at", "delivered_at")
    o = o.withColumn("ship", _hours("shipped_at", "created_at")).withColumn(
        "deliver", _hours("delivered_at", "shipped_at")
    ).withColumn("Month", month_key("created_at"))
    g = o.groupBy("Month").agg(
        F.count("ship").alias("shipped_orders"),
        F.avg("ship").alias("avg_ship"),
        F.max("ship").alias("max_ship"),
        F.count("deliver").alias("delivered_orders"),
        F.avg("deliver").alias("avg_deliver"),
    )
    median = discrete_percentile(o, ["Month"], "ship", 0.5, 1.0).withColumnRenamed("ship", "median_ship")
    g = g.join(median, "Month", "left")
    return g.select(
        "Month", "shipped_orders", _two_places("avg_ship").alias("avg_ship_hours"),
        _two_places("median_ship").alias("median_ship_hours"), _two_places("max_ship").alias("max_ship_hours"),
        "delivered_orders", _two_places("avg_deliver").alias("avg_delivery_hours"),
    )


def _two_places(c: str):
    return F.round(F.col(c), 2).cast("double")


FULFILLMENT_TIMES_SQL = """
WITH o AS (SELECT DISTINCT order_id, created_at, shipped_at, delivered_at FROM shop_orders WHERE created_at IS NOT NULL),
h AS (SELECT strftime(created_at, '%Y-%m') AS Month,
             CAST(epoch_us(shipped_at) - epoch_us(created_at) AS DECIMAL(38,0)) / 3600000000 AS ship_x,
             CAST(epoch_us(delivered_at) - epoch_us(shipped_at) AS DECIMAL(38,0)) / 3600000000 AS del_x,
             (epoch_us(shipped_at) - epoch_us(created_at)) AS ship_us,
             (epoch_us(delivered_at) - epoch_us(shipped_at)) AS del_us
      FROM o)
SELECT Month, count(ship_us) AS shipped_orders,
       round(avg(ship_us) / 3600000000, 2) AS avg_ship_hours,
       round(quantile_disc(ship_us, 0.5) / 3600000000, 2) AS median_ship_hours,
       round(max(ship_us) / 3600000000, 2) AS max_ship_hours,
       count(del_us) AS delivered_orders,
       round(avg(del_us) / 3600000000, 2) AS avg_delivery_hours
FROM h GROUP BY 1
"""


def order_line_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Orders whose declared item count is NULL or differs from their recorded lines."""
    o = one_per_key(read_table(spark, folder, "shop_orders", "order_id", "num_of_item"), "order_id")
    j = o.join(_line_counts(spark, folder).select("order_id", "lines"), "order_id", "left")
    rec = F.coalesce("lines", F.lit(0)).cast("long")
    return j.select(
        "order_id", "num_of_item", rec.alias("recorded_lines"), (rec - F.col("num_of_item")).cast("long").alias("difference")
    ).filter(F.col("num_of_item").isNull() | (F.col("recorded_lines") != F.col("num_of_item")))


ORDER_LINE_RECONCILIATION_SQL = """
WITH o AS (SELECT DISTINCT order_id, num_of_item FROM shop_orders),
l AS (SELECT order_id, count(*) AS lines FROM (SELECT DISTINCT id, order_id FROM order_items) GROUP BY order_id)
SELECT o.order_id, o.num_of_item, CAST(coalesce(l.lines, 0) AS BIGINT) AS recorded_lines,
       CAST(coalesce(l.lines, 0) - o.num_of_item AS BIGINT) AS difference
FROM o LEFT JOIN l USING (order_id)
WHERE o.num_of_item IS NULL OR coalesce(l.lines, 0) <> o.num_of_item
"""


def product_first_last_sale(spark: SparkSession, folder: str) -> DataFrame:
    """Per product with a timed line: first and last sale, lines, revenue, active months."""
    items = one_per_key(read_table(spark, folder, "order_items", "id", "product_id", "created_at", "sale_price"), "id")
    lines = items.filter(F.col("created_at").isNotNull()).join(catalog(read_table(spark, folder, "products")), "product_id", "left_semi")
    g = lines.groupBy("product_id").agg(
        F.min("created_at").alias("first_sale_at"),
        F.max("created_at").alias("last_sale_at"),
        F.count(F.lit(1)).alias("lines"),
        F.coalesce(F.sum("sale_price"), F.lit(0).cast("decimal(28,4)")).alias("rev"),
        F.countDistinct(month_key("created_at")).alias("active_months"),
    )
    return g.select("product_id", "first_sale_at", "last_sale_at", "lines", money("rev").alias("revenue"), "active_months")


PRODUCT_FIRST_LAST_SALE_SQL = """
WITH l AS (SELECT DISTINCT i.id, i.product_id, i.created_at, i.sale_price FROM order_items i
           JOIN products p ON i.product_id = p.id WHERE i.created_at IS NOT NULL)
SELECT product_id, min(created_at) AS first_sale_at, max(created_at) AS last_sale_at, count(*) AS lines,
       CAST(round(coalesce(sum(sale_price), 0), 2) AS DOUBLE) AS revenue,
       count(DISTINCT strftime(created_at, '%Y-%m')) AS active_months
FROM l GROUP BY product_id
"""


def unsold_products(spark: SparkSession, folder: str) -> DataFrame:
    """Catalog products that no order line names (an anti-join against line product ids)."""
    products = read_table(spark, folder, "products", "id", "category", "brand", "department", "retail_price")
    sold = read_table(spark, folder, "order_items", "product_id").filter(F.col("product_id").isNotNull()).distinct()
    return products.join(sold, products["id"] == sold["product_id"], "left_anti")


UNSOLD_PRODUCTS_SQL = """
SELECT id, category, brand, department, retail_price FROM products p
WHERE NOT EXISTS (SELECT 1 FROM order_items i WHERE i.product_id = p.id)
"""
