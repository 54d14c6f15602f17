"""Cohort reports for products (by first sale) and shoppers (by first order).

A cohort is the month of an entity's first activity; an activity's age is its
calendar-month distance from that month plus one. Matrices cover ages 1..13 and
fill missing cells with 0, including months after the data ends, so recent cohorts
read 0% retention for months that have not happened yet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions.numbers import money, percent_value
from kpiforge.operators.cleaning import one_per_key, placed_orders
from kpiforge.operators.cohorts import (
    PERIODS,
    churn_labels,
    cohort_cells,
    count_matrix,
    long_retention,
    monthly_activity,
    retention_labels,
    with_age,
)
from kpiforge.operators.joins import broadcast_if_small, catalog
from kpiforge.plans import sqltext as q
from kpiforge.sources.sinks import write_csv_sorted
from kpiforge.sources.tables import read_table

# ---------------------------------------------------------------------------------
# Products
# ---------------------------------------------------------------------------------


def _product_lines(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Order lines (as read) with a known product; counting distinct products per month
    needs no per-id de-duplication, because a repeated line repeats its product and month."""
    items = read_table(spark, folder, "order_items", "product_id", "created_at", *columns)
    return items.join(catalog(read_table(spark, folder, "products")), "product_id", "left_semi")


def product_cohort_cells_frame(lines: DataFrame) -> DataFrame:
    """Active products and exact revenue per first-sale month and age, all ages.

    ``lines`` must hold one row per line id (product_id, created_at, sale_price).
    """
    act = monthly_activity(lines, "product_id", "created_at", value="sale_price")
    cells = cohort_cells(with_age(act, "product_id"), value=True)
    return cells.select("cohort_date", "index", "cnt", money("value").alias("total_revenue"))


def product_cohort_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Active products and revenue per first-sale month and month of age."""
    items = read_table(spark, folder, "order_items", "id", "product_id", "created_at", "sale_price")
    lines = one_per_key(items, "id").join(catalog(read_table(spark, folder, "products")), "product_id", "left_semi")
    return product_cohort_cells_frame(lines)


def product_cohort_counts_frame(lines: DataFrame) -> DataFrame:
    """Zero-filled 13-month matrix of active product counts per first-sale month."""
    act = monthly_activity(lines, "product_id", "created_at")
    return count_matrix(cohort_cells(with_age(act, "product_id")))


def product_cohort_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-filled 13-month matrix of active products per first-sale month."""
    return product_cohort_counts_frame(_product_lines(spark, folder))


def product_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each first-sale product cohort still selling at each age, as labels."""
    return retention_labels(product_cohort_counts(spark, folder))


def product_cohort_churn(spark: SparkSession, folder: str) -> DataFrame:
    """100 minus the rounded retention of each product cohort at each age, as labels."""
    return churn_labels(product_cohort_counts(spark, folder))


def product_cohort_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Product cohort retention per category, long form, ages 1..13."""
    items = read_table(spark, folder, "order_items", "product_id", "created_at")
    lines = items.join(catalog(read_table(spark, folder, "products"), "category"), "product_id")
    act = monthly_activity(lines, "product_id", "created_at", attributes=("category",))
    cells = cohort_cells(with_age(act, "product_id"), by=("category",))
    return long_retention(cells, ("category",), "active_products")


def cohort_chart_export(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Write the product cohort retention matrix as a chart-ready CSV folder.

    Rows are sorted by cohort month; the CSV has a header and the columns
    cohort_date, m1..m13. A rerun replaces the folder. Without ``out`` the folder is
    made under the session's checkpoint folder. Returns the sorted rows read back.
    """
    from kpiforge.session import job_folder

    target = out or job_folder(spark, "cohort_chart_export", "latest")
    return write_csv_sorted(product_cohort_retention(spark, folder), target, ["cohort_date"])


_PRODUCT_ACTIVITY_SQL = """
SELECT DISTINCT l.product_id AS e, year(l.created_at) * 12 + month(l.created_at) - 1 AS m
FROM order_items l JOIN products p ON l.product_id = p.id WHERE l.created_at IS NOT NULL
"""


def _matrix_sql(activity: str) -> str:
    return """
WITH a AS ({activity}),
f AS (SELECT e, min(m) AS first FROM a GROUP BY e),
c AS (SELECT first, m - first + 1 AS index, count(*) AS cnt FROM a JOIN f USING (e) GROUP BY ALL)
SELECT printf('%04d-%02d', first // 12, first % 12 + 1) AS cohort_date, {cols}
FROM c GROUP BY first
""".format(
        activity=activity,
        cols=", ".join(
            f"CAST(sum(CASE WHEN index = {k} THEN cnt ELSE 0 END) AS BIGINT) AS m{k}" for k in range(1, PERIODS + 1)
        ),
    )


def _labels_sql(matrix: str, label) -> str:
    cols = ", ".join(f"{label(f'm{k}', 'm1')} AS m{k}" for k in range(1, PERIODS + 1))
    return f"WITH mx AS ({matrix}) SELECT cohort_date, {cols} FROM mx"


PRODUCT_COHORT_COUNTS_SQL = _matrix_sql(_PRODUCT_ACTIVITY_SQL)
PRODUCT_COHORT_RETENTION_SQL = _labels_sql(PRODUCT_COHORT_COUNTS_SQL, q.pct_label)
PRODUCT_COHORT_CHURN_SQL = _labels_sql(PRODUCT_COHORT_COUNTS_SQL, q.complement_label)

PRODUCT_COHORT_CELLS_SQL = """
WITH l AS (SELECT DISTINCT i.id, i.product_id AS e, i.sale_price,
                  year(i.created_at) * 12 + month(i.created_at) - 1 AS m
           FROM order_items i JOIN products p ON i.product_id = p.id WHERE i.created_at IS NOT NULL),
f AS (SELECT e, min(m) AS first FROM l GROUP BY e)
SELECT printf('%04d-%02d', first // 12, first % 12 + 1) AS cohort_date, CAST(m - first + 1 AS BIGINT) AS index,
       count(DISTINCT e) AS cnt, CAST(round(sum(sale_price), 2) AS DOUBLE) AS total_revenue
FROM l JOIN f USING (e) GROUP BY ALL
"""

PRODUCT_COHORT_BY_CATEGORY_SQL = """
WITH l AS (SELECT DISTINCT i.product_id AS e, p.category, year(i.created_at) * 12 + month(i.created_at) - 1 AS m
           FROM order_items i JOIN products p ON i.product_id = p.id WHERE i.created_at IS NOT NULL),
f AS (SELECT e, min(m) AS first FROM l GROUP BY e),
c AS (SELECT printf('%04d-%02d', first // 12, first % 12 + 1) AS cohort_date, category,
             CAST(m - first + 1 AS BIGINT) AS index, count(*) AS active_products
      FROM l JOIN f USING (e) GROUP BY ALL)
SELECT cohort_date, category, index, active_products,
       {pct} AS retention_pct
FROM c WHERE index BETWEEN 1 AND 13
""".format(
    pct=q.pct_value(
        "active_products",
        "max(CASE WHEN index = 1 THEN active_products END) OVER (PARTITION BY cohort_date, category)",
    )
)

# ---------------------------------------------------------------------------------
# Shoppers
# ---------------------------------------------------------------------------------


def _shopper_orders(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    """Order headers with a shopper and an order time (repeats harmless for distinct counts)."""
    o = read_table(spark, folder, "shop_orders", "order_id", "user_id", "created_at", *columns)
    return o.filter(F.col("user_id").isNotNull() & F.col("created_at").isNotNull())


def customer_cohort_counts_frame(orders: DataFrame) -> DataFrame:
    """Zero-filled 13-month matrix of active shoppers per first-order month."""
    act = monthly_activity(orders, "user_id", "created_at")
    return count_matrix(cohort_cells(with_age(act, "user_id")))


def customer_cohort_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-filled 13-month matrix of active shoppers per first-order month."""
    return customer_cohort_counts_frame(_shopper_orders(spark, folder))


def customer_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each first-order shopper cohort ordering at each age, as labels."""
    return retention_labels(customer_cohort_counts(spark, folder))


def customer_cohort_churn(spark: SparkSession, folder: str) -> DataFrame:
    """100 minus the rounded shopper retention at each age, as labels."""
    return churn_labels(customer_cohort_counts(spark, folder))


_SHOPPER_ACTIVITY_SQL = """
SELECT DISTINCT user_id AS e, year(created_at) * 12 + month(created_at) - 1 AS m
FROM shop_orders WHERE user_id IS NOT NULL AND created_at IS NOT NULL
"""
CUSTOMER_COHORT_COUNTS_SQL = _matrix_sql(_SHOPPER_ACTIVITY_SQL)
CUSTOMER_COHORT_RETENTION_SQL = _labels_sql(CUSTOMER_COHORT_COUNTS_SQL, q.pct_label)
CUSTOMER_COHORT_CHURN_SQL = _labels_sql(CUSTOMER_COHORT_COUNTS_SQL, q.complement_label)


def cohort_by_traffic_source(spark: SparkSession, folder: str) -> DataFrame:
    """Shopper cohort retention split by sign-up channel, long form, ages 1..13."""
    orders = _shopper_orders(spark, folder)
    shoppers = read_table(spark, folder, "shoppers", "id", "traffic_source").withColumnRenamed("id", "user_id")
    lines = orders.join(shoppers, "user_id")
    act = monthly_activity(lines, "user_id", "created_at", attributes=("traffic_source",))
    cells = cohort_cells(with_age(act, "user_id"), by=("traffic_source",))
    return long_retention(cells, ("traffic_source",), "active_shoppers")


COHORT_BY_TRAFFIC_SOURCE_SQL = """
WITH l AS (SELECT DISTINCT o.user_id AS e, s.traffic_source, year(o.created_at) * 12 + month(o.created_at) - 1 AS m
           FROM shop_orders o JOIN shoppers s ON o.user_id = s.id WHERE o.created_at IS NOT NULL),
f AS (SELECT e, min(m) AS first FROM l GROUP BY e),
c AS (SELECT printf('%04d-%02d', first // 12, first % 12 + 1) AS cohort_date, traffic_source,
             CAST(m - first + 1 AS BIGINT) AS index, count(*) AS active_shoppers
      FROM l JOIN f USING (e) GROUP BY ALL)
SELECT cohort_date, traffic_source, index, active_shoppers, {pct} AS retention_pct
FROM c WHERE index BETWEEN 1 AND 13
""".format(
    pct=q.pct_value(
        "active_shoppers",
        "max(CASE WHEN index = 1 THEN active_shoppers END) OVER (PARTITION BY cohort_date, traffic_source)",
    )
)


def _order_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Placed shopper orders (one per order_id) with the exact revenue of their lines
    (one per line id); NULL revenue when an order has no priced line."""
    orders = placed_orders(_shopper_orders(spark, folder))
    items = one_per_key(read_table(spark, folder, "order_items", "id", "order_id", "sale_price"), "id")
    per_order = items.groupBy("order_id").agg(F.sum("sale_price").alias("revenue"))
    return orders.join(per_order, "order_id", "left")


def revenue_cohort_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue retention of first-order shopper cohorts by age, long form, all ages."""
    orders = _order_revenue(spark, folder)
    act = monthly_activity(orders, "user_id", "created_at", value="revenue")
    cells = cohort_cells(with_age(act, "user_id"), value=True).withColumn(
        "value", F.coalesce(F.col("value"), F.lit(0).cast("decimal(28,4)"))
    )
    base = F.max(F.when(F.col("index") == 1, F.col("value"))).over(Window.partitionBy("cohort_date"))
    return cells.select(
        "cohort_date",
        "index",
        F.col("cnt").alias("active_shoppers"),
        money("value").alias("revenue"),
        percent_value(F.col("value"), base).alias("revenue_retention_pct"),
    )


REVENUE_COHORT_MATRIX_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, created_at FROM shop_orders
           WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
l AS (SELECT DISTINCT id, order_id, sale_price FROM order_items),
r AS (SELECT o.order_id, o.user_id AS e, year(o.created_at) * 12 + month(o.created_at) - 1 AS m,
             (SELECT sum(sale_price) FROM l WHERE l.order_id = o.order_id) AS rev FROM o),
f AS (SELECT e, min(m) AS first FROM r GROUP BY e),
c AS (SELECT printf('%04d-%02d', first // 12, first % 12 + 1) AS cohort_date, CAST(m - first + 1 AS BIGINT) AS index,
             count(DISTINCT e) AS active_shoppers, coalesce(sum(rev), 0) AS rev
      FROM r JOIN f USING (e) GROUP BY ALL)
SELECT cohort_date, index, active_shoppers, CAST(round(rev, 2) AS DOUBLE) AS revenue,
       {pct} AS revenue_retention_pct
FROM c
""".format(pct=q.pct_value("rev", "max(CASE WHEN index = 1 THEN rev END) OVER (PARTITION BY cohort_date)"))


def repeat_purchase_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Share of shoppers in each first-order month who order at least twice in total."""
    orders = placed_orders(_shopper_orders(spark, folder))
    per_shopper = orders.groupBy("user_id").agg(
        F.min("created_at").alias("first"), F.count(F.lit(1)).alias("orders")
    )
    from kpiforge.functions.dates import month_key

    g = per_shopper.groupBy(month_key("first").alias("cohort_date")).agg(
        F.count(F.lit(1)).alias("shoppers"),
        F.count(F.when(F.col("orders") >= 2, 1)).alias("repeat_shoppers"),
    )
    return g.withColumn("repeat_rate_pct", percent_value("repeat_shoppers", "shoppers"))


REPEAT_PURCHASE_RATE_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, created_at FROM shop_orders
           WHERE user_id IS NOT NULL AND created_at IS NOT NULL),
s AS (SELECT user_id, min(created_at) AS first, count(*) AS n FROM o GROUP BY user_id),
g AS (SELECT strftime(first, '%Y-%m') AS cohort_date, count(*) AS shoppers,
             count(CASE WHEN n >= 2 THEN 1 END) AS repeat_shoppers FROM s GROUP BY 1)
SELECT cohort_date, shoppers, repeat_shoppers, {pct} AS repeat_rate_pct FROM g
""".format(pct=q.pct_value("repeat_shoppers", "shoppers"))
