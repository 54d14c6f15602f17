"""Load monitoring: counts of known defects and the lines that cannot be attributed."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.operators.cleaning import ORDER_STATUSES, one_per_key, strip_space
from kpiforge.operators.joins import catalog
from kpiforge.sources.tables import read_table


def _checks(table: str, row: DataFrame, checks: dict[str, F.Column]) -> DataFrame:
    """One (table_name, check_name, bad_rows) row per check from a one-row aggregate."""
    stack = ", ".join(f"'{name}', `{name}`" for name in checks)
    agg = row.agg(*[c.alias(name) for name, c in checks.items()])
    return agg.selectExpr(f"'{table}' AS table_name", f"stack({len(checks)}, {stack}) AS (check_name, bad_rows)")


def _count_if(cond: F.Column) -> F.Column:
    return F.count(F.when(cond, 1)).cast("long")


def data_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count every known defect of the raw sales tables; each check reports 0 when clean.

    Checks other than repeated rows count distinct ids. Each table is scanned once:
    all of its checks are conditional counts in one aggregation.
    """
    items_raw = read_table(spark, folder, "order_items", "id", "order_id", "product_id", "sale_price", "created_at")
    orders_raw = read_table(spark, folder, "shop_orders", "order_id", "user_id", "created_at", "status")
    products = read_table(spark, folder, "products", "id", "category", "cost")

    items = one_per_key(items_raw, "id")
    order_heads = one_per_key(orders_raw, "order_id")
    order_times = order_heads.select(F.col("order_id").alias("o_id"), F.col("created_at").alias("o_created_at"))
    ids = catalog(products).select(F.col("product_id").alias("p_id"))
    j = items.join(order_times, items["order_id"] == order_times["o_id"], "left").join(
        ids, items["product_id"] == ids["p_id"], "left"
    )
    n = _count_if
    line_checks = _checks(
        "order_items",
        j,
        {
            "null_order_id": n(F.col("order_id").isNull()),
            "unknown_order_id": n(F.col("order_id").isNotNull() & F.col("o_id").isNull()),
            "null_product_id": n(F.col("product_id").isNull()),
            "unknown_product_id": n(F.col("product_id").isNotNull() & F.col("p_id").isNull()),
            "null_sale_price": n(F.col("sale_price").isNull()),
            "null_created_at": n(F.col("created_at").isNull()),
            "line_before_order": n(F.col("created_at") < F.col("o_created_at")),
        },
    )
    line_repeats = _checks("order_items", items_raw, {"repeated_rows": F.count(F.lit(1)) - F.countDistinct("id")})
    order_checks = _checks(
        "shop_orders",
        order_heads,
        {
            "null_user_id": n(F.col("user_id").isNull()),
            "null_created_at": n(F.col("created_at").isNull()),
            "nonstandard_status": n(~F.coalesce(F.col("status").isin(*ORDER_STATUSES), F.lit(False))),
        },
    )
    order_repeats = _checks(
        "shop_orders", orders_raw, {"repeated_rows": F.count(F.lit(1)) - F.countDistinct("order_id")}
    )
    product_checks = _checks(
        "products",
        products.dropDuplicates(["id"]),
        {
            "null_category": n(F.col("category").isNull()),
            "untrimmed_category": n(F.col("category") != strip_space("category")),
            "null_cost": n(F.col("cost").isNull()),
        },
    )
    parts = [line_repeats, line_checks, order_repeats, order_checks, product_checks]
    return reduce(DataFrame.unionByName, parts).select("table_name", "check_name", F.col("bad_rows").cast("long"))


DATA_QUALITY_REPORT_SQL = """
WITH i AS (SELECT DISTINCT * FROM order_items), o AS (SELECT DISTINCT * FROM shop_orders),
p AS (SELECT DISTINCT * FROM products),
j AS (SELECT i.*, o.order_id AS o_id, o.created_at AS o_created_at, p.id AS p_id
      FROM i LEFT JOIN o ON i.order_id = o.order_id LEFT JOIN p ON i.product_id = p.id),
li AS (SELECT count(*) FILTER (WHERE order_id IS NULL) AS null_order_id,
              count(*) FILTER (WHERE order_id IS NOT NULL AND o_id IS NULL) AS unknown_order_id,
              count(*) FILTER (WHERE product_id IS NULL) AS null_product_id,
              count(*) FILTER (WHERE product_id IS NOT NULL AND p_id IS NULL) AS unknown_product_id,
              count(*) FILTER (WHERE sale_price IS NULL) AS null_sale_price,
              count(*) FILTER (WHERE created_at IS NULL) AS null_created_at,
              count(*) FILTER (WHERE created_at < o_created_at) AS line_before_order FROM j),
oc AS (SELECT count(*) FILTER (WHERE user_id IS NULL) AS null_user_id,
              count(*) FILTER (WHERE created_at IS NULL) AS null_created_at,
              count(*) FILTER (WHERE status IS NULL OR status NOT IN
                  ('Processing', 'Shipped', 'Complete', 'Cancelled', 'Returned')) AS nonstandard_status FROM o),
pc AS (SELECT count(*) FILTER (WHERE category IS NULL) AS null_category,
              count(*) FILTER (WHERE regexp_matches(category, '^\\s|\\s$')) AS untrimmed_category,
              count(*) FILTER (WHERE cost IS NULL) AS null_cost FROM p)
SELECT 'order_items' AS table_name, 'repeated_rows' AS check_name,
       CAST((SELECT count(*) FROM order_items) - (SELECT count(DISTINCT id) FROM order_items) AS BIGINT) AS bad_rows
UNION ALL SELECT 'order_items', 'null_order_id', null_order_id FROM li
UNION ALL SELECT 'order_items', 'unknown_order_id', unknown_order_id FROM li
UNION ALL SELECT 'order_items', 'null_product_id', null_product_id FROM li
UNION ALL SELECT 'order_items', 'unknown_product_id', unknown_product_id FROM li
UNION ALL SELECT 'order_items', 'null_sale_price', null_sale_price FROM li
UNION ALL SELECT 'order_items', 'null_created_at', null_created_at FROM li
UNION ALL SELECT 'order_items', 'line_before_order', line_before_order FROM li
UNION ALL SELECT 'shop_orders', 'repeated_rows',
       (SELECT count(*) FROM shop_orders) - (SELECT count(DISTINCT order_id) FROM shop_orders)
UNION ALL SELECT 'shop_orders', 'null_user_id', null_user_id FROM oc
UNION ALL SELECT 'shop_orders', 'null_created_at', null_created_at FROM oc
UNION ALL SELECT 'shop_orders', 'nonstandard_status', nonstandard_status FROM oc
UNION ALL SELECT 'products', 'null_category', null_category FROM pc
UNION ALL SELECT 'products', 'untrimmed_category', untrimmed_category FROM pc
UNION ALL SELECT 'products', 'null_cost', null_cost FROM pc
"""


def orphan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct line ids whose order or product is missing (NULL or unknown)."""
    items = one_per_key(read_table(spark, folder, "order_items", "id", "order_id", "product_id"), "id")
    heads = read_table(spark, folder, "shop_orders", "order_id").distinct().select(F.col("order_id").alias("o_id"))
    ids = catalog(read_table(spark, folder, "products")).select(F.col("product_id").alias("p_id"))
    j = items.join(heads, items["order_id"] == heads["o_id"], "left").join(ids, items["product_id"] == ids["p_id"], "left")
    return j.select(
        "id", "order_id", "product_id",
        F.col("o_id").isNull().alias("missing_order"), F.col("p_id").isNull().alias("missing_product"),
    ).filter(F.col("missing_order") | F.col("missing_product"))


ORPHAN_LINES_SQL = """
WITH i AS (SELECT DISTINCT id, order_id, product_id FROM order_items)
SELECT id, order_id, product_id,
       NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id) AS missing_order,
       NOT EXISTS (SELECT 1 FROM products p WHERE p.id = i.product_id) AS missing_product
FROM i
WHERE NOT EXISTS (SELECT 1 FROM shop_orders o WHERE o.order_id = i.order_id)
   OR NOT EXISTS (SELECT 1 FROM products p WHERE p.id = i.product_id)
"""
