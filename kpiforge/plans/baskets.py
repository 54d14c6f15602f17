"""Market-basket reports: products and categories bought together.

Pairs are counted basket by basket. Frequent sets of any size are mined with MLlib's
FP-Growth (parallel FP-Growth), which groups transactions by item and grows conditional
trees instead of listing every subset of a basket. Support
thresholds are computed exactly from the basket count and passed to FP-Growth with
a half-basket margin, so its floating-point ``ceil`` cannot move the threshold.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.operators.joins import catalog
from kpiforge.sources.tables import read_table


def baskets(spark: SparkSession, folder: str, item: str) -> DataFrame:
    """One row per order with a non-empty ``items`` array: the distinct non-NULL values
    of ``item`` ('product_id' or 'category') over its lines (one per line id) that name
    an order and a known product."""
    items = read_table(spark, folder, "order_items", "id", "order_id", "product_id").dropDuplicates(["id"])
    heads = read_table(spark, folder, "shop_orders", "order_id").distinct()
    lines = items.join(heads, "order_id", "left_semi").join(catalog(read_table(spark, folder, "products"), "category"), "product_id")
    return (
        lines.filter(F.col(item).isNotNull())
        .groupBy("order_id")
        .agg(F.array_sort(F.collect_set(item)).alias("items"))
    )


def frequent_sets(b: DataFrame, min_baskets: int, n: int) -> DataFrame:
    """All item sets contained in at least ``min_baskets`` of the ``n`` baskets ``b``."""
    model = FPGrowth(itemsCol="items", minSupport=(min_baskets - 0.5) / n, minConfidence=1.0).fit(b)
    return model.freqItemsets


def frequent_category_sets(spark: SparkSession, folder: str, min_support: float = 0.01) -> DataFrame:
    """Category sets bought together in at least ``min_support`` of the orders."""
    b = baskets(spark, folder, "category").cache()
    n = b.count()
    if n == 0:
        return spark.createDataFrame([], "categories array<string>, size int, orders bigint, support double")
    min_baskets = -(-int(round(min_support * 10_000)) * n // 10_000)
    sets = frequent_sets(b, max(min_baskets, 1), n)
    return sets.select(
        F.array_sort("items").alias("categories"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").alias("orders"),
        (F.col("freq") / F.lit(n)).alias("support"),
    )


def copurchase_pairs(spark: SparkSession, folder: str, min_orders: int = 5) -> DataFrame:
    """Product pairs bought together in at least ``min_orders`` orders, with support and lift."""
    b = baskets(spark, folder, "product_id").cache()
    n = b.count()
    if n == 0:
        return spark.createDataFrame([], "product_a bigint, product_b bigint, orders_together bigint, support double, lift double")
    singles = b.select(F.explode("items").alias("p")).groupBy("p").agg(F.count("*").alias("f")).filter(F.col("f") >= min_orders)
    partners = F.filter("items", lambda other: other > F.col("product_a"))
    together = b.select("items", F.explode("items").alias("product_a")).select("product_a", F.explode(partners).alias("product_b"))
    pairs = together.groupBy("product_a", "product_b").agg(F.count("*").alias("orders_together")).filter(F.col("orders_together") >= min_orders)
    a = singles.select(F.col("p").alias("product_a"), F.col("f").alias("fa"))
    c = singles.select(F.col("p").alias("product_b"), F.col("f").alias("fb"))
    j = pairs.join(a, "product_a").join(c, "product_b")
    return j.select(
        "product_a",
        "product_b",
        "orders_together",
        (F.col("orders_together") / F.lit(n)).alias("support"),
        (F.col("orders_together") * F.lit(n) / (F.col("fa") * F.col("fb"))).alias("lift"),
    )


_BASKETS_SQL = """
WITH l AS (SELECT DISTINCT i.id, i.order_id, i.product_id, p.category FROM order_items i
           JOIN products p ON i.product_id = p.id WHERE i.order_id IN (SELECT order_id FROM shop_orders))
"""

COPURCHASE_PAIRS_SQL = _BASKETS_SQL + """,
b AS (SELECT DISTINCT order_id, product_id FROM l),
n AS (SELECT count(DISTINCT order_id) AS n FROM b),
f AS (SELECT product_id, count(*) AS f FROM b GROUP BY product_id),
p AS (SELECT x.product_id AS product_a, y.product_id AS product_b, count(*) AS orders_together
      FROM b x JOIN b y ON x.order_id = y.order_id AND x.product_id < y.product_id GROUP BY ALL HAVING count(*) >= 5)
SELECT product_a, product_b, orders_together, orders_together / n AS support,
       orders_together * n / (fa.f * fb.f) AS lift
FROM p, n, f fa, f fb WHERE fa.product_id = product_a AND fb.product_id = product_b
"""
