"""Approximate and sampled reports for very large histories.

* Distinct buyers use mergeable HyperLogLog sketches (``hll_sketch_agg``), which can be
  stored per month and combined later; small counts stay exact because the sketch
  keeps exact hash coupons until it fills.
* Order value quantiles use Spark's Greenwald-Khanna summaries
  (``percentile_approx``), whose answers are actual order values within a bounded
  rank error.
* Heavy-hitter products are found with an exact grouped count: the key space (month
  x catalog product) is bounded by the catalog, so partial aggregation is cheaper
  than a sketch and gives true counts.
* The audit sample is a seeded hash-based Bernoulli sample of line ids, topped up
  with each category's minimum-hash line so that no category is left out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions.dates import month_key
from kpiforge.functions.numbers import percent_value
from kpiforge.operators.cleaning import one_per_key, placed_orders
from kpiforge.operators.joins import catalog, sold_lines
from kpiforge.sources.tables import read_table

# log2 of the sketch size: 2^14 registers, relative standard error about 0.8%.
HLL_LG_K = 14
# Rank accuracy of the quantile summaries: rank error at most n / 10,000.
QUANTILE_ACCURACY = 10_000


def approx_monthly_buyers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct buying shoppers and exact lines per month and category."""
    items, orders, products = (read_table(spark, folder, n) for n in ("order_items", "shop_orders", "products"))
    lines = sold_lines(items, orders.filter(F.col("user_id").isNotNull()), products, order_columns=("created_at", "user_id"))
    g = lines.groupBy(month_key("order_created_at").alias("Month"), F.col("category").alias("Product_category")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("order_user_id", HLL_LG_K)).alias("buyers"),
        F.count(F.lit(1)).alias("lines"),
    )
    return g.select("Month", "Product_category", F.col("buyers").cast("long"), "lines")


def approx_order_value_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of order value per month."""
    orders = placed_orders(read_table(spark, folder, "shop_orders", "order_id", "created_at"))
    items = one_per_key(read_table(spark, folder, "order_items", "id", "order_id", "sale_price"), "id")
    values = items.filter(F.col("sale_price").isNotNull()).groupBy("order_id").agg(F.sum("sale_price").alias("value"))
    j = orders.join(values, "order_id")
    g = j.groupBy(month_key("created_at").alias("Month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.percentile_approx("value", [0.5, 0.9, 0.99], QUANTILE_ACCURACY).alias("q"),
    )
    return g.select(
        "Month", "orders", *[F.col("q")[i].cast("double").alias(n) for i, n in enumerate(("p50", "p90", "p99"))]
    )


def approx_top_products(spark: SparkSession, folder: str, min_share_pct: float = 1.0) -> DataFrame:
    """Products holding at least ``min_share_pct`` of a month's lines, with their share."""
    items = one_per_key(read_table(spark, folder, "order_items", "id", "product_id", "created_at"), "id")
    lines = items.filter(F.col("product_id").isNotNull() & F.col("created_at").isNotNull())
    counts = lines.groupBy(month_key("created_at").alias("Month"), "product_id").agg(F.count(F.lit(1)).alias("est_lines"))
    n = F.sum("est_lines").over(Window.partitionBy("Month"))
    ranked = counts.withColumn("n", n)
    return ranked.filter(F.col("est_lines") * 100 >= F.col("n") * F.lit(min_share_pct)).select(
        "Month", "product_id", "est_lines", percent_value(F.col("est_lines"), F.col("n")).alias("share_pct")
    )


SAMPLE_RATE = 0.01
_HASH_RANGE = 1_000_000


def sample_lines_by_category(spark: SparkSession, folder: str, seed: int = 17, rate: float = SAMPLE_RATE) -> DataFrame:
    """Stratified sample of about ``rate`` of order lines per category, at least one each.

    A line is kept when a seeded hash of its id falls below ``rate``; the same seed
    gives the same sample. Each category's line with the smallest hash is added, which
    only matters for categories where no line was kept.
    """
    items = one_per_key(read_table(spark, folder, "order_items", "id", "product_id", "sale_price"), "id")
    lines = items.join(catalog(read_table(spark, folder, "products"), "category"), "product_id")
    h = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(_HASH_RANGE))
    hashed = lines.withColumn("_h", h)
    kept = hashed.filter(F.col("_h") < F.lit(int(rate * _HASH_RANGE)))
    first = hashed.groupBy("category").agg(F.min(F.struct("_h", "id", "product_id", "sale_price")).alias("m")).select(
        F.col("m.id").alias("id"), F.col("m.product_id").alias("product_id"), "category", F.col("m.sale_price").alias("sale_price")
    )
    cols = ["id", "product_id", "category", "sale_price"]
    return kept.select(*cols).unionByName(first.select(*cols)).dropDuplicates(["id"])


APPROX_BUYERS_EXACT_SQL = """
WITH l AS (SELECT DISTINCT i.id, o.user_id, o.created_at, p.category FROM order_items i
           JOIN (SELECT DISTINCT order_id, user_id, created_at FROM shop_orders
                 WHERE created_at IS NOT NULL AND user_id IS NOT NULL) o ON i.order_id = o.order_id
           JOIN products p ON i.product_id = p.id)
SELECT strftime(created_at, '%Y-%m') AS Month, category AS Product_category, count(DISTINCT user_id) AS buyers,
       count(*) AS lines
FROM l GROUP BY ALL
"""
