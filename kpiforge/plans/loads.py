"""Ingestion jobs: read raw tables with their declared schemas, check and clean them,
quarantine failing rows, and upsert re-delivered batches into keyed tables.

Every load reads its table through :func:`kpiforge.sources.tables.read_declared`, so a
missing column or a column of another type stops the job before anything is
written. Outputs are written with overwrite, so a rerun gives the same tables.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.operators.cleaning import ORDER_STATUSES, canonical_status, one_per_key, strip_space
from kpiforge.operators.joins import broadcast_if_small
from kpiforge.session import job_folder
from kpiforge.sources.tables import SCHEMAS, read_declared, read_table


def _first_failure(checks: list[tuple[str, F.Column]]) -> F.Column:
    """The name of the first check (in order) whose pass condition is not true."""
    out = F.lit(None).cast("string")
    for name, ok in reversed(checks):
        out = F.when(~F.coalesce(ok, F.lit(False)), F.lit(name)).otherwise(out)
    return out


def _write_outputs(clean: DataFrame, quarantine: DataFrame, out: str, partition: str | None = None) -> DataFrame:
    spark = clean.sparkSession
    writer = clean.write.mode("overwrite")
    if partition:
        writer = writer.option("partitionOverwriteMode", "dynamic").partitionBy(partition)
    writer.parquet(os.path.join(out, "clean"))
    quarantine.write.mode("overwrite").parquet(os.path.join(out, "quarantine"))
    return spark.read.schema(clean.schema).parquet(os.path.join(out, "clean")).select(*clean.columns)


def split_order_items(items: DataFrame, orders: DataFrame, products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean lines (one per id) and quarantined lines with the first failed check:
    'order' (NULL or unknown order), 'product', 'created_at', 'sale_price' (NULL or < 0)."""
    lines = one_per_key(items, "id")
    order_ids = orders.select(F.col("order_id").alias("_oid")).distinct()
    product_ids = broadcast_if_small(products.select(F.col("id").alias("_pid")).distinct())
    j = lines.join(order_ids, lines["order_id"] == order_ids["_oid"], "left").join(
        product_ids, lines["product_id"] == product_ids["_pid"], "left"
    )
    reason = _first_failure(
        [
            ("order", F.col("_oid").isNotNull()),
            ("product", F.col("_pid").isNotNull()),
            ("created_at", F.col("created_at").isNotNull()),
            ("sale_price", F.col("sale_price") >= 0),
        ]
    )
    tagged = j.withColumn("reason", reason)
    cols = SCHEMAS["order_items"].fieldNames()
    return tagged.filter(F.col("reason").isNull()).select(*cols), tagged.filter(F.col("reason").isNotNull()).select(
        *cols, "reason"
    )


def load_order_items(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ingest raw order lines: enforce the schema, write the clean line table and the
    quarantine (id, raw columns, reason). Returns the clean table as written."""
    items = read_declared(spark, folder, "order_items")
    clean, bad = split_order_items(
        items, read_table(spark, folder, "shop_orders", "order_id"), read_table(spark, folder, "products", "id")
    )
    return _write_outputs(clean, bad, out or job_folder(spark, "load_order_items", "latest"))


def split_shop_orders(orders: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean order headers (one per order_id, canonical status) and quarantined ones
    with reason 'created_at' or 'status'."""
    heads = one_per_key(orders, "order_id")
    status = canonical_status("status")
    reason = _first_failure(
        [("created_at", F.col("created_at").isNotNull()), ("status", status.isin(*ORDER_STATUSES))]
    )
    tagged = heads.withColumn("reason", reason)
    cols = SCHEMAS["shop_orders"].fieldNames()
    clean = tagged.filter(F.col("reason").isNull()).withColumn("status", status).select(*cols)
    return clean, tagged.filter(F.col("reason").isNotNull()).select(*cols, "reason")


def load_shop_orders(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ingest raw order headers: canonical status spelling, repeats dropped, orders
    without an order time or with an unknown status quarantined."""
    clean, bad = split_shop_orders(read_declared(spark, folder, "shop_orders"))
    return _write_outputs(clean, bad, out or job_folder(spark, "load_shop_orders", "latest"))


def split_products(products: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean products (category trimmed) and quarantined ones with reason 'category'
    (NULL or blank), 'cost' (NULL or < 0) or 'retail_price' (< 0)."""
    trimmed = strip_space("category")
    reason = _first_failure(
        [
            ("category", F.col("category").isNotNull() & (trimmed != "")),
            ("cost", F.col("cost") >= 0),
            ("retail_price", F.col("retail_price") >= 0),
        ]
    )
    tagged = one_per_key(products, "id").withColumn("reason", reason)
    cols = SCHEMAS["products"].fieldNames()
    clean = tagged.filter(F.col("reason").isNull()).withColumn("category", trimmed).select(*cols)
    return clean, tagged.filter(F.col("reason").isNotNull()).select(*cols, "reason")


def load_products(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ingest the product catalog: trim category text, quarantine products that cannot
    be costed or categorised."""
    clean, bad = split_products(read_declared(spark, folder, "products"))
    return _write_outputs(clean, bad, out or job_folder(spark, "load_products", "latest"))


def load_shoppers(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ingest shoppers with the e-mail address trimmed and lower-cased; no row dropped."""
    s = read_declared(spark, folder, "shoppers")
    clean = one_per_key(s, "id").withColumn("email", F.lower(strip_space("email")))
    target = out or job_folder(spark, "load_shoppers", "latest")
    clean.write.mode("overwrite").parquet(target)
    return spark.read.schema(clean.schema).parquet(target)


def load_site_events(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Ingest the click stream: repeats dropped, event_date added, written partitioned
    by event_date.

    Without ``out`` each run writes a folder of its own. A rerun into the same ``out`` replaces the
    partitions of the dates it writes and keeps other dates, so a table can be loaded in parts."""
    dated = read_declared(spark, folder, "site_events").withColumn("event_date", F.to_date("created_at"))
    # One shuffle brings together the rows of a date, so that not every task writes a file per date, and the copies of
    # an event, which have its date. Ranges of ids split a busy date.
    e = one_per_key(dated.repartitionByRange("event_date", "id"), "event_date", "id")
    target = out or job_folder(spark, "load_site_events")
    (
        e.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("event_date")
        .parquet(target)
    )
    return spark.read.schema(e.schema).parquet(target).select(*e.columns)


LOAD_ORDER_ITEMS_SQL = """
SELECT DISTINCT i.* FROM order_items i
WHERE i.order_id IN (SELECT order_id FROM shop_orders) AND i.product_id IN (SELECT id FROM products)
  AND i.created_at IS NOT NULL AND i.sale_price >= 0
"""

LOAD_SHOP_ORDERS_SQL = """
SELECT DISTINCT order_id, user_id,
       CASE lower(trim(status)) WHEN 'processing' THEN 'Processing' WHEN 'shipped' THEN 'Shipped'
         WHEN 'complete' THEN 'Complete' WHEN 'cancelled' THEN 'Cancelled' WHEN 'returned' THEN 'Returned' END AS status,
       gender, created_at, returned_at, shipped_at, delivered_at, num_of_item
FROM shop_orders
WHERE created_at IS NOT NULL
  AND lower(trim(status)) IN ('processing', 'shipped', 'complete', 'cancelled', 'returned')
"""

LOAD_PRODUCTS_SQL = """
SELECT id, cost, regexp_replace(category, '^\\s+|\\s+$', '', 'g') AS category, name, brand, retail_price,
       department, sku, distribution_center_id
FROM products
WHERE category IS NOT NULL AND regexp_replace(category, '^\\s+|\\s+$', '', 'g') <> ''
  AND cost >= 0 AND retail_price >= 0
"""

LOAD_SHOPPERS_SQL = """
SELECT id, first_name, last_name, lower(regexp_replace(email, '^\\s+|\\s+$', '', 'g')) AS email, age, gender,
       state, city, country, postal_code, traffic_source, created_at
FROM shoppers
"""

LOAD_SITE_EVENTS_SQL = """
SELECT DISTINCT *, CAST(created_at AS DATE) AS event_date FROM site_events
"""
