"""Keeping the stored monthly category KPI table current as new lines land.

The store holds two tables, both partitioned by Month (of the order time):

* ``applied_lines`` - the sold lines already counted (id, Month, category, price);
* ``kpis``          - TPV and TPO per Month and category.

A refresh takes a batch of sold lines, keeps those not yet applied (an anti-join
against the applied lines of the batch's months only, thanks to partition pruning),
recomputes the months those new lines touch from their applied and new lines, and
replaces exactly those Month partitions of ``kpis`` (dynamic partition overwrite).
The new lines are recorded last, so a refresh interrupted before that point is
simply redone. A batch that brings no new line changes nothing.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiforge.functions.dates import month_key
from kpiforge.functions.numbers import money
from kpiforge.operators.joins import sold_lines
from kpiforge.session import checkpoint_root
from kpiforge.sources.keyed import table_exists

LINE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("Product_category", T.StringType()),
        T.StructField("sale_price", T.DecimalType(18, 4)),
        T.StructField("Month", T.StringType()),
    ]
)
KPI_SCHEMA = T.StructType(
    [
        T.StructField("Product_category", T.StringType()),
        T.StructField("TPV", T.DoubleType()),
        T.StructField("TPO", T.LongType()),
        T.StructField("Month", T.StringType()),
    ]
)


def kpi_lines(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Sold lines (one per id, placed order, known product) in the store's line layout."""
    lines = sold_lines(items, orders, products)
    return lines.select(
        "id", F.col("category").alias("Product_category"), "sale_price", month_key("order_created_at").alias("Month")
    )


def _monthly(lines: DataFrame) -> DataFrame:
    g = lines.groupBy("Month", "Product_category").agg(
        F.sum("sale_price").alias("tpv"), F.count(F.lit(1)).alias("TPO")
    )
    return g.select("Product_category", money("tpv").alias("TPV"), "TPO", "Month")


def refresh_category_kpis(spark: SparkSession, store: str, batch: DataFrame) -> int:
    """Apply a batch of sold lines (see :func:`kpi_lines`) to the store; returns the
    number of months recomputed."""
    checkpoint_root(spark)
    applied_path, kpi_path = os.path.join(store, "applied_lines"), os.path.join(store, "kpis")
    batch = batch.select(*LINE_SCHEMA.fieldNames()).dropDuplicates(["id"])
    if table_exists(spark, applied_path):
        applied = spark.read.schema(LINE_SCHEMA).parquet(applied_path)
        batch_months = batch.select("Month").distinct()
        seen = applied.join(F.broadcast(batch_months), "Month", "left_semi").select("id")
        fresh = batch.join(seen, "id", "left_anti")
    else:
        applied = None
        fresh = batch
    fresh = fresh.checkpoint()
    touched = fresh.select("Month").distinct()
    n_touched = touched.count()
    if n_touched == 0:
        return 0
    month_lines = fresh
    if applied is not None:
        month_lines = applied.join(F.broadcast(touched), "Month", "left_semi").unionByName(fresh)
    kpis = _monthly(month_lines).checkpoint()
    kpis.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("Month").parquet(kpi_path)
    fresh.write.mode("append").partitionBy("Month").parquet(applied_path)
    return n_touched


def read_category_kpis(spark: SparkSession, store: str) -> DataFrame:
    """The stored KPI table: Month, Product_category, TPV, TPO."""
    return spark.read.schema(KPI_SCHEMA).parquet(os.path.join(store, "kpis")).select(
        "Month", "Product_category", "TPV", "TPO"
    )
