"""Jobs over the order line stream: landing lines by id, monthly category KPIs and
hourly revenue, all kept current across restarts."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiforge.functions.dates import month_key
from kpiforge.functions.numbers import money
from kpiforge.operators.joins import catalog
from kpiforge.session import job_folder
from kpiforge.sources.keyed import merge_into, read_groups, read_keyed
from kpiforge.sources.tables import SCHEMAS, read_table, stream_table
from kpiforge.streaming.runner import run_until_caught_up


def land_lines(spark: SparkSession, lines: DataFrame, table: str, checkpoint: str) -> None:
    """Upsert the line stream into a keyed table, one row per line id."""

    def upsert(batch: DataFrame, epoch: int) -> None:
        merge_into(spark, table, batch, ["id"])

    run_until_caught_up(lines, checkpoint, upsert)


def streaming_line_upsert(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Land the order line stream into a keyed line table; returns the table.

    The job runs twice over the same checkpoint, as a restart would: the second run
    finds no new input and leaves the table unchanged.
    """
    base = out or job_folder(spark, "streaming_line_upsert")
    table, checkpoint = os.path.join(base, "lines"), os.path.join(base, "_checkpoint")
    for _ in range(2):
        land_lines(spark, stream_table(spark, folder, "order_items"), table, checkpoint)
    return read_keyed(spark, table, SCHEMAS["order_items"]).select(*SCHEMAS["order_items"].fieldNames())


def keep_totals(
    spark: SparkSession, lines: DataFrame, base: str, period: Column, keys: list[str], totals: Callable[[DataFrame], DataFrame]
) -> str:
    """Keep ``totals`` of the line stream up to date in a table with ``keys``; returns the table's path.

    Each batch is landed, one row per line id, and ``totals`` are computed again from the landed lines of the
    periods that it touches (they have a column ``period``). So no line counts twice however late it is
    repeated, a batch that is applied again changes nothing, and no ids are held in memory between batches.
    """
    landed, table = os.path.join(base, "lines"), os.path.join(base, "totals")

    def handle(batch: DataFrame, epoch: int) -> None:
        dated = batch.filter(F.col("created_at").isNotNull()).withColumn("period", period)
        merge_into(spark, landed, dated, ["id"], bucket_by=["period"])
        touched = read_groups(spark, landed, dated.schema, dated.select("period"), ["period"])
        merge_into(spark, table, totals(touched), keys)

    run_until_caught_up(lines, os.path.join(base, "_landed"), handle)
    return table


KPI_TABLE = T.StructType(
    [
        T.StructField("Month", T.StringType()),
        T.StructField("Product_category", T.StringType()),
        T.StructField("tpv", T.DecimalType(28, 4)),
        T.StructField("TPO", T.LongType()),
    ]
)


def streaming_category_kpis(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Monthly category revenue and lines maintained from the order line stream.

    A month's landed lines are joined to the product catalog (a static, broadcast side) and aggregated
    per category whenever a batch touches the month (see :func:`keep_totals`).
    """
    base = out or job_folder(spark, "streaming_category_kpis")
    products = catalog(read_table(spark, folder, "products"), "category")

    def totals(lines: DataFrame) -> DataFrame:
        grouped = lines.join(products, "product_id").groupBy(F.col("period").alias("Month"), F.col("category").alias("Product_category"))
        return grouped.agg(F.sum("sale_price").cast("decimal(28,4)").alias("tpv"), F.count(F.lit(1)).alias("TPO"))

    for _ in range(2):
        lines = stream_table(spark, folder, "order_items").select("id", "product_id", "created_at", "sale_price")
        table = keep_totals(spark, lines, base, month_key("created_at"), ["Month", "Product_category"], totals)
    kpis = read_keyed(spark, table, KPI_TABLE)
    return kpis.select("Month", "Product_category", money("tpv").alias("TPV"), "TPO")


HOURLY_TABLE = T.StructType(
    [
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("lines", T.LongType()),
        T.StructField("rev", T.DecimalType(28, 4)),
    ]
)


def hourly_totals(lines: DataFrame) -> DataFrame:
    """Lines and revenue per hour window of ``created_at``."""
    grouped = lines.groupBy(F.window("created_at", "1 hour").alias("w")).agg(F.count(F.lit(1)).alias("lines"), F.sum("sale_price").cast("decimal(28,4)").alias("rev"))
    return grouped.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "lines", "rev")


def streaming_hourly_revenue(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Revenue and lines per hour of line time, maintained from the order line stream.

    The hours of a day are computed again whenever a batch touches the day (see :func:`keep_totals`), so
    late lines update their hour instead of being dropped.
    """
    base = out or job_folder(spark, "streaming_hourly_revenue")
    for _ in range(2):
        lines = stream_table(spark, folder, "order_items").select("id", "created_at", "sale_price")
        table = keep_totals(spark, lines, base, F.to_date("created_at"), ["window_start"], hourly_totals)
    hours = read_keyed(spark, table, HOURLY_TABLE)
    return hours.select(
        "window_start", "window_end", "lines", F.coalesce(money("rev"), F.lit(0.0)).alias("revenue")
    )


STREAMING_LINE_UPSERT_SQL = "SELECT DISTINCT * FROM order_items"

STREAMING_CATEGORY_KPIS_SQL = """
WITH l AS (SELECT DISTINCT i.id, i.sale_price, i.created_at, p.category FROM order_items i
           JOIN products p ON i.product_id = p.id WHERE i.created_at IS NOT NULL)
SELECT strftime(created_at, '%Y-%m') AS Month, category AS Product_category,
       CAST(round(sum(sale_price), 2) AS DOUBLE) AS TPV, count(*) AS TPO
FROM l GROUP BY ALL
"""

STREAMING_HOURLY_REVENUE_SQL = """
WITH l AS (SELECT DISTINCT id, sale_price, created_at FROM order_items WHERE created_at IS NOT NULL)
SELECT date_trunc('hour', created_at) AS window_start, date_trunc('hour', created_at) + INTERVAL 1 HOUR AS window_end,
       count(*) AS lines, CAST(round(coalesce(sum(sale_price), 0), 2) AS DOUBLE) AS revenue
FROM l GROUP BY ALL
"""
