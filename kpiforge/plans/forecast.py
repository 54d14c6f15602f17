"""Category revenue forecast: the next months of revenue per category from a linear
trend fitted to each category's whole monthly history.

The least-squares line of revenue on month number is computed in closed form from
per-category sums (n, sum t, sum y, sum t*y, sum t^2) - one aggregation over the
small month-by-category totals, no per-category model objects and nothing collected.
Months without revenue after a category's first sale count as zero. Forecasts are
floored at zero.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions.dates import month_from_number, month_number
from kpiforge.operators.periods import period_totals
from kpiforge.plans.sales import _lines

HORIZON = 3


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Exact revenue per category and month number (``m``) of the order time."""
    t = period_totals(lines, [F.col("category").alias("Product_category"), month_number("order_created_at").alias("m")], cost=None)
    return t.select("Product_category", "m", F.coalesce("tpv", F.lit(0).cast("decimal(28,4)")).cast("double").alias("y"))


def trend_forecast(history: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Forecast ``horizon`` months after the last month of ``history`` (Product_category,
    m, y) from a least-squares line over each category's months since its first."""
    # One row with the last month and the categories' first months (bounded by the catalog),
    # exploded into the fitting grid of categories x months.
    spans = history.groupBy("Product_category").agg(F.min("m").alias("first"), F.max("m").alias("last"))
    axis = spans.agg(F.max("last").alias("last"), F.collect_list(F.struct("Product_category", "first")).alias("cats"))
    grid = axis.select(F.explode("cats").alias("c"), "last").select(
        F.col("c.Product_category").alias("Product_category"),
        F.explode(F.sequence(F.col("c.first"), F.col("last"))).alias("m"),
        "last",
    )
    h = history.select(F.col("Product_category").alias("h_cat"), F.col("m").alias("h_m"), "y")
    cond = (F.col("m") == F.col("h_m")) & F.col("Product_category").eqNullSafe(F.col("h_cat"))
    filled = grid.join(h, cond, "left").select("Product_category", "m", "last", F.coalesce("y", F.lit(0.0)).alias("y"))
    s = filled.groupBy("Product_category", "last").agg(
        F.count(F.lit(1)).cast("double").alias("n"),
        F.sum("m").cast("double").alias("st"),
        F.sum("y").alias("sy"),
        F.sum(F.col("m") * F.col("y")).alias("sty"),
        F.sum(F.col("m") * F.col("m")).cast("double").alias("stt"),
    )
    denom = F.col("n") * F.col("stt") - F.col("st") * F.col("st")
    slope = F.when(denom != 0, (F.col("n") * F.col("sty") - F.col("st") * F.col("sy")) / denom).otherwise(F.lit(0.0))
    fit = s.withColumn("b", slope).withColumn("a", (F.col("sy") - F.col("b") * F.col("st")) / F.col("n"))
    ahead = fit.select(
        "Product_category", "a", "b", F.explode(F.sequence(F.col("last") + 1, F.col("last") + horizon)).alias("m")
    )
    return ahead.select(
        "Product_category",
        month_from_number("m").alias("Month"),
        F.round(F.greatest(F.col("a") + F.col("b") * F.col("m"), F.lit(0.0)), 2).alias("forecast_revenue"),
    )


def category_revenue_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Revenue forecast for the three months after the data per product category."""
    return trend_forecast(monthly_revenue(_lines(spark, folder, product_columns=("category",))))
