"""Cohort analysis: cohorts by first activity month, ages in calendar months.

An entity (a product, a shopper) belongs to the cohort of the month of its first
activity. Its activity in a later month has age
``(year - first year) * 12 + (month - first month) + 1``; days are ignored.

Scale plan: activity is first reduced to one row per entity and month with a
partial (map-side) aggregation, so a best-selling product or a very active shopper
contributes at most one row per month before anything is shuffled. The first month
is a window minimum over that reduced table, and cells are counted with a plain
``count`` because each entity appears at most once per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.functions.dates import month_from_number, month_number
from kpiforge.functions.numbers import complement_label, money, percent_label, percent_value

PERIODS = 13


def monthly_activity(
    events: DataFrame,
    entity: str,
    time: str,
    value: str | None = None,
    attributes: tuple[str, ...] = (),
) -> DataFrame:
    """One row per entity and month with activity: ``entity``, attributes, ``month``.

    Rows with a NULL entity or time are ignored. With ``value``, the month's exact sum
    of that column is kept as ``value`` (NULL when all are NULL).
    """
    keys = [F.col(entity), *[F.col(a) for a in attributes], month_number(time).alias("month")]
    base = events.filter(F.col(entity).isNotNull() & F.col(time).isNotNull())
    if value is None:
        return base.select(*keys).distinct()
    return base.groupBy(*keys).agg(F.sum(value).alias("value"))


def with_age(activity: DataFrame, entity: str) -> DataFrame:
    """Add ``cohort`` (first month of the entity) and ``index`` (age, 1 = first month)."""
    w = Window.partitionBy(entity)
    return activity.withColumn("cohort", F.min("month").over(w)).withColumn(
        "index", F.col("month") - F.col("cohort") + 1
    )


def cohort_cells(aged: DataFrame, by: tuple[str, ...] = (), value: bool = False) -> DataFrame:
    """Entities and (optionally) value per cohort, extra keys ``by`` and age index.

    Returns ``cohort_date`` ('yyyy-MM'), ``by`` columns, ``index`` (long), ``cnt`` and,
    with ``value``, ``value`` (exact sum, NULL if all NULL).
    """
    aggs = [F.count(F.lit(1)).alias("cnt")]
    if value:
        aggs.append(F.sum("value").alias("value"))
    return aged.groupBy(
        month_from_number("cohort").alias("cohort_date"), *by, F.col("index").cast("long").alias("index")
    ).agg(*aggs)


def count_matrix(cells: DataFrame, periods: int = PERIODS, by: tuple[str, ...] = ()) -> DataFrame:
    """Spread cell counts of ages 1..``periods`` into zero-filled columns m1..mN.

    One conditional sum per column in a single aggregation (one shuffle). Ages above
    ``periods`` add nothing.
    """
    cols = [
        F.sum(F.when(F.col("index") == k, F.col("cnt")).otherwise(F.lit(0))).cast("long").alias(f"m{k}")
        for k in range(1, periods + 1)
    ]
    return cells.groupBy("cohort_date", *by).agg(*cols)


def retention_labels(matrix: DataFrame, periods: int = PERIODS) -> DataFrame:
    """Labels of ``100 * mK / m1`` per cell (``m1`` reads ``100%``; NULL when m1 is 0).

    All labels are built in one projection so each reads the original counts.
    """
    return matrix.select(
        "cohort_date", *[percent_label(F.col(f"m{k}"), F.col("m1")).alias(f"m{k}") for k in range(1, periods + 1)]
    )


def churn_labels(matrix: DataFrame, periods: int = PERIODS) -> DataFrame:
    """Labels of ``100 - round(100 * mK / m1, 2)``: retention is rounded first, so
    retention plus churn is exactly 100 in every cell."""
    return matrix.select(
        "cohort_date",
        *[complement_label(F.col(f"m{k}"), F.col("m1")).alias(f"m{k}") for k in range(1, periods + 1)],
    )


def long_retention(cells: DataFrame, by: tuple[str, ...], count_name: str, periods: int = PERIODS) -> DataFrame:
    """Cells of ages 1..``periods`` with ``retention_pct`` = 100 * count / the age-1 count of
    the same cohort and ``by`` keys, rounded to 2 places."""
    w = Window.partitionBy("cohort_date", *by)
    base = F.max(F.when(F.col("index") == 1, F.col("cnt"))).over(w)
    kept = cells.filter((F.col("index") >= 1) & (F.col("index") <= periods))
    return kept.select(
        "cohort_date",
        *by,
        "index",
        F.col("cnt").alias(count_name),
        percent_value(F.col("cnt"), base).alias("retention_pct"),
    )


def rounded_value(c: Column | str) -> Column:
    """Exact value rounded to cents as a double."""
    return money(c)
