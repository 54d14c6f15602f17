"""Return risk: the probability that an order line will be sent back.

A logistic regression learns from lines whose outcome is known. What it's told about a line's product,
category and shopper is how often their lines came back, counting only outcomes that were known before the
month in which the line was ordered. So neither the line itself nor the rest of its order, which often
comes back together, leaks into its features, and a new line is described in the same way as those learned from.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions.dates import micros_between, month_number
from kpiforge.operators.cleaning import one_per_key, strip_space
from kpiforge.operators.joins import catalog
from kpiforge.operators.logistic import logistic_probability
from kpiforge.session import checkpoint_root
from kpiforge.sources.tables import read_table

# A line that hasn't come back after so many days is kept.
OUTCOME_DAYS = 30

# Every rate starts from the overall one, as if so many lines had been seen.
PRIOR_LINES = 50

HISTORIES = ("product_id", "category", "user_id")
FEATURES = (*(f"{key}_risk" for key in HISTORIES), "log_price", "discount", "age", "age_unknown", "tenure_years")


def delivered_lines(items: DataFrame, products: DataFrame, shoppers: DataFrame) -> DataFrame:
    """Lines, one per id, that have an order time and weren't cancelled, with what is known of product and
    shopper, whether they were returned (1.0 or 0.0), and the months of the order and of the outcome."""
    lines = one_per_key(items, "id").filter(F.col("created_at").isNotNull() & (F.lower(strip_space("status")) != "cancelled"))
    people = one_per_key(shoppers.select(F.col("id").alias("user_id"), "age", F.col("created_at").alias("joined_at")), "user_id")
    outcome_at = F.coalesce("returned_at", F.col("created_at") + F.expr(f"INTERVAL {OUTCOME_DAYS} DAYS"))
    return (
        lines.select("id", "product_id", "user_id", "created_at", "sale_price", F.col("returned_at").isNotNull().cast("double").alias("returned"), month_number("created_at").alias("month"), month_number(outcome_at).alias("known_in"))
        .join(catalog(products.withColumn("category", F.lower(strip_space("category"))), "category", "retail_price"), "product_id", "left")
        .join(people, "user_id", "left")
    )


def _known_before(lines: DataFrame, key: str) -> DataFrame:
    """For each value of ``key`` and month of an order: the lines whose outcome was known before that month,
    and how many of them had been returned."""
    outcomes = lines.groupBy(key, F.col("known_in").alias("month")).agg(F.count("*").alias("seen"), F.sum("returned").alias("back"))
    asked = lines.select(key, "month").distinct().withColumns({"seen": F.lit(0), "back": F.lit(0.0)})
    months = outcomes.unionByName(asked).groupBy(key, "month").agg(F.sum("seen").alias("seen"), F.sum("back").alias("back"))
    earlier = Window.partitionBy(key).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    return months.select(key, "month", *(F.coalesce(F.sum(c).over(earlier), F.lit(0.0)).alias(f"{c}_{key}") for c in ("seen", "back")))


def risk_features(lines: DataFrame) -> DataFrame:
    """The ``FEATURES`` of every line of :func:`delivered_lines`, beside id, created_at and returned."""
    overall = _known_before(lines.withColumn("all", F.lit(1)), "all").drop("all")
    described = lines.join(F.broadcast(overall), "month", "left")
    base = (F.col("back_all") + 1) / (F.col("seen_all") + 10)

    def log_odds(key: str) -> Column:
        rate = (F.coalesce(f"back_{key}", F.lit(0.0)) + PRIOR_LINES * base) / (F.coalesce(f"seen_{key}", F.lit(0.0)) + PRIOR_LINES)
        return F.log(rate / (1 - rate))

    for key in HISTORIES:
        described = described.join(_known_before(lines, key), [key, "month"], "left")
    price, listed = F.col("sale_price").cast("double"), F.col("retail_price").cast("double")
    tenure = F.greatest(micros_between("joined_at", "created_at") / F.lit(365.25 * 86_400_000_000), F.lit(0.0))
    return described.select(
        "id", "created_at", "returned",
        *(log_odds(key).alias(f"{key}_risk") for key in HISTORIES),
        F.log1p(F.coalesce(price, listed, F.lit(0.0))).alias("log_price"),
        F.coalesce(F.try_divide(listed - price, listed), F.lit(0.0)).alias("discount"),
        F.coalesce(F.col("age").cast("double"), F.lit(0.0)).alias("age"),
        F.col("age").isNull().cast("double").alias("age_unknown"),
        F.coalesce(tenure, F.lit(0.0)).alias("tenure_years"),
    )


def fit_return_risk(known: DataFrame) -> PipelineModel:
    """Fit the model on features of lines whose outcome is known."""
    return Pipeline(stages=[
        VectorAssembler(inputCols=list(FEATURES), outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="returned", maxIter=50, regParam=0.001),
    ]).fit(known)


def score_lines(model: PipelineModel, features: DataFrame) -> DataFrame:
    return features.select("id", "created_at", logistic_probability(model, FEATURES).alias("return_probability"))


def known_and_new(features: DataFrame, now: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """Lines whose outcome was known at ``now``, and those ordered in the ``OUTCOME_DAYS`` before it."""
    since, until = (F.lit(t).cast("timestamp_ntz") for t in (now - dt.timedelta(days=OUTCOME_DAYS), now))
    return features.filter(F.col("created_at") < since), features.filter((F.col("created_at") >= since) & (F.col("created_at") <= until))


def return_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """The probability of a return for every line ordered in the last 30 days: id, created_at and
    return_probability. Cancelled lines are left out."""
    checkpoint_root(spark)
    lines = delivered_lines(*(read_table(spark, folder, name) for name in ("order_items", "products", "shoppers")))
    features = risk_features(lines.checkpoint()).checkpoint()
    now = features.agg(F.max("created_at")).first()[0]
    if now is None:
        return spark.createDataFrame([], "id long, created_at timestamp_ntz, return_probability double")
    known, new = known_and_new(features, now)
    return score_lines(fit_return_risk(known), new)
