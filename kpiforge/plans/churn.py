"""Churn propensity: the probability that a shopper places no order in the next 90 days.

A logistic regression is trained on an earlier period: features are measured on the
orders before a training cut-off, the label says whether the shopper ordered in the
90 days after it. The fitted model then scores every shopper on the features
measured at the scoring cut-off (by default the last order time in the data).
All feature tables are per-shopper aggregations; only two timestamps reach the
driver.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions.dates import micros_between
from kpiforge.operators.logistic import logistic_probability
from kpiforge.plans.shoppers import shopper_orders_with_revenue
from kpiforge.session import checkpoint_root
from kpiforge.sources.tables import read_table

HORIZON_DAYS = 90
FEATURES = ("recency_days", "log_orders", "log_spend", "tenure_days", "orders_90d")


def _days(later: F.Column, earlier: F.Column) -> F.Column:
    return (micros_between(earlier, later) / F.lit(86_400_000_000)).cast("double")


def churn_features(orders: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Per shopper with an order before ``cutoff``: recency, order count, spend, tenure
    and orders in the last 90 days, all measured strictly before ``cutoff``. The rows are
    written to the checkpoint folder, as fitting reads them many times."""
    checkpoint_root(orders.sparkSession)
    cut = F.lit(cutoff).cast("timestamp_ntz")
    past = orders.filter(F.col("created_at") < cut)
    recent = F.col("created_at") >= (cut - F.expr(f"INTERVAL {HORIZON_DAYS} DAYS"))
    g = past.groupBy("user_id").agg(
        F.max("created_at").alias("last"),
        F.min("created_at").alias("first"),
        F.count(F.lit(1)).alias("n"),
        F.coalesce(F.sum("revenue"), F.lit(0).cast("decimal(28,4)")).cast("double").alias("spend"),
        F.count(F.when(recent, 1)).cast("double").alias("orders_90d"),
    )
    return g.select(
        "user_id",
        _days(cut, F.col("last")).alias("recency_days"),
        F.log1p(F.col("n").cast("double")).alias("log_orders"),
        F.log1p(F.greatest(F.col("spend"), F.lit(0.0))).alias("log_spend"),
        _days(cut, F.col("first")).alias("tenure_days"),
        "orders_90d",
    ).checkpoint()


def newcomer_features(shoppers: DataFrame, orders: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """The same features for shoppers (id, created_at) without an order before ``cutoff``: all
    times count from their sign-up, or are 0 for later ones."""
    cut = F.lit(cutoff).cast("timestamp_ntz")
    buyers = orders.filter(F.col("created_at") < cut).select(F.col("user_id").alias("id"))
    since = F.greatest(_days(F.col("created_at"), F.col("created_at")), _days(cut, F.col("created_at")))
    none = F.lit(0.0)
    return shoppers.join(buyers, "id", "left_anti").select(
        F.col("id").alias("user_id"), since.alias("recency_days"), none.alias("log_orders"), none.alias("log_spend"), since.alias("tenure_days"), none.alias("orders_90d")
    ).checkpoint()


def active_after(orders: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Shoppers with an order in the ``HORIZON_DAYS`` after ``cutoff`` (``active`` = 1)."""
    cut = F.lit(cutoff).cast("timestamp_ntz")
    window = (F.col("created_at") >= cut) & (F.col("created_at") < cut + F.expr(f"INTERVAL {HORIZON_DAYS} DAYS"))
    active = orders.filter(window).select("user_id").distinct().withColumn("active", F.lit(1))
    return active


def training_set(orders: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Features before ``cutoff`` with ``label`` 1.0 when the shopper then placed no
    order within the horizon, else 0.0."""
    feats = churn_features(orders, cutoff)
    active = active_after(orders, cutoff)
    return feats.join(active, "user_id", "left").withColumn(
        "label", F.when(F.col("active").isNull(), 1.0).otherwise(0.0)
    ).drop("active")


def fit_churn(train: DataFrame) -> PipelineModel:
    """Standardise the features and fit a regularised logistic regression."""
    assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01)
    return Pipeline(stages=[assembler, scaler, lr]).fit(train)


def score(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Features with the model's probability of the churn label."""
    return features.select("user_id", *FEATURES, logistic_probability(model, FEATURES).alias("churn_probability"))


def churn_propensity(spark: SparkSession, folder: str) -> DataFrame:
    """Every shopper's probability of no order in the next 90 days."""
    orders = shopper_orders_with_revenue(spark, folder).select("user_id", "created_at", "revenue").cache()
    last = orders.agg(F.max("created_at")).first()[0]
    train_cut = last - dt.timedelta(days=HORIZON_DAYS)
    model = fit_churn(training_set(orders, train_cut))
    now = last + dt.timedelta(microseconds=1)
    shoppers = read_table(spark, folder, "shoppers", "id", "created_at").dropDuplicates(["id"])
    return score(model, churn_features(orders, now).unionByName(newcomer_features(shoppers, orders, now)))
