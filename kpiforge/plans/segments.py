"""Customer segments: k-means clusters of buying shoppers on recency, frequency and spend.

Features are the RFM measures of :func:`kpiforge.plans.shoppers.rfm_measures`, with
frequency and spend log-scaled (both are long-tailed) and all three standardised.
MLlib's k-means (k-means|| initialisation, fixed seed) trains on the distributed
feature table; assignment is a per-row projection, so scoring scales with the data.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.plans.shoppers import rfm_measures

SEGMENTS = 4
SEED = 7
FEATURES = ("recency_days", "log_frequency", "log_spend")


def segment_features(measures: DataFrame) -> DataFrame:
    """Model inputs per shopper: recency in days, log frequency, log spend."""
    return measures.select(
        "user_id",
        "recency_days",
        "frequency",
        "monetary",
        F.col("recency_days").cast("double").alias("recency_days_f"),
        F.log1p(F.col("frequency").cast("double")).alias("log_frequency"),
        F.log1p(F.greatest(F.col("monetary"), F.lit(0.0))).alias("log_spend"),
    )


def fit_segments(features: DataFrame, k: int = SEGMENTS, seed: int = SEED) -> PipelineModel:
    """Fit scaler and k-means on the feature table."""
    assembler = VectorAssembler(inputCols=["recency_days_f", "log_frequency", "log_spend"], outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True)
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="segment", maxIter=50)
    return Pipeline(stages=[assembler, scaler, kmeans]).fit(features)


def customer_segments_kmeans(spark: SparkSession, folder: str, k: int = SEGMENTS) -> DataFrame:
    """Every buying shopper with its RFM measures and a segment number 0..k-1."""
    features = segment_features(rfm_measures(spark, folder)).cache()
    model = fit_segments(features, k)
    scored = model.transform(features)
    return scored.select("user_id", "recency_days", "frequency", "monetary", F.col("segment").cast("int"))
