"""Product recommendations by collaborative filtering.

Purchases of all shoppers are factorised (implicit alternating least squares), so that shoppers with
similar purchases get similar factors. Each shopper is then scored against the catalog in blocks, and the
best products that they don't own yet are kept. How much a product's recent popularity counts beside
the match with the shopper is chosen on the latest purchases, which are held out for that. No pairs of shoppers or products are made, so neither
a best seller nor a shopper with a great many orders costs more than its own rows.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.broadcast import Broadcast
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.functions.dates import micros_between
from kpiforge.operators.cleaning import one_per_key, placed_orders, strip_space
from kpiforge.operators.ranking import count_strictly_before
from kpiforge.session import checkpoint_root
from kpiforge.sources.tables import read_table

PRODUCTS_PER_SHOPPER = 10
FACTORS = 16
ROUNDS = 8
REGULARISATION = 0.1
CONFIDENCE = 4.0

# A purchase counts half as much for a product's popularity after so many days.
HALF_LIFE_DAYS = 180

# Weights of popularity to choose from, by the purchases of the last HELD_OUT_DAYS.
WEIGHTS = (0.0, 0.1, 0.3, 1.0, 3.0, 1000.0)
HELD_OUT_DAYS = 90

# Products scored at a time; a block of factors (4 MB) is sent to every task.
BLOCK_PRODUCTS = 1 << 16


def purchases(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """What each shopper bought: user_id, product_id, units and first_at, the time of the first order with it.
    Only known products and orders with a shopper and a time count, and cancelled lines don't."""
    lines = one_per_key(items.select("id", "order_id", "product_id", "status"), "id").filter(F.lower(strip_space("status")) != "cancelled")
    buyers = placed_orders(orders).filter("user_id IS NOT NULL").select("order_id", "user_id", "created_at")
    known = products.select(F.col("id").alias("product_id")).distinct()
    sold = lines.join(buyers, "order_id").join(known, "product_id", "left_semi")
    return sold.groupBy("user_id", "product_id").agg(F.count("*").alias("units"), F.min("created_at").alias("first_at"))


@dataclass
class Profiles:
    """Products by id with their factors and popularity, and shoppers (user_id) with theirs (taste)."""

    blocks: list[Broadcast]
    tastes: DataFrame


def _numbered(rows: DataFrame, column: str, number: str) -> DataFrame:
    """Each distinct value of ``column`` with a whole number from 0."""
    return count_strictly_before(rows.select(column).distinct(), column).select(column, F.col("before").cast("int").alias(number))


def fit_profiles(bought: DataFrame, until: dt.datetime) -> Profiles:
    """Factorise the purchases made before ``until``."""
    spark = bought.sparkSession
    users, products = _numbered(bought, "user_id", "user"), _numbered(bought, "product_id", "item").checkpoint()
    ratings = bought.join(users, "user_id").join(products, "product_id").select("user", "item", F.log1p("units").cast("float").alias("rating"))
    model = ALS(
        rank=FACTORS, maxIter=ROUNDS, regParam=REGULARISATION, alpha=CONFIDENCE, implicitPrefs=True, seed=7,
        userCol="user", itemCol="item", ratingCol="rating", checkpointInterval=4,
    ).fit(ratings)
    age = micros_between(F.col("first_at"), F.lit(until).cast("timestamp_ntz")) / F.lit(86_400_000_000)
    recent = bought.groupBy("product_id").agg(F.sum(F.exp(-F.lit(math.log(2) / HALF_LIFE_DAYS) * age)).alias("recent"))
    most = recent.agg(F.max("recent")).first()[0]
    profiles = products.join(model.itemFactors.toDF("item", "factors"), "item").join(recent, "product_id").select("product_id", "item", "factors", (F.col("recent") / most).alias("popularity"))
    blocks = []
    for low in range(0, products.count(), BLOCK_PRODUCTS):
        table = profiles.filter(F.col("item").between(low, low + BLOCK_PRODUCTS - 1)).orderBy("product_id").toArrow()
        columns = table.column("product_id").to_numpy(), np.array(table.column("factors").to_pylist(), np.float32), table.column("popularity").to_numpy().astype(np.float32)
        blocks.append(spark.sparkContext.broadcast(columns))
    return Profiles(blocks, users.join(model.userFactors.toDF("user", "taste"), "user").select("user_id", "taste"))


def _matches(block: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """How well each product of a block matches each shopper; minus infinity if they own it."""
    ids, factors, _ = block.value
    for batch in batches:
        for low in range(0, len(batch), 256):
            part = batch.slice(low, 256)
            tastes = np.zeros((len(part), factors.shape[1]), np.float32)
            known = part.column("taste").is_valid().to_numpy(zero_copy_only=False)
            tastes[known] = part.column("taste").drop_null().flatten().to_numpy().reshape(-1, factors.shape[1])
            matches = tastes @ factors.T
            matches[_places(ids, part.column("owned"))] = -np.inf
            yield part, matches


def _places(ids: np.ndarray, lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Row and position in ``ids`` of every product in ``lists`` that is there."""
    filled = lists.fill_null([])
    row, product = np.repeat(np.arange(len(lists)), filled.value_lengths()), filled.flatten().to_numpy()
    at = np.minimum(np.searchsorted(ids, product), len(ids) - 1)
    return row[ids[at] == product], at[ids[at] == product]


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    k = min(k, scores.shape[1])
    return np.argpartition(-scores, k - 1, axis=1)[:, :k]


def _top_products(k: int, weight: float, block: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The best products of a block for each shopper."""
    ids, _, popularity = block.value
    for part, matches in _matches(block, batches):
        scores = matches + np.float32(weight) * popularity
        best = _best(scores, k)
        found = np.take_along_axis(scores, best, axis=1).ravel()
        there = np.isfinite(found)
        columns = np.repeat(part.column("user_id").to_numpy(), best.shape[1])[there], ids[best.ravel()][there], found[there].astype(np.float64)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["user_id", "product_id", "score"])


def _hits(k: int, block: Broadcast, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each weight, how many later purchases are among the best products of a block."""
    ids, _, popularity = block.value
    hits = np.zeros(len(WEIGHTS), np.int64)
    for part, matches in _matches(block, batches):
        later = np.zeros(matches.shape, bool)
        later[_places(ids, part.column("later"))] = True
        for i, weight in enumerate(WEIGHTS):
            hits[i] += np.take_along_axis(later, _best(matches + np.float32(weight) * popularity, k), axis=1).sum()
    yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(WEIGHTS))), pa.array(hits)], names=["choice", "hits"])


def _owned(bought: DataFrame) -> DataFrame:
    return bought.groupBy("user_id").agg(F.collect_list("product_id").alias("owned"))


def popularity_weight(bought: DataFrame, until: dt.datetime, k: int) -> float:
    """The weight of popularity at which purchases of the last ``HELD_OUT_DAYS`` before ``until`` are
    found best from earlier ones; the largest weight if there are none to learn from."""
    cut = F.lit(until - dt.timedelta(days=HELD_OUT_DAYS)).cast("timestamp_ntz")
    past, later = bought.filter(F.col("first_at") < cut), bought.filter(F.col("first_at") >= cut)
    if past.isEmpty():
        return WEIGHTS[-1]
    profiles = fit_profiles(past, until - dt.timedelta(days=HELD_OUT_DAYS))
    tried = profiles.tastes.join(_owned(past), "user_id").join(later.groupBy("user_id").agg(F.collect_list("product_id").alias("later")), "user_id").checkpoint()
    # Hits are counted within each block of products; there's one for catalogs of up to BLOCK_PRODUCTS.
    counts = [tried.mapInArrow(partial(_hits, k, block), "choice long, hits long") for block in profiles.blocks]
    best = reduce(DataFrame.unionByName, counts).groupBy("choice").agg(F.sum("hits").alias("hits")).orderBy(F.desc("hits"), F.desc("choice")).first()
    return WEIGHTS[best.choice] if best else WEIGHTS[-1]


def recommend(bought: DataFrame, shoppers: DataFrame, k: int = PRODUCTS_PER_SHOPPER) -> DataFrame:
    """The ``k`` best products for each shopper: user_id, rank from 1, product_id and score.

    ``bought`` is as returned by :func:`purchases`; ``shoppers`` has the user_ids to serve. Products that a
    shopper owns aren't recommended. A shopper without purchases gets the most popular products. Fewer than
    ``k`` rows come back only if a shopper owns nearly everything that is sold.
    """
    spark = bought.sparkSession
    checkpoint_root(spark)
    bought = bought.checkpoint()
    until = bought.agg(F.max("first_at")).first()[0]
    if until is None:
        return spark.createDataFrame([], "user_id long, rank int, product_id long, score double")
    weight, profiles = popularity_weight(bought, until, k), fit_profiles(bought, until)
    wanted = shoppers.select("user_id").filter("user_id IS NOT NULL").distinct()
    asking = wanted.join(profiles.tastes, "user_id", "left").join(_owned(bought), "user_id", "left").checkpoint()
    found = [asking.mapInArrow(partial(_top_products, k, weight, block), "user_id long, product_id long, score double") for block in profiles.blocks]
    place = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("score"), "product_id"))
    return reduce(DataFrame.unionByName, found).withColumn("rank", place).filter(F.col("rank") <= k).select("user_id", "rank", "product_id", "score")


def product_recommendations(spark: SparkSession, folder: str) -> DataFrame:
    """Ten products for every shopper with an order, from the purchases of similar shoppers."""
    items, orders, products = (read_table(spark, folder, name) for name in ("order_items", "shop_orders", "products"))
    return recommend(purchases(items, orders, products), orders)
