import datetime as dt
import os
import random

from helpers import data_root
from pyspark.sql import Window
from pyspark.sql import functions as F

from kpiforge.plans import recommendations as r
from kpiforge.sources.tables import read_table

BOUGHT = "user_id long, product_id long, units long, first_at timestamp_ntz"
CUT = dt.datetime(2025, 7, 1)


def most_popular(past, shoppers, k=10):
    """The simple rule: the products with most buyers that the shopper doesn't own."""
    top = past.groupBy("product_id").agg(F.count("*").alias("buyers")).orderBy(F.desc("buyers"), "product_id").limit(200)
    offered = shoppers.select("user_id").distinct().crossJoin(top).join(past, ["user_id", "product_id"], "left_anti")
    place = F.row_number().over(Window.partitionBy("user_id").orderBy(F.desc("buyers"), "product_id"))
    return offered.withColumn("rank", place).filter(F.col("rank") <= k)


def hits(recommended, later):
    return recommended.join(later, ["user_id", "product_id"]).count()


def test_finds_the_taste_of_similar_shoppers(spark):
    # Made-up shoppers: each of four groups buys from its own forty products, and everyone buys products 0 to 4.
    rng, rows = random.Random(1), []
    for user in range(400):
        own = rng.sample(range(100 * (user % 4 + 1), 100 * (user % 4 + 1) + 40), 12) + rng.sample(range(5), 3)
        rows += [(user + 2**33, p, 1, dt.datetime(2025, 1, 1) + dt.timedelta(days=25 * i)) for i, p in enumerate(rng.sample(own, 15))]
    bought = spark.createDataFrame(rows, BOUGHT)
    past, later = (bought.filter(F.col("first_at") < CUT), bought.filter(F.col("first_at") >= CUT))
    got = r.recommend(past, past).cache()
    assert got.join(past, ["user_id", "product_id"]).count() == 0
    assert hits(got, later) > 1.5 * hits(most_popular(past, past), later)


def test_beats_the_most_popular_on_later_orders(spark):
    folder = os.path.join(data_root(), "sf0.1")
    items, orders, products = (read_table(spark, folder, n) for n in ("order_items", "shop_orders", "products"))
    bought = r.purchases(items, orders, products).cache()
    past = bought.filter(F.col("first_at") < CUT)
    later = bought.filter(F.col("first_at") >= CUT).join(past.select("user_id").distinct(), "user_id", "left_semi").cache()
    assert hits(r.recommend(past, later), later) > hits(most_popular(past, later), later)


def test_ten_products_for_every_shopper(spark, tiny):
    got = r.product_recommendations(spark, tiny).cache()
    shoppers = read_table(spark, tiny, "shop_orders").select("user_id").dropna().distinct()
    counts = got.groupBy("user_id").agg(F.count("*").alias("n"), F.countDistinct("product_id").alias("different"), F.max("rank").alias("last"))
    assert counts.filter("n <> 10 OR different <> 10 OR last <> 10").count() == 0
    assert counts.count() == shoppers.count()


def test_no_purchases_and_blocks_of_products(spark, monkeypatch):
    shoppers = spark.createDataFrame([(1,), (3,), (None,)], "user_id long")
    assert r.recommend(spark.createDataFrame([], BOUGHT), shoppers).count() == 0
    monkeypatch.setattr(r, "BLOCK_PRODUCTS", 3)
    rows = [(u, p, 1, CUT) for u in range(1, 3) for p in range(8) if (u + p) % 3]
    got = r.recommend(spark.createDataFrame(rows, BOUGHT), shoppers, 4).collect()
    assert sorted(x.rank for x in got if x.user_id == 3) == [1, 2, 3, 4]
    assert {x.product_id for x in got if x.user_id == 1} == {p for p in range(8) if (1 + p) % 3 == 0 and (2 + p) % 3}
