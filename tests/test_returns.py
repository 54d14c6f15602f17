import datetime as dt
import os
import random

import pytest
from helpers import data_root
from pyspark.sql import Observation
from pyspark.sql import functions as F

from kpiforge.plans import returns as r
from kpiforge.sources.tables import read_table

NOW = dt.datetime(2025, 10, 1)


def brier_score(rows):
    """Mean squared error of (outcome, probability) pairs."""
    return sum((outcome - p) ** 2 for outcome, p in rows) / len(rows)


def test_calibrated_and_better_than_the_category_rate_on_later_lines(spark):
    folder = os.path.join(data_root(), "sf0.1")
    lines = r.delivered_lines(*(read_table(spark, folder, n) for n in ("order_items", "products", "shoppers"))).cache()
    features = r.risk_features(lines).cache()
    known, _ = r.known_and_new(features, NOW)
    later = features.filter(F.col("created_at") >= F.lit(NOW).cast("timestamp_ntz"))
    scored = r.score_lines(r.fit_return_risk(known), later).join(lines.select("id", "category", "returned"), "id")
    rates = lines.join(known.select("id"), "id").groupBy("category").agg(F.avg("returned").alias("rate"))
    rows = scored.join(rates, scored["category"].eqNullSafe(rates["category"])).select("returned", "return_probability", "rate").collect()
    assert len(rows) > 5000
    assert sum(x.return_probability for x in rows) / len(rows) == pytest.approx(sum(x.returned for x in rows) / len(rows), abs=0.015)
    assert brier_score([(x.returned, x.return_probability) for x in rows]) < brier_score([(x.returned, x.rate) for x in rows])


def made_up_lines(spark, change=None):
    """Made-up lines of forty shoppers, of whom every fourth sends most of them back."""
    rng, rows = random.Random(8), []
    for i in range(6000):
        at = dt.datetime(2025, 1, 1) + dt.timedelta(hours=i)
        user = rng.randrange(40)
        back = at + dt.timedelta(days=9) if rng.random() < (0.8 if user % 4 == 0 else 0.05) else None
        if change and (back or at + dt.timedelta(days=30)) >= change:
            back = None if back else max(at, change) + dt.timedelta(days=2)
        rows.append((i, i, user, rng.randrange(30), "Complete", at, None, None, back, None))
    items = spark.createDataFrame(rows, "id long, order_id long, user_id long, product_id long, status string, created_at timestamp_ntz, shipped_at timestamp_ntz, delivered_at timestamp_ntz, returned_at timestamp_ntz, sale_price decimal(18,4)")
    products = spark.range(30).selectExpr("id", "'c' AS category", "CAST(9 AS DECIMAL(18,4)) AS retail_price")
    shoppers = spark.range(40).selectExpr("id", "CAST(30 AS INT) AS age", "TIMESTAMP_NTZ '2024-01-01' AS created_at")
    return r.risk_features(r.delivered_lines(items, products, shoppers))


def test_learns_who_sends_back(spark):
    known, new = r.known_and_new(made_up_lines(spark).cache(), dt.datetime(2025, 9, 7))
    scored = r.score_lines(r.fit_return_risk(known), new).join(new.select("id", "returned"), "id").collect()
    back, kept = ([x.return_probability for x in scored if x.returned == outcome] for outcome in (1.0, 0.0))
    assert sum(back) / len(back) > 0.55 > 0.2 > sum(kept) / len(kept)


def test_later_outcomes_change_no_feature(spark):
    month = dt.datetime(2025, 6, 1)
    before = F.col("created_at") < F.lit(dt.datetime(2025, 7, 1)).cast("timestamp_ntz")
    plain, changed = (sorted(map(tuple, made_up_lines(spark, c).filter(before).drop("returned").collect())) for c in (None, month))
    assert len(plain) > 4000
    assert plain == changed


def test_scores_every_new_line_once(spark, odd):
    got = r.return_risk_model(spark, odd).collect()
    assert len(got) == len({x.id for x in got}) > 0
    assert all(0 <= x.return_probability <= 1 for x in got)


def test_scores_after_an_observation_in_the_session(spark):
    seen = Observation()
    spark.range(3).observe(seen, F.count("*").alias("n")).collect()
    known, new = r.known_and_new(made_up_lines(spark).cache(), dt.datetime(2025, 9, 7))
    model = r.fit_return_risk(known)
    assert seen.get == {"n": 3}
    assert r.score_lines(model, new).count() == new.count() > 0
    assert all(0 < x.return_probability < 1 for x in r.score_lines(model, new).collect())
