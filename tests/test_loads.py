import datetime as dt

import pytest
from helpers import assert_same_rows

from kpiforge.plans import loads
from kpiforge.sources.tables import SchemaMismatch

CASES = [
    (loads.load_order_items, loads.LOAD_ORDER_ITEMS_SQL),
    (loads.load_shop_orders, loads.LOAD_SHOP_ORDERS_SQL),
    (loads.load_products, loads.LOAD_PRODUCTS_SQL),
    (loads.load_shoppers, loads.LOAD_SHOPPERS_SQL),
    (loads.load_site_events, loads.LOAD_SITE_EVENTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_clean_table_matches_sql_and_rerun_is_stable(spark, odd, tmp_path, job, sql):
    out = str(tmp_path / job.__name__)
    first = job(spark, odd, out)
    assert_same_rows(first, odd, sql)
    before = sorted(map(tuple, first.collect()), key=str)
    again = job(spark, odd, out)
    assert before == sorted(map(tuple, again.collect()), key=str)


def test_quarantine_gives_one_reason_per_failing_line(spark, odd, tmp_path):
    out = str(tmp_path / "lines")
    loads.load_order_items(spark, odd, out)
    q = spark.read.parquet(out + "/quarantine")
    assert q.count() == q.select("id").distinct().count()
    assert {r.reason for r in q.select("reason").distinct().collect()} <= {"order", "product", "created_at", "sale_price"}


def test_wrong_type_fails_the_load(spark, tmp_path):
    # Made-up rows: an order table whose num_of_item column is text instead of int.
    bad = spark.createDataFrame(
        [(1, 2, "Complete", "F", dt.datetime(2020, 1, 1), None, None, None, "3")],
        "order_id long, user_id long, status string, gender string, created_at timestamp_ntz, "
        "returned_at timestamp_ntz, shipped_at timestamp_ntz, delivered_at timestamp_ntz, num_of_item string",
    )
    folder = tmp_path / "raw"
    bad.write.parquet(str(folder / "shop_orders.parquet"))
    with pytest.raises(SchemaMismatch):
        loads.load_shop_orders(spark, str(folder), str(tmp_path / "out"))


def test_a_load_of_another_table_starts_afresh(spark, odd, tmp_path):
    events = spark.read.parquet(odd + "/site_events.parquet")
    first, last = (events.filter(f"id = {i}") for i in events.selectExpr("min(id)", "max(id)").first())
    for name, rows in (("a", first.unionByName(last)), ("b", last)):
        rows.write.parquet(str(tmp_path / name / "site_events.parquet"))
    assert loads.load_site_events(spark, str(tmp_path / "a")).count() == 2
    assert [r.id for r in loads.load_site_events(spark, str(tmp_path / "b")).collect()] == [r.id for r in last.distinct().collect()]


def test_clicks_are_shuffled_once_by_date_and_id(spark, sf001, tmp_path, monkeypatch):
    plans = []
    written = type(spark.range(1).write).parquet
    monkeypatch.setattr(type(spark.range(1).write), "parquet", lambda self, path: (plans.append(self._df._jdf.queryExecution().executedPlan().toString()), written(self, path))[1])
    # Made-up clicks: all on one date, each twice, one without a time.
    once = spark.read.parquet(sf001 + "/site_events.parquet").dropDuplicates(["id"]).limit(4000)
    once = once.selectExpr(*(f"IF(id = 1, NULL, timestamp_ntz'2024-05-06 07:08:09') AS {c}" if c == "created_at" else c for c in once.columns)).cache()
    written(once.union(once).repartition(4).write, str(tmp_path / "site_events.parquet"))
    got = loads.load_site_events(spark, str(tmp_path), str(tmp_path / "out"))
    assert plans[0].count("Exchange ") == 1 and "Exchange rangepartitioning(event_date" in plans[0]
    assert sorted(r.id for r in got.select("id").collect()) == sorted(r.id for r in once.select("id").collect())
