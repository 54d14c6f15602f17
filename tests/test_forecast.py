from kpiforge.plans import forecast


def test_linear_history_is_extended_exactly(spark):
    # Made-up monthly revenue: category A grows by 10 a month, B is flat at 50.
    rows = [("A", 24000 + i, 100.0 + 10 * i) for i in range(30)] + [("B", 24000 + i, 50.0) for i in range(30)]
    history = spark.createDataFrame(rows, "Product_category string, m long, y double")
    out = {(r.Product_category, r.Month): r.forecast_revenue for r in forecast.trend_forecast(history).collect()}
    assert out == {
        ("A", "2002-07"): 400.0, ("A", "2002-08"): 410.0, ("A", "2002-09"): 420.0,
        ("B", "2002-07"): 50.0, ("B", "2002-08"): 50.0, ("B", "2002-09"): 50.0,
    }


def test_forecast_covers_every_category(spark, sf001):
    out = forecast.category_revenue_forecast(spark, sf001).collect()
    cats = {r.Product_category for r in forecast.monthly_revenue(forecast._lines(spark, sf001, product_columns=("category",))).collect()}
    assert {r.Product_category for r in out} == cats
    assert len(out) == 3 * len(cats)
    assert all(r.forecast_revenue >= 0 for r in out)
