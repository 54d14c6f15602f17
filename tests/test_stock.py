import datetime as dt

import pytest
from helpers import assert_same_rows

from kpiforge.plans import stock


@pytest.mark.parametrize("folder", ["odd", "tiny"])
def test_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(stock.product_stock_levels(spark, path), path, stock.PRODUCT_STOCK_LEVELS_SQL)


def test_levels_by_hand(spark):
    latest = dt.datetime(2024, 12, 31, 9)
    # Made-up sales: product and days before the latest sale.
    sales = [(1, 0), (2, 900), (3, 20), (3, 20), (3, 14), (4, 13), (5, 400), (5, 100), (5, 100), (5, 60)]
    rows = [(p, 7, latest - dt.timedelta(days=d), "Complete") for p, d in sales] + [(3, 7, latest - dt.timedelta(days=15), " Cancelled ")]
    lines = spark.createDataFrame(rows, "product_id long, distribution_center_id long, order_created_at timestamp_ntz, status string")
    got = {r.product_id: tuple(r)[2:] for r in stock.stock_levels_frame(lines).collect()}
    # Product 3 has seven periods: one with three sales and six with one. Product 5 has 28 of 352 with a sale.
    assert got == {2: (352, 0, 0), 3: (7, 3, 3), 5: (352, 1, 2)}
    assert stock.stock_levels_frame(lines.limit(0)).count() == 0
