import datetime as dt

import pytest
from helpers import assert_same_rows

from kpiforge.plans import statements, survival

CASES = [
    (statements.net_sales_statement, statements.NET_SALES_STATEMENT_SQL),
    (statements.revenue_change_drivers, statements.REVENUE_CHANGE_DRIVERS_SQL),
    (survival.repeat_purchase_survival, survival.REPEAT_PURCHASE_SURVIVAL_SQL),
]


@pytest.mark.parametrize("folder", ["odd", "sf001"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, request, folder, query, sql):
    path = request.getfixturevalue(folder)
    assert_same_rows(query(spark, path), path, sql)


def lines(spark, rows):
    # Made-up lines; prices and costs are given as text.
    columns = "product_id long, category string, order_created_at timestamp_ntz, status string, returned_at timestamp_ntz, price string, unit_cost string"
    return spark.createDataFrame(rows, columns).selectExpr("*", "CAST(price AS DECIMAL(18,4)) AS sale_price", "CAST(unit_cost AS DECIMAL(18,4)) AS cost")


def test_net_sales_by_hand(spark):
    january, march = dt.datetime(2024, 1, 5), dt.datetime(2024, 3, 9)
    rows = [
        (1, "a", january, "Complete", None, "10", "4"),
        (1, "a", january, " CANCELLED ", march, "7", "3"),
        (1, "a", january, "Returned", march, "5.50", "2"),
        (1, "a", march, "Returned", march, "1", None),
        (2, None, march, "Complete", None, None, "6"),
    ]
    assert sorted(map(tuple, statements.net_sales_frame(lines(spark, rows)).collect()), key=str) == [
        ("2024-01", "a", 22.5, 7.0, 0.0, 15.5, 6.0, 9.5),
        ("2024-03", "a", 1.0, 0.0, 6.5, -5.5, -2.0, -3.5),
        ("2024-03", None, 0.0, 0.0, 0.0, 0.0, 6.0, -6.0),
    ]


def test_change_drivers_by_hand(spark):
    day = lambda month: dt.datetime(2024, month, 1)
    rows = [(1, "a", day(1), "", None, "10", "0"), (1, "a", day(1), "", None, "10", "0"), (2, "a", day(1), "", None, "40", "0"), (2, "a", day(2), "", None, None, "0")]
    rows += [(1, "a", day(4), "", None, "12", "0")] * 3 + [(3, "a", day(4), "", None, "30", "0")]
    got = {r.Month: tuple(r)[2:] for r in statements.revenue_drivers_frame(lines(spark, rows)).collect()}
    # 60 from three lines, then 66 from four: one line more at 20, three lines 2 dearer, the rest is mix.
    assert got == {"2024-01": (60.0, None, None, None, None), "2024-04": (66.0, 6.0, 20.0, 6.0, -20.0)}


def test_survival_by_hand(spark):
    start = dt.datetime(2024, 1, 1)
    # Made-up orders: waits of 0, 2 and 2 days, and single orders observed for 3, 1 and 10 days.
    times = {1: [0, 0, 5], 2: [0, 2.9], 3: [4, 6, 9], 4: [7], 5: [9], 6: [0], 7: [10, 10.5]}
    rows = [(100 * u + i, u, start + dt.timedelta(days=t)) for u, all_times in times.items() for i, t in enumerate(all_times)] * 2
    orders = spark.createDataFrame([*rows, (1, None, start), (2, 9, None)], "order_id long, user_id long, created_at timestamp_ntz")
    got = sorted(map(tuple, survival.survival_curve(survival.waits(orders)).collect()))
    assert got == [(0, 7, 2, pytest.approx(5 / 7)), (2, 4, 2, pytest.approx(5 / 14))]
    assert survival.survival_curve(survival.waits(orders.limit(0))).count() == 0
