import pytest
from helpers import assert_same_rows

from kpiforge.plans import orders as o

CASES = [
    (o.order_kpis_monthly, o.ORDER_KPIS_MONTHLY_SQL),
    (o.basket_size_distribution, o.BASKET_SIZE_DISTRIBUTION_SQL),
    (o.order_status_mix, o.ORDER_STATUS_MIX_SQL),
    (o.cancellation_rate_monthly, o.CANCELLATION_RATE_MONTHLY_SQL),
    (o.fulfillment_times, o.FULFILLMENT_TIMES_SQL),
    (o.order_line_reconciliation, o.ORDER_LINE_RECONCILIATION_SQL),
    (o.product_first_last_sale, o.PRODUCT_FIRST_LAST_SALE_SQL),
    (o.unsold_products, o.UNSOLD_PRODUCTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), odd, sql)
