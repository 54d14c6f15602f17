import pytest
from helpers import assert_same_rows

from kpiforge.plans import web

CASES = [
    (web.session_summary, web.SESSION_SUMMARY_SQL),
    (web.conversion_funnel_monthly, web.CONVERSION_FUNNEL_MONTHLY_SQL),
    (web.traffic_source_conversion, web.TRAFFIC_SOURCE_CONVERSION_SQL),
    (web.sessionize_by_gap, web.SESSIONIZE_BY_GAP_SQL),
    (web.product_page_views, web.PRODUCT_PAGE_VIEWS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), odd, sql)
