import pytest
from helpers import assert_same_rows

from kpiforge.plans import shoppers as s

CASES = [
    (s.customer_summary, s.CUSTOMER_SUMMARY_SQL),
    (s.rfm_segments, s.RFM_SEGMENTS_SQL),
    (s.new_vs_returning_revenue, s.NEW_VS_RETURNING_REVENUE_SQL),
    (s.demographic_revenue, s.DEMOGRAPHIC_REVENUE_SQL),
    (s.duplicate_shopper_accounts, s.DUPLICATE_SHOPPER_ACCOUNTS_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), odd, sql)
