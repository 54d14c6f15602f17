import pytest
from helpers import assert_same_rows

from kpiforge.plans import cohorts as c

CASES = [
    (c.product_cohort_cells, c.PRODUCT_COHORT_CELLS_SQL),
    (c.product_cohort_counts, c.PRODUCT_COHORT_COUNTS_SQL),
    (c.product_cohort_retention, c.PRODUCT_COHORT_RETENTION_SQL),
    (c.product_cohort_churn, c.PRODUCT_COHORT_CHURN_SQL),
    (c.product_cohort_by_category, c.PRODUCT_COHORT_BY_CATEGORY_SQL),
    (c.customer_cohort_counts, c.CUSTOMER_COHORT_COUNTS_SQL),
    (c.customer_cohort_retention, c.CUSTOMER_COHORT_RETENTION_SQL),
    (c.customer_cohort_churn, c.CUSTOMER_COHORT_CHURN_SQL),
    (c.cohort_by_traffic_source, c.COHORT_BY_TRAFFIC_SOURCE_SQL),
    (c.revenue_cohort_matrix, c.REVENUE_COHORT_MATRIX_SQL),
    (c.repeat_purchase_rate, c.REPEAT_PURCHASE_RATE_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), odd, sql)


def test_retention_plus_churn_is_100(spark, odd):
    ret = {r[0]: r[1:] for r in c.product_cohort_retention(spark, odd).collect()}
    churn = {r[0]: r[1:] for r in c.product_cohort_churn(spark, odd).collect()}
    assert ret.keys() == churn.keys()
    for k in ret:
        assert ret[k][0] == "100%" and churn[k][0] == "0%"
        for a, b in zip(ret[k], churn[k]):
            assert float(a[:-1]) + float(b[:-1]) == pytest.approx(100.0)


def test_chart_export_round_trip(spark, odd, tmp_path):
    out = str(tmp_path / "chart")
    first = c.cohort_chart_export(spark, odd, out).collect()
    again = c.cohort_chart_export(spark, odd, out).collect()
    assert first == again
    assert [r.cohort_date for r in first] == sorted(r.cohort_date for r in first)
    assert first == c.product_cohort_retention(spark, odd).orderBy("cohort_date").collect()
