import pytest
from helpers import assert_same_rows

from kpiforge.plans import quality

CASES = [
    (quality.data_quality_report, quality.DATA_QUALITY_REPORT_SQL),
    (quality.orphan_lines, quality.ORPHAN_LINES_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), odd, sql)
