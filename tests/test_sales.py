import pytest
from helpers import assert_same_rows

from kpiforge.plans import sales
from kpiforge.sources.sinks import ExportMismatch, read_export, write_csv_sorted


def test_category_kpis_matches_sql(spark, sf001):
    assert_same_rows(sales.category_kpis(spark, sf001), sf001, sales.CATEGORY_KPIS_SQL)


CASES = [
    (sales.category_kpis, sales.CATEGORY_KPIS_SQL),
    (sales.department_kpis, sales.DEPARTMENT_KPIS_SQL),
    (sales.brand_kpis, sales.BRAND_KPIS_SQL),
    (sales.distribution_center_kpis, sales.DISTRIBUTION_CENTER_KPIS_SQL),
    (sales.country_kpis, sales.COUNTRY_KPIS_SQL),
    (sales.traffic_source_kpis, sales.TRAFFIC_SOURCE_KPIS_SQL),
    (sales.category_kpis_calendar, sales.CATEGORY_KPIS_CALENDAR_SQL),
    (sales.category_kpis_yoy, sales.CATEGORY_KPIS_YOY_SQL),
    (sales.weekly_category_kpis, sales.WEEKLY_CATEGORY_KPIS_SQL),
    (sales.category_revenue_share, sales.CATEGORY_REVENUE_SHARE_SQL),
    (sales.kpi_rollup, sales.KPI_ROLLUP_SQL),
    (sales.return_rate_by_category, sales.RETURN_RATE_BY_CATEGORY_SQL),
    (sales.discount_depth_by_category, sales.DISCOUNT_DEPTH_BY_CATEGORY_SQL),
    (sales.running_revenue_ytd, sales.RUNNING_REVENUE_YTD_SQL),
    (sales.top_products_by_category, sales.TOP_PRODUCTS_BY_CATEGORY_SQL),
    (sales.sales_star, sales.SALES_STAR_SQL),
]


@pytest.mark.parametrize("query,sql", CASES, ids=[x[0].__name__ for x in CASES])
def test_matches_sql_on_odd_rows(spark, odd, query, sql):
    assert_same_rows(query(spark, odd), odd, sql)


def test_export_sorted_and_rerun_replaces(spark, odd, tmp_path):
    out = str(tmp_path / "kpis")
    first = sales.category_kpis_export(spark, odd, out).collect()
    second = sales.category_kpis_export(spark, odd, out).collect()
    assert first == second
    assert first == sales.category_kpis(spark, odd).collect()
    import glob

    text = "".join(open(f).read() for f in sorted(glob.glob(out + "/part-*.csv")))
    import re

    assert not re.search(r"\d[eE][+-]?\d", text)


def test_export_with_a_missing_file_is_noticed(spark, tmp_path):
    import os

    rows = spark.range(1000).selectExpr("id", "id % 7 AS n")
    path = str(tmp_path / "rows")
    assert [r.id for r in write_csv_sorted(rows, path, ["id"]).collect()] == list(range(1000))
    parts = sorted(f for f in os.listdir(path) if f.startswith("part-"))
    assert len(parts) > 1
    os.remove(os.path.join(path, parts[0]))
    with pytest.raises(ExportMismatch):
        read_export(spark, path, rows.schema, 1000)
