import datetime as dt
from decimal import Decimal

from helpers import assert_same_rows

from kpiforge.sources.tables import SCHEMAS
from kpiforge.streaming import carts, clicks, lines


def test_line_upsert_lands_one_row_per_id(spark, odd, tmp_path):
    assert_same_rows(lines.streaming_line_upsert(spark, odd, str(tmp_path / "u")), odd, lines.STREAMING_LINE_UPSERT_SQL)


def test_category_kpis_survive_restart(spark, odd, tmp_path):
    assert_same_rows(lines.streaming_category_kpis(spark, odd, str(tmp_path / "k")), odd, lines.STREAMING_CATEGORY_KPIS_SQL)


def test_hourly_revenue(spark, odd, tmp_path):
    assert_same_rows(lines.streaming_hourly_revenue(spark, odd, str(tmp_path / "h")), odd, lines.STREAMING_HOURLY_REVENUE_SQL)


def test_session_windows(spark, odd, tmp_path):
    assert_same_rows(clicks.streaming_session_windows(spark, odd, str(tmp_path / "s")), odd,
                     clicks.STREAMING_SESSION_WINDOWS_SQL)


def test_funnel_counts(spark, odd, tmp_path):
    assert_same_rows(clicks.streaming_funnel_counts(spark, odd, str(tmp_path / "f")), odd,
                     clicks.STREAMING_FUNNEL_COUNTS_SQL)


def test_exact_gap_continues_a_session(spark):
    t0 = dt.datetime(2024, 5, 1, 10, 0, 0)
    # Made-up clicks: one session with gaps of exactly 30 minutes, then 30 minutes and 1 microsecond.
    rows = [
        ("s1", t0, "home"),
        ("s1", t0 + dt.timedelta(minutes=30), "product"),
        ("s1", t0 + dt.timedelta(minutes=60, microseconds=1), "purchase"),
    ]
    events = spark.createDataFrame(rows, "session_id string, created_at timestamp_ntz, event_type string")
    out = sorted(clicks.session_windows(events).collect())
    assert [(r.window_start, r.window_end, r.events, r.purchased) for r in out] == [
        (t0, t0 + dt.timedelta(minutes=60), 2, False),
        (t0 + dt.timedelta(minutes=60, microseconds=1), t0 + dt.timedelta(minutes=90, microseconds=1), 1, True),
    ]


def arrive(spark, folder, name, rows):
    """Add one file per row to a table."""
    columns = SCHEMAS[name]
    filled = [tuple(row.get(c) for c in columns.fieldNames()) for row in rows]
    for row in filled:
        spark.createDataFrame([row], columns).coalesce(1).write.mode("append").parquet(str(folder / f"{name}.parquet"))


def batches(checkpoint):
    return len([f for f in (checkpoint / "commits").iterdir() if f.name.isdigit()])


def line(number, hour, price):
    # A made-up line of one day.
    return {"id": number, "product_id": 1, "created_at": dt.datetime(2024, 5, 1, hour, 5), "sale_price": Decimal(price)}


def test_waiting_clicks_are_one_batch(spark, tmp_path):
    # Made-up clicks of one session, one per file.
    clicked = [{"id": n, "session_id": "s", "created_at": dt.datetime(2024, 5, 1, 9, n), "event_type": "home"} for n in range(4)]
    arrive(spark, tmp_path / "in", "site_events", clicked)
    for job, column in ((clicks.streaming_session_windows, "events"), (clicks.streaming_funnel_counts, "events"), (carts.streaming_abandoned_carts, "user_id")):
        rows = job(spark, str(tmp_path / "in"), str(tmp_path / job.__name__)).select(column).collect()
        assert [tuple(r) for r in rows] == ([] if column == "user_id" else [(4,)])
        assert batches(tmp_path / job.__name__ / "_checkpoint") == 1


def test_months_take_waiting_files_at_once_and_late_lines_once(spark, tmp_path):
    spark.createDataFrame([(1, "Socks")], "id long, category string").write.parquet(str(tmp_path / "in" / "products.parquet"))

    def current():
        return [tuple(r) for r in lines.streaming_category_kpis(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()]

    arrive(spark, tmp_path / "in", "order_items", [line(1, 9, "2.50"), line(2, 9, "1.00"), line(3, 11, "4.00")])
    assert current() == [("2024-05", "Socks", 7.5, 3)]
    assert batches(tmp_path / "out" / "_landed") == 1
    arrive(spark, tmp_path / "in", "order_items", [line(1, 9, "2.50"), line(4, 9, "3.00")])
    assert current() == [("2024-05", "Socks", 10.5, 4)]


def test_hours_take_waiting_files_at_once_and_late_lines_once(spark, tmp_path):
    def current():
        rows = lines.streaming_hourly_revenue(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
        return sorted((r.window_start.hour, r.lines, r.revenue) for r in rows)

    arrive(spark, tmp_path / "in", "order_items", [line(1, 9, "2.50"), line(2, 9, "1.00"), line(3, 11, "4.00")])
    assert current() == [(9, 2, 3.5), (11, 1, 4.0)]
    assert batches(tmp_path / "out" / "_landed") == 1
    arrive(spark, tmp_path / "in", "order_items", [line(1, 9, "2.50"), line(4, 9, "3.00")])
    assert current() == [(9, 3, 6.5), (11, 1, 4.0)]
