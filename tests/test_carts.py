import datetime as dt

import pytest
from helpers import assert_same_rows

from kpiforge.streaming import carts

COLUMNS = "id long, user_id long, sequence_number int, session_id string, created_at timestamp_ntz, ip_address string, city string, state string, postal_code string, browser string, traffic_source string, uri string, event_type string"


@pytest.mark.parametrize("folder", ["odd", "tiny"])
def test_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(carts.streaming_abandoned_carts(spark, path), path, carts.STREAMING_ABANDONED_CARTS_SQL)


def event(number, session, minute, kind, uri="/x", user=5):
    # Made-up clicks of one morning.
    return (number, user, number, session, dt.datetime(2024, 5, 1, 9, minute), None, None, None, None, None, None, uri, kind)


def test_later_files_restarts_and_a_stop(spark, tmp_path, monkeypatch):
    table, out = str(tmp_path / "in" / "site_events.parquet"), str(tmp_path / "out")

    def arrive(*events):
        spark.createDataFrame(list(events), COLUMNS).coalesce(1).write.mode("append").parquet(table)

    def current():
        rows = carts.streaming_abandoned_carts(spark, str(tmp_path / "in"), out).collect()
        return {r.session_id: (r.cart_at.minute, r.product_ids) for r in rows}

    arrive(event(1, "a", 3, "cart"), event(2, "a", 1, "product", "/product/9?x=1"), event(3, "b", 2, "cart"), event(4, "g", 2, "cart", user=None))
    assert current() == {"a": (3, [9]), "b": (2, [])}
    assert current() == {"a": (3, [9]), "b": (2, [])}  # a restart without new files
    # A purchase before the cart, a late view, a repeated event and a view after the cart.
    arrive(event(5, "a", 2, "purchase"), event(6, "a", 3, "product", "/product/4"), event(2, "a", 1, "product", "/product/9?x=1"), event(7, "a", 4, "product", "/product/5"))
    assert current() == {"a": (3, [4, 9]), "b": (2, [])}
    arrive(event(8, "b", 2, "purchase"))
    merge = carts.merge_into

    def stop(spark, path, *args, **kwargs):
        if path.endswith("sessions"):
            raise OSError("made-up stop between the two tables")
        merge(spark, path, *args, **kwargs)

    monkeypatch.setattr(carts, "merge_into", stop)
    with pytest.raises(Exception, match="made-up stop"):
        current()
    monkeypatch.setattr(carts, "merge_into", merge)
    assert current() == {"a": (3, [4, 9])}
    arrive(event(9, "b", 7, "cart"), event(10, "a", 3, "purchase"))
    assert current() == {"b": (7, [])}
