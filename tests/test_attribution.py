import datetime as dt
import random

import pytest
from helpers import assert_same_rows

from kpiforge.operators.asof import latest_before, with_next
from kpiforge.plans import attribution

T0 = dt.datetime(2024, 1, 30, 22)


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_last_touch_matches_sql(spark, request, folder):
    path = request.getfixturevalue(folder)
    assert_same_rows(attribution.last_touch_revenue(spark, path), path, attribution.LAST_TOUCH_REVENUE_SQL)


def test_latest_before_equals_a_search_of_all_pairs(spark):
    rng = random.Random(2)
    # Made-up rows: one busy key, few distinct times so that many tie, repeats, and missing keys and times.
    when = lambda: None if rng.random() < 0.03 else T0 + dt.timedelta(hours=rng.randrange(120))
    who = lambda: rng.choice([None, 1, 1, 1, 1, 2, 3])
    history = [(i, who(), when(), rng.choice(["a", "b", None])) for i in range(200)]
    history += rng.sample(history, 20)
    rows = [(i, who(), when(), i % 3) for i in range(300)]
    found = latest_before(
        spark.createDataFrame(rows, "id long, user long, at timestamp_ntz, key int"),
        spark.createDataFrame(history, "event long, user long, at timestamp_ntz, source string"), "user", "at", "event", ["source"],
    )
    assert found.columns == ["id", "user", "at", "key", "latest"]
    expected = []
    for row in rows:
        earlier = [(at, i, source) for i, user, at, source in history if None not in (user, at, row[1], row[2]) and user == row[1] and at <= row[2]]
        expected.append((*row, max(earlier, key=lambda e: e[:2], default=None)))
    assert sorted((*r[:4], r[4] and tuple(r[4])) for r in found.collect() if r[0] is not None) == sorted(expected)


def test_last_touch_by_hand(spark):
    # Made-up orders: one before any visit, one at the very moment of two visits, one without a shopper or lines.
    orders = [(1, 7, T0), (2, 7, T0 + dt.timedelta(days=3)), (2, 7, T0 + dt.timedelta(days=3)), (3, None, T0), (4, 7, None), (5, 8, T0)]
    lines = [(10, 1, "5.0050"), (11, 2, "1.5"), (11, 2, "1.5"), (12, 2, None), (13, 5, "2")]
    events = [(1, 7, T0 + dt.timedelta(days=3), "Email"), (2, 7, T0 + dt.timedelta(days=3), "Search"), (3, 7, T0 + dt.timedelta(days=4), "Social"), (4, 8, T0 - dt.timedelta(days=40), None)]
    report = attribution.last_touch_revenue_frame(
        spark.createDataFrame(orders, "order_id long, user_id long, created_at timestamp_ntz"),
        spark.createDataFrame(lines, "id long, order_id long, price string").selectExpr("id", "order_id", "CAST(price AS DECIMAL(18,4)) AS sale_price"),
        spark.createDataFrame(events, "id long, user_id long, created_at timestamp_ntz, traffic_source string"),
    )
    assert sorted(map(tuple, report.collect())) == [("2024-01", "none", 3, 7.01), ("2024-02", "Search", 1, 1.5)]


def test_next_row_equals_sorting(spark):
    rng = random.Random(9)
    rows = [(i, rng.randrange(3), T0 + dt.timedelta(hours=rng.randrange(90))) for i in range(200)]
    found = with_next(spark.createDataFrame(rows, "id long, user long, at timestamp_ntz"), "user", "at", "id", ["id"])
    got = {r.id: r.next and r.next.id for r in found.collect()}
    ordered = sorted(rows, key=lambda r: (r[1], r[2], r[0]))
    assert got == {a[0]: b[0] if b and b[1] == a[1] else None for a, b in zip(ordered, [*ordered[1:], None])}


def click(number, session, user, day, source, kind="home"):
    # Made-up clicks.
    return (number, session, number, user, source, T0 + dt.timedelta(days=day), kind)


def test_removal_effects_by_hand(spark):
    # Paths: A > bought; A > B > bought; B > lost; A > lost; and a visit without a shopper.
    clicks = [click(1, "s1", 1, 0, "A"), click(2, "s1", 1, 0, "Z", "purchase"), click(3, "s2", 1, 1, "A"), click(4, "s3", 1, 2, "B", "purchase"), click(4, "s3", 1, 2, "B", "purchase")]
    clicks += [click(5, "s4", 2, 0, "B"), click(6, "s5", 3, 0, "A"), click(7, "s6", None, 0, "A", "purchase")]
    events = spark.createDataFrame(clicks, "id long, session_id string, sequence_number int, user_id long, traffic_source string, created_at timestamp_ntz, event_type string")
    got = {r.traffic_source: tuple(r)[1:] for r in attribution.channel_removal_frame(events).collect()}
    # From the start 3/4 go to A and 1/4 to B. From A a third each buys, goes to B and is lost; from B half buys.
    # P = 3/4 * (1/3 + 1/3 * 1/2) + 1/4 * 1/2 = 1/2. Without A 1/8 remains, without B 1/4.
    assert got == {"A": (3, pytest.approx(0.75), pytest.approx(1.2)), "B": (2, pytest.approx(0.5), pytest.approx(0.8))}
    nothing = attribution.channel_removal_frame(events.filter("event_type = 'home' AND traffic_source = 'B'")).collect()
    assert [tuple(r) for r in nothing] == [("B", 1, None, None)]
    assert attribution.channel_removal_frame(events.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_credits_add_up_and_equal_removing_each_source(spark, request, folder):
    path = request.getfixturevalue(folder)
    events = spark.read.parquet(f"{path}/site_events.parquet")
    moves = [tuple(r) for r in attribution.visit_moves(attribution.visits(events)).collect()]

    def bought(removed=()):
        """The probability of a purchase by following the moves step by step."""
        now, done = {("start", None): 1.0}, 0.0
        for _ in range(400):
            after = {}
            for state, p in now.items():
                out = [m for m in moves if m[:2] == state]
                for _, _, kind, source, n in out:
                    share = p * n / sum(m[4] for m in out)
                    if kind == "bought":
                        done += share
                    elif kind == "visit" and source not in removed:
                        after[kind, source] = after.get((kind, source), 0) + share
            now = after
        return done

    rows = attribution.channel_removal_effect(spark, path).collect()
    assert sum(r.credited_purchases for r in rows) == pytest.approx(sum(m[4] for m in moves if m[2] == "bought"))
    for r in rows:
        assert r.removal_effect == pytest.approx(1 - bought((r.traffic_source,)) / bought())
