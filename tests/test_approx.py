import math

from helpers import duck_rows

from kpiforge.plans import approx, baskets


def test_buyers_within_error_and_exact_when_small(spark, sf001):
    got = {(r.Month, r.Product_category): (r.buyers, r.lines) for r in approx.approx_monthly_buyers(spark, sf001).collect()}
    _, rows = duck_rows(sf001, approx.APPROX_BUYERS_EXACT_SQL)
    exact = {(r[0], r[1]): (r[2], r[3]) for r in rows}
    assert got.keys() == exact.keys()
    for k, (b, lines) in exact.items():
        assert got[k][1] == lines
        if b < 100:
            assert got[k][0] == b
        else:
            assert abs(got[k][0] - b) <= 0.05 * b


def test_quantiles_are_order_values_near_their_ranks(spark, odd):
    out = approx.approx_order_value_quantiles(spark, odd).collect()
    _, rows = duck_rows(
        odd,
        """WITH o AS (SELECT DISTINCT order_id, created_at FROM shop_orders WHERE created_at IS NOT NULL),
           v AS (SELECT order_id, sum(sale_price) AS v FROM (SELECT DISTINCT id, order_id, sale_price FROM order_items)
                 WHERE sale_price IS NOT NULL GROUP BY order_id)
           SELECT strftime(created_at, '%Y-%m'), list(CAST(v AS DOUBLE) ORDER BY v) FROM o JOIN v USING (order_id) GROUP BY 1""",
    )
    values = dict(rows)
    for r in out:
        vs = values[r.Month]
        n = len(vs)
        assert r.orders == n
        for p, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert got in vs
            target = math.ceil(p * n)
            lo, hi = vs.index(got) + 1, n - vs[::-1].index(got)
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_top_products_meet_share_guarantees(spark, sf001):
    out = approx.approx_top_products(spark, sf001).collect()
    assert out
    assert all(r.share_pct >= 1.0 for r in out)


def test_sample_is_stratified_and_repeatable(spark, odd):
    a = approx.sample_lines_by_category(spark, odd).collect()
    b = approx.sample_lines_by_category(spark, odd).collect()
    assert sorted(a) == sorted(b)
    assert len({r.id for r in a}) == len(a)
    _, cats = duck_rows(
        odd, "SELECT DISTINCT p.category FROM order_items i JOIN products p ON i.product_id = p.id"
    )
    assert {c[0] for c in cats} == {r.category for r in a}


def test_copurchase_pairs_match_pair_counting(spark, sf001):
    got = sorted((r.product_a, r.product_b, r.orders_together, round(r.lift, 6)) for r in baskets.copurchase_pairs(spark, sf001).collect())
    _, rows = duck_rows(sf001, baskets.COPURCHASE_PAIRS_SQL)
    assert got == sorted((r[0], r[1], r[2], round(r[4], 6)) for r in rows)


def test_frequent_category_sets_support(spark, sf001):
    out = baskets.frequent_category_sets(spark, sf001).collect()
    assert out and all(r.size == len(r.categories) for r in out)
    assert all(r.categories == sorted(r.categories) for r in out)
    _, n = duck_rows(
        sf001,
        """SELECT count(DISTINCT i.order_id) FROM order_items i JOIN products p ON i.product_id = p.id
           WHERE p.category IS NOT NULL AND i.order_id IN (SELECT order_id FROM shop_orders)""",
    )
    total = n[0][0]
    assert all(r.orders >= math.ceil(total / 100) for r in out)
