"""Hard negatives against a search through all pairs."""

import random

import pytest
from pyspark.sql import functions as F

from kpiforge.llm import hard_negatives as h

SCHEMA = "vec_id long, label int, weights array<long>, rank string"


def brute_force(rows, every):
    """Made up of plain loops; rows are (vec_id, label, weights)."""
    dot = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = []
    for a, label, w in rows:
        if a % every:
            continue
        scored = sorted(((-dot(w, v), i, other) for i, other, v in rows if i != a))
        for p, positive in [(-s, i) for s, i, other in scored if other == label][:5]:
            fitting = [(i, -s) for s, i, other in scored if other != label and 80 * p <= 100 * -s <= 100 * p][:5]
            out += [(a, positive, rank, i, p, s) for rank, (i, s) in enumerate(fitting, 1)]
    return sorted(out)


@pytest.mark.parametrize("rows_in_block", [8192, 23])
def test_equals_brute_force(spark, monkeypatch, rows_in_block):
    monkeypatch.setattr(h, "CANDIDATE_ROWS", rows_in_block)
    monkeypatch.setattr(h, "ANCHOR_ROWS", 7)
    rng = random.Random(3)
    centres = [[rng.randrange(-9, 10) for _ in range(20)] for _ in range(4)]
    rows = [(i, rng.randrange(3), [c + rng.randrange(-2, 3) for c in rng.choice(centres)]) for i in range(300)]
    found = h.hard_negatives(spark.createDataFrame([(*r, None) for r in rows], SCHEMA).repartition(5), "vec_id % 10 = 0")
    assert found.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    expected = brute_force(rows, 10)
    assert len(expected) > 300
    assert sorted(map(tuple, found.collect())) == expected


def test_odd_rows(spark):
    rows = [
        (0, 1, [10, 0], "x"), (0, 1, [10, 0], "x"),  # a repeated anchor
        (1, 1, [10, 0], None), (2, 2, [8, 1], None), (3, 2, [10], None), (4, 2, [10, 5, 7], None), (5, 2, [7, 9], None), (6, 2, [11], None),
        (7, None, [9, 0], None), (8, 2, None, None), (9, 2, [9, None], None), (None, 2, [9, 0], None), (11, 1, [-3, 0], None), (12, 2, [], None),
    ]
    vectors = spark.createDataFrame(rows, SCHEMA)
    found = h.hard_negatives(vectors, "vec_id = 0").orderBy("rank").collect()
    assert [tuple(r) for r in found] == [(0, 1, 1, 3, 100, 100), (0, 1, 2, 4, 100, 100), (0, 1, 3, 2, 100, 80)]
    assert h.hard_negatives(vectors.limit(0), "vec_id = 0").count() == 0
    assert h.hard_negatives(vectors.filter("label = 1"), "vec_id = 0").count() == 0
    zeros = vectors.withColumn("weights", F.expr("transform(weights, x -> 0L)"))
    assert [r.negative_id for r in h.hard_negatives(zeros, "vec_id = 0").filter("positive_id = 1").orderBy("rank").collect()] == [2, 3, 4, 5, 6]


def test_whole_weights_round_down(spark):
    rows = [([0.5, -0.001],), ([float("nan")],), ([float("inf")],), ([None],), (None,), ([],)]
    got = spark.createDataFrame(rows, "embedding array<float>").select(h.whole_weights().alias("w")).collect()
    assert [r.w for r in got] == [[128, -1], None, None, None, None, []]
