import itertools
import random
from collections import Counter

import pytest
from helpers import duck_rows

from kpiforge.plans import click_paths


def test_equals_brute_force(spark):
    # Made-up sessions of up to seven clicks on four pages, of which one is rare.
    rng = random.Random(6)
    sessions = {s: [rng.choice("aabbc") for _ in range(rng.randrange(1, 8))] for s in range(60)}
    sessions[0].append("rare")
    rows = [(f"s{s}", n // 2, 100 * s + n, page) for s, pages in sessions.items() for n, page in enumerate(pages)]
    rng.shuffle(rows)
    followed = Counter(path for pages in sessions.values() for path in {p for k in range(2, 9) for p in itertools.combinations(pages, k)})
    found = click_paths.frequent_paths(spark.createDataFrame(rows, "session_id string, sequence_number int, id long, page string"), 10).collect()
    assert len(found) > 30
    assert {tuple(r.path): (r.pages, r.sessions, r.support) for r in found} == {p: (len(p), n, n / 60) for p, n in followed.items() if n >= 6}


@pytest.mark.parametrize("folder", ["odd", "sf001"])
def test_pairs_match_sql_and_shorter_paths_are_there(spark, request, folder):
    path = request.getfixturevalue(folder)
    found = {tuple(r.path): (r.pages, r.sessions, r.support) for r in click_paths.frequent_click_paths(spark, path).collect()}
    pairs = {tuple(r[0]): r[1:] for r in duck_rows(path, click_paths.CLICK_PAIRS_SQL)[1]}
    assert {p: v for p, v in found.items() if len(p) == 2} == pairs
    for p, (pages, sessions, _) in found.items():
        assert pages == 2 or all(found[p[:i] + p[i + 1 :]][1] >= sessions for i in range(pages))


def test_no_clicks(spark):
    assert click_paths.frequent_paths(spark.createDataFrame([], "session_id string, sequence_number int, id long, page string")).count() == 0
