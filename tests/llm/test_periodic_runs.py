"""Periodic runs against a search of every start and period."""

import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from kpiforge.llm.periodic_runs import find_runs, periodic_runs, run_digests


def every_run(words):
    """Each start and period by the definition."""
    n, out = len(words), []
    for q in range(1, n // 3 + 1):
        start = 0
        while start + q < n:
            end = start + q
            while end < n and words[end] == words[end - q]:
                end += 1
            if end - start >= max(24, 3 * q):
                stretch = words[start:end]
                if not any(all(stretch[i] == stretch[i - d] for i in range(d, len(stretch))) for d in range(1, q)):
                    out.append((start, end - start, q))
            start = max(start + 1, end - q + 1)
    return sorted(out, key=lambda r: (r[0], r[2]))


@settings(max_examples=300, deadline=None)
@given(st.lists(st.tuples(st.lists(st.integers(0, 3), min_size=1, max_size=12), st.integers(1, 9)), max_size=8))
def test_equals_brute_force_on_repeated_blocks(blocks):
    words = [w for block, times in blocks for w in block * times]
    assert find_runs(np.array(words, dtype=np.int64)) == every_run(words)


def test_equals_brute_force_on_long_periods():
    rng = random.Random(5)
    for _ in range(30):
        head = [rng.randrange(40) for _ in range(rng.randrange(200))]
        loop = [rng.randrange(40) for _ in range(rng.randrange(1, 90))]
        words = head + (loop * 6)[: rng.randrange(30, 6 * len(loop) + 31)] + head
        assert find_runs(np.array(words)) == every_run(words)


def test_odd_texts(spark):
    # Made up: a text that says "a b" over and over, white space of all kinds, no text, repeated and NULL ids.
    loop = "start " + "a b\t" * 13 + "\n end"
    rows = [(1, loop, "x"), (1, loop, "y"), (2, None, "x"), (3, " \t\r\n", "x"), (None, "one\x0btwo  three", "x"), (4, "é " * 24, None), (5, "A a " * 12, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, runs string")
    got = sorted(((r.doc_id, [tuple(x) for x in r.runs], r.collapsed) for r in periodic_runs(documents).collect()), key=str)
    once = (1, [(1, 26, 2)], "start a b end")
    assert got == sorted([once, once, (2, [], ""), (3, [], ""), (None, [], "one two three"), (4, [(0, 24, 1)], "é"), (5, [(0, 24, 2)], "A a")], key=str)
    digests = {r.doc_id: r for r in run_digests(periodic_runs(documents)).collect()}
    assert tuple(digests[1])[1:6] == (1, 1, 26, 2, 13000)
    assert tuple(digests[2])[1:6] == (0, None, None, None, None)
    assert digests[2].runs_sha256 == digests[2].collapsed_sha256 == "e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855"
    assert periodic_runs(documents.limit(0)).count() == 0


def test_the_run_that_repeats_most_is_reported(spark):
    text = " ".join(["a b c"] * 9 + ["x"] + ["d e"] * 13 + ["y"] + ["f g"] * 13)
    row = run_digests(periodic_runs(spark.createDataFrame([(7, text)], "doc_id long, text string"))).first()
    assert tuple(row)[:6] == (7, 3, 28, 26, 2, 13000)
