"""Near-copy groups against a comparison of all pairs."""

import random
import re

import pytest

from kpiforge.llm import minhash_join
from kpiforge.llm.minhash_join import near_copies


def shingle_set(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < 5:
        return {tuple(words)} - {()}
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)}


def groups_of_all_pairs(rows):
    sets = [(i, shingle_set(text)) for i, text in rows]
    parent = {i: i for i, _ in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for k, (i, a) in enumerate(sets):
        for j, b in sets[:k]:
            if a and b and 20 * min(len(a), len(b)) >= 17 * max(len(a), len(b)) and 100 * len(a & b) >= 85 * len(a | b):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    return {(i, len(s), root(i), i == root(i)) for i, s in sets}


def result(spark, rows):
    return {tuple(r) for r in near_copies(spark.createDataFrame(rows, "doc_id long, text string")).collect()}


def test_equals_comparison_of_all_pairs(spark, sf001):
    rows = [(r.doc_id, r.text) for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()]
    assert result(spark, rows) == groups_of_all_pairs(rows)


@pytest.mark.parametrize("block_sets", [2048, 40])
def test_one_large_group_of_edited_copies(spark, monkeypatch, block_sets):
    # Made-up texts: copies of one text with up to five changed words each, and edited copies of these,
    # so that many link to some members of the group only.
    monkeypatch.setattr(minhash_join, "BLOCK_SETS", block_sets)
    rng = random.Random(11)
    base = [f"w{i}" for i in range(150)]

    def edited(words, edits):
        out = list(words)
        for _ in range(edits):
            out[rng.randrange(len(out))] = f"x{rng.randrange(10**6)}"
        return out

    texts = [edited(base, rng.randrange(1, 7)) for _ in range(250)]
    texts += [edited(rng.choice(texts), rng.randrange(3)) for _ in range(100)]
    rows = [(1000 - i, " ".join(words)) for i, words in enumerate(texts)]
    expected = groups_of_all_pairs(rows)
    assert 20 < len({component for _, _, component, _ in expected}) < 250
    assert result(spark, rows) == expected


def test_odd_rows(spark):
    words = [f"w{i}" for i in range(60)]
    # Each text differs from the one before by one more word at its end.
    rows = [(100 - k, " ".join(words[k : k + 40])) for k in range(12)]
    rows += [(200, "one two three"), (201, "One  two\tTHREE"), (202, "one two"), (205, None), (206, ""), (207, " \n")]
    assert result(spark, rows) == groups_of_all_pairs(rows)
    repeated = [(1, "a b c d e f", 5), (1, "a b c d e f", 6), (None, "a b c d e f", 7), (2, "A b c d e f", 8), (3, None, 9)]
    got = near_copies(spark.createDataFrame(repeated, "doc_id long, text string, set long")).collect()
    assert sorted(map(tuple, got), key=str) == sorted([(1, 2, 1, True), (1, 2, 1, True), (None, 2, None, True), (2, 2, 1, False), (3, 0, 3, True)], key=str)
    assert result(spark, []) == set()
