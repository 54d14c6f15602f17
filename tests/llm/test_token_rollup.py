"""Token totals after inserts, revisions, deletions and repeated commits, against a count by hand."""

import os
from base64 import b64decode
from collections import Counter

import pytest
import tiktoken

from kpiforge.llm import token_rollup

SCHEMA = "source string, lang string, text string"


def counted(rows):
    """Documents, characters and tokens of ``rows`` by source and language."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_rollup.TOKENIZERS["byte_bpe_50k"])
    with open(path, "rb") as lines:
        ranks = {b64decode(line.split()[0]): int(line.split()[1]) for line in lines}
    encoding = tiktoken.Encoding("plain", pat_str=token_rollup.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    sums = {}
    for source, lang, text in rows:
        sums.setdefault((source, lang), Counter()).update(documents=1, characters=len(text or ""), tokens=len(encoding.encode_ordinary(text or "")))
    return {key: (n["documents"], n["characters"], n["tokens"]) for key, n in sums.items()}


def current(rollup):
    return {(r.source, r.lang): (r.documents, r.characters, r.tokens) for r in rollup.totals().collect()}


@pytest.fixture
def rollup(spark, tmp_path):
    return token_rollup.TokenRollup(spark, str(tmp_path / "rollup"))


def test_changes_equal_a_new_count(spark, rollup):
    first = [("a", "en", "one two, three"), ("a", "en", None), ("b", None, "Straße 12"), ("b", None, ""), ("a", "en", "one two, three")]

    def changes(rows, sign):
        return token_rollup.token_changes(spark.createDataFrame(rows, SCHEMA), sign)

    assert current(rollup) == {}
    for _ in range(2):
        rollup.commit("first", changes(first, 1))
        assert current(rollup) == counted(first)
    # The third document is revised and moves to another source, the last one is deleted.
    revised = ("c", "de", "Straße dreizehn und mehr")
    second = changes([first[2], first[4]], -1).unionByName(changes([revised], 1))
    rollup.commit("second", second)
    now = [first[0], first[1], first[3], revised]
    assert current(rollup) == counted(now)

    rollup.settle()
    assert current(rollup) == counted(now)
    rollup.commit("second", second)  # delivered once more
    assert current(rollup) == counted(now)
    rollup.commit("third", changes([revised], -1))
    rollup.settle()
    assert current(rollup) == counted(now[:3])


def test_a_batch_committed_again_without_changes_is_empty(spark, rollup):
    rows = spark.createDataFrame([("a", "en", "one")], SCHEMA)
    rollup.commit("first", token_rollup.token_changes(rows, 1))
    rollup.commit("first", token_rollup.token_changes(rows.limit(0), 1))
    assert current(rollup) == {}


def test_a_commit_that_fails_keeps_the_earlier_totals(spark, rollup):
    rows = spark.createDataFrame([("a", "en", "one")], SCHEMA)
    rollup.commit("first", token_rollup.token_changes(rows, 1))
    before = current(rollup)
    broken = token_rollup.token_changes(rows, 1).selectExpr("source", "lang", "tokenizer", "documents", "characters", "tokens + assert_true(false, 'stop') AS tokens")
    with pytest.raises(Exception, match="stop"):
        rollup.commit("first", broken.selectExpr("source", "lang", "tokenizer", "documents", "characters", "cast(tokens AS long) AS tokens"))
    assert current(rollup) == before
