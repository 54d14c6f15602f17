"""Packed windows give every document's ids back, with little padding."""

import os
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from kpiforge.llm.packing import Packer, pack_documents


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def check(documents, rows, tokenizer, size):
    expected = sorted([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for _, text in documents)
    pieces, windows = defaultdict(list), defaultdict(list)
    for r in rows:
        assert len(r.ids) == 4 * r.length > 0
        pieces[r.doc_id].append((r.start, r.doc_tokens, np.frombuffer(r.ids, "<u4").tolist()))
        windows[r.sequence_id].append((r.offset, r.length))
    got = []
    for own in pieces.values():
        own.sort()
        assert [p[0] for p in own] == np.cumsum([0, *(len(p[2]) for p in own)])[:-1].tolist()
        got.append([i for p in own for i in p[2]])
        assert {p[1] for p in own} == {len(got[-1])}
    assert sorted(got) == expected
    for own in windows.values():
        own.sort()
        assert [o for o, _ in own] == np.cumsum([0, *(n for _, n in own)])[:-1].tolist()
        assert sum(n for _, n in own) <= size
    return sum(size - sum(n for _, n in own) for own in windows.values())


def test_round_trip_on_the_tables(spark, tiny, tokenizer):
    documents = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text").repartition(3)
    padding = check([tuple(r) for r in documents.collect()], pack_documents(documents).collect(), tokenizer, 2048)
    assert padding < 3 * 2048


def test_odd_texts(spark, tokenizer):
    # Texts made up for the test: separators that only some splitters know, marks, special tokens.
    texts = [None, "", " ", "a\x1cb c\x85d e f", "ΑΣ ΑΣ. İI", "é ́x", "<|endoftext|> a<|startoftext|>b", "it's 'S 12 3\n\n!", "word " * 3000, "x" * 9000]
    documents = list(enumerate(texts))
    rows = pack_documents(spark.createDataFrame(documents, "doc_id long, text string").coalesce(1), window_tokens=64).collect()
    assert check(documents, rows, tokenizer, 64) < 64


def test_no_rows(spark):
    assert pack_documents(spark.createDataFrame([], "doc_id long, text string, start int")).collect() == []


def test_placement_keeps_the_sum_of_squares_least():
    random = np.random.default_rng(3)
    packer = Packer(16)
    for document, length in enumerate(random.integers(1, 16, 500)):
        counts = packer.counts.copy()
        options = []
        for level in range(16 - length + 1):
            if level == 0 or counts[level]:
                after = counts.copy()
                after[level] -= level > 0
                after[level + length] += level + length < 16
                options.append((after**2).sum())
        packer.add(document, np.zeros(length, "<u4"))
        assert (packer.counts**2).sum() == min(options)
    assert sum(sum(len(t) for _, _, t in window) < 16 for window in packer.finish()) <= 1
