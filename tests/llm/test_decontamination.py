"""Benchmark passages in documents against a scan of every window."""

import re
from hashlib import sha256

from kpiforge.llm import decontamination
from kpiforge.llm.decontamination import contaminated_documents, find_passages


def words_of(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def scan(documents, items):
    windows = []
    for item, text in items:
        words = words_of(text)
        size = min(10, len(words))
        windows += [(item, words[i : i + size]) for i in range(len(words) - size + 1)] if size else []
    for doc_id, text in documents:
        words, hit, held = words_of(text), set(), set()
        for item, window in windows:
            for i in range(len(words) - len(window) + 1):
                if words[i : i + len(window)] == window:
                    hit |= {*range(i, i + len(window))}
                    held.add(str(item))
        yield doc_id, len(words), len(hit), len(held), sha256(",".join(sorted(held)).encode()).hexdigest(), bool(hit)


# Made up for the test.
ITEMS = [(i, " ".join(f"q{i}w{k}" for k in range(25))) for i in range(12)] + [(20, "just three words"), (21, "Uno"), (22, "!!"), (23, None), (24, " ".join(f"q1w{k}" for k in range(3, 15)))]
DOCUMENTS = [
    (1, "intro " + " ".join(f"Q1W{k}" for k in range(4, 15)) + " end"),
    (2, "intro " + " ".join(f"q1w{k}" for k in range(4, 13)) + " end"),
    (3, " ".join(f"q2w{k}," for k in range(25)) + " " + " ".join(f"q3w{k}" for k in range(10)) + " -- uno"),
    (4, "so just three-words and just four words"),
    (5, None),
    (6, ""),
    (7, "?!"),
    (8, " ".join(f"q{i}w{k}" for i in (5, 5, 6) for k in range(12))),
]


def test_equals_a_scan_of_all_windows(spark, tmp_path):
    spark.createDataFrame(DOCUMENTS, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(ITEMS, "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {tuple(r) for r in contaminated_documents(spark, str(tmp_path)).collect()}
    assert got == set(scan(DOCUMENTS, ITEMS))


def test_equals_a_scan_on_the_tables(spark, tiny):
    documents = [(r.doc_id, r.text) for r in spark.read.parquet(f"{tiny}/documents.parquet").collect()]
    items = [(r.item_id, r.text) for r in spark.read.parquet(f"{tiny}/benchmark.parquet").collect()]
    assert {tuple(r) for r in contaminated_documents(spark, tiny).collect()} == set(scan(documents, items))


def test_blocks_of_items_give_the_same_result(spark, monkeypatch):
    documents = spark.createDataFrame([(*r, 0) for r in DOCUMENTS], "doc_id long, text string, spans int")
    items = spark.createDataFrame(ITEMS, "item_id long, text string")

    def rows():
        return sorted((r.doc_id, r.n_words, [tuple(s) for s in r.spans], sorted(r["items"])) for r in find_passages(documents, items).collect())

    whole = rows()
    monkeypatch.setattr(decontamination, "BLOCK_BYTES", 500)
    assert rows() == whole


def test_no_rows(spark):
    none = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([], "item_id long, text string")
    assert find_passages(none, items).collect() == []
    assert find_passages(spark.createDataFrame(DOCUMENTS[:1], "doc_id long, text string"), items).first()["items"] == []


def test_two_texts_with_one_item_id_count_once(spark):
    documents = spark.createDataFrame([(1, " ".join(f"w{k}" for k in range(40)))], "doc_id long, text string")
    items = spark.createDataFrame([(7, " ".join(f"w{k}" for k in range(12))), (7, " ".join(f"w{k}" for k in range(20, 33)))], "item_id long, text string")
    assert find_passages(documents, items).first()["items"] == ["7"]
