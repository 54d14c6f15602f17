"""Benchmark decontamination: find passages of test items inside training documents.

Winnowing keeps, of every WINDOW consecutive runs of GRAM words, the one with the least hash.
Two texts that share WINDOW + GRAM - 1 = 10 words in a row keep a common run there, so joining
the kept runs of documents and items misses no shared passage. Each hit is then extended to the
ten-word windows around it, which decide.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.words import ALPHANUMERIC, Words, runs, split_words

PASSAGE_WORDS = 10
GRAM = 5
WINDOW = PASSAGE_WORDS - GRAM + 1

# Test items are compared in blocks of this many UTF-8 bytes, which bounds what each task holds.
BLOCK_BYTES = 16 << 20


def winnow(words: Words) -> np.ndarray:
    """Word positions whose run of GRAM words is the least of some WINDOW runs in a row."""
    hashes, valid = runs(words, GRAM)
    n = len(hashes) - WINDOW + 1
    if n <= 0:
        return np.zeros(0, np.int64)
    whole = valid[WINDOW - 1 :] & (words.owner()[:n] == words.owner()[WINDOW - 1 :])
    views = np.lib.stride_tricks.sliding_window_view(hashes, WINDOW)
    return np.unique((np.arange(n) + views.argmin(axis=1))[whole])


@dataclass
class Passages:
    """The windows of a block of items: ``windows[length]`` holds sorted hashes and item numbers."""

    kept: np.ndarray  # sorted hashes of the winnowed runs
    windows: dict[int, tuple[np.ndarray, np.ndarray]]


def _passages(texts: list[str]) -> Passages:
    kept, found = [], {}
    for words in split_words(pa.array(texts, pa.string()), ALPHANUMERIC):
        owner, counts = words.owner() + words.first, np.diff(words.bounds)
        kept.append(runs(words, GRAM)[0][winnow(words)])
        hashes, valid = runs(words, PASSAGE_WORDS)
        found.setdefault(PASSAGE_WORDS, []).append((hashes[valid], owner[valid]))
        for size in range(1, PASSAGE_WORDS):
            short = np.flatnonzero(counts == size)
            if len(short):
                found.setdefault(size, []).append((runs(words, size)[0][words.bounds[short]], short + words.first))
    windows = {}
    for size, parts in found.items():
        hashes, items = (np.concatenate(x) for x in zip(*parts, strict=True))
        order = np.argsort(hashes, kind="stable")
        windows[size] = hashes[order], items[order]
    return Passages(np.unique(np.concatenate(kept)) if kept else np.zeros(0, np.uint64), windows)


def _member(sorted_values: np.ndarray, values: np.ndarray) -> np.ndarray:
    if not len(sorted_values):
        return np.zeros(len(values), bool)
    return sorted_values[np.minimum(np.searchsorted(sorted_values, values), len(sorted_values) - 1)] == values


def _hits(words: Words, passages: Passages) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Occurrences of items' windows: first word, number of words, item."""
    found = []
    for size, (known, items) in passages.windows.items():
        hashes, valid = runs(words, size)
        if size == PASSAGE_WORDS:
            places = winnow(words)
            places = places[_member(passages.kept, runs(words, GRAM)[0][places])]
            around = np.unique(places[:, None] - np.arange(WINDOW)[None, :])
            starts = around[around >= 0]
            starts = starts[valid[starts]]
        else:
            starts = np.flatnonzero(valid)
        starts = starts[_member(known, hashes[starts])]
        low, high = np.searchsorted(known, hashes[starts], "left"), np.searchsorted(known, hashes[starts], "right")
        times = high - low
        rank = np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        found.append((np.repeat(starts, times), np.full(len(rank), size), items[np.repeat(low, times) + rank]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    return tuple(np.concatenate(x) for x in zip(*found, strict=True))


def _search(item_ids: list[str], passages: Passages, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for words in split_words(batch.column("text"), ALPHANUMERIC):
            n, owner = words.documents, words.owner()
            starts, sizes, items = _hits(words, passages)
            spans: list[list[dict[str, int]]] = [[] for _ in range(n)]
            names: list[list[str]] = [[] for _ in range(n)]
            for start, size in sorted(set(zip(starts.tolist(), sizes.tolist(), strict=True))):
                doc = int(owner[start])
                begin = start - int(words.bounds[doc])
                if spans[doc] and begin <= spans[doc][-1]["end"]:
                    spans[doc][-1]["end"] = max(spans[doc][-1]["end"], begin + size)
                else:
                    spans[doc].append({"start": begin, "end": begin + size})
            # Several texts may have one item id.
            for doc, name in sorted({(doc, item_ids[item]) for doc, item in zip(owner[starts].tolist(), items.tolist(), strict=True)}):
                names[doc].append(name)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row").slice(words.first, n),
                    batch.column("doc_id").slice(words.first, n),
                    pa.array(np.diff(words.bounds).astype(np.int64)),
                    pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                    pa.array(names, pa.list_(pa.string())),
                ],
                names=["row", "doc_id", "n_words", "spans", "items"],
            )


def _blocks(benchmark: DataFrame) -> Iterator[tuple[list[str], list[str]]]:
    """The items, a bounded number of bytes at a time."""
    ids, texts, held = [], [], 0
    for row in benchmark.select(F.col("item_id").cast("string"), "text").dropna().distinct().toLocalIterator():
        if held and held + len(row.text) * 4 > BLOCK_BYTES:
            yield ids, texts
            ids, texts, held = [], [], 0
        ids.append(row.item_id)
        texts.append(row.text)
        held += len(row.text) * 4
    yield ids, texts


def find_passages(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Where documents contain passages of benchmark items.

    Words are runs of ASCII digits and letters and all non-ASCII characters, with A-Z
    lower-cased. A document holds an item if ten consecutive words of it occur, or the whole
    item if it has fewer words.

    Returns, per row of ``documents``: doc_id, n_words, ``spans`` (word ranges inside
    passages, start included, end not, ascending and apart) and ``items`` (the items' ids as
    strings). A NULL or empty text has no words; items without id, text or words never occur.
    Only ``doc_id`` and ``text`` are read of documents, ``item_id`` and ``text`` of items.
    """
    texts = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    schema = "row long, doc_id long, n_words long, spans array<struct<start: long, end: long>>, items array<string>"
    parts = [texts.mapInArrow(partial(_search, ids, _passages(items)), schema) for ids, items in _blocks(benchmark)]
    if len(parts) == 1:
        return parts[0].drop("row")
    found = reduce(DataFrame.unionByName, parts).groupBy("row", "doc_id", "n_words").agg(
        F.array_sort(F.flatten(F.collect_list("spans"))).alias("spans"), F.array_distinct(F.flatten(F.collect_list("items"))).alias("items")
    )
    merged = F.aggregate(
        "spans",
        F.array().cast("array<struct<start: long, end: long>>"),
        lambda done, span: F.when(
            (F.size(done) > 0) & (span["start"] <= F.element_at(done, -1)["end"]),
            F.concat(
                F.slice(done, 1, F.size(done) - 1),
                F.array(F.struct(F.element_at(done, -1)["start"].alias("start"), F.greatest(F.element_at(done, -1)["end"], span["end"]).alias("end"))),
            ),
        ).otherwise(F.concat(done, F.array(span))),
    )
    return found.withColumn("spans", F.when(F.size("spans") < 2, F.col("spans")).otherwise(merged)).drop("row")


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Every document with its number of words inside benchmark passages and a digest of the
    items that it holds."""
    found = find_passages(*(spark.read.parquet(os.path.join(folder, f"{t}.parquet")) for t in ("documents", "benchmark")))
    hit = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["end"] - span["start"])
    return found.select(
        "doc_id",
        "n_words",
        hit.alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join(F.array_sort("items"), ",").cast("binary"), 256).alias("items_sha256"),
        (hit > 0).alias("contaminated"),
    )
