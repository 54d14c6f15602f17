"""Periodic runs: passages in which a text repeats the same words over and over.

A run is a stretch of consecutive words that repeats its first ``period`` words, at least three
times and for at least 24 words in all. Such loops come from broken crawls and generated text.

Runs are found by recursive frequency splitting. Every word of a run occurs at least three times
within it, so a word that is rarer than that in its segment can't be part of one and splits the
segment. What survives is split again until nothing changes; ordinary prose is gone by then. Only the
surviving segments are scanned, at the lags at which they repeat.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpiforge.llm.words import release_memory

# A run has at least so many words and so many repeats of its period.
LEAST_WORDS = 24
LEAST_REPEATS = 3

# Texts are handed on after about this many bytes.
_PIECE_BYTES = 1 << 23

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _stretches(inside: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and ends of the stretches where ``inside`` holds."""
    edges = np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8))
    return np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)


def surviving_segments(words: np.ndarray) -> list[tuple[int, int]]:
    """Segments (start, end) in which every word occurs often enough to be part of a run."""
    order = np.argsort(words, kind="stable")
    alive = np.ones(len(words), bool)
    while True:
        starts, ends = _stretches(alive)
        long = ends - starts >= LEAST_WORDS
        for low, high in zip(starts[~long], ends[~long], strict=True):
            alive[low:high] = False
        order = order[alive[order]]
        if not len(order):
            return []
        # In this order the occurrences of a word in one segment stand together.
        segment = np.searchsorted(starts, order, "right")
        word = words[order]
        first = np.ones(len(order), bool)
        first[1:] = (word[1:] != word[:-1]) | (segment[1:] != segment[:-1])
        counts = np.diff(np.append(np.flatnonzero(first), len(order)))
        rare = np.repeat(counts < LEAST_REPEATS, counts)
        if not rare.any():
            return list(zip(starts[long].tolist(), ends[long].tolist(), strict=True))
        alive[order[rare]] = False


def _lags(words: np.ndarray) -> list[int]:
    """The lags at which a segment repeats: every period of a run in it, and few others.

    Let k be the power of two with k / 2 < period <= k. The k words at the start of a run stand again
    one period later and not before that, or the run would have a smaller period. So for each k it's
    enough to know where the k words from each position occur next.
    """
    found: set[int] = set()
    k, grams = 1, words
    while len(grams) and k // 2 + 1 <= len(words) // LEAST_REPEATS:
        order = np.argsort(grams, kind="stable")
        again = grams[order[1:]] == grams[order[:-1]]
        if not again.any():
            break
        gaps = (order[1:] - order[:-1])[again]
        found.update(np.unique(gaps[(gaps > k // 2) & (gaps <= k)]).tolist())
        ranks = np.zeros(len(grams), np.int64)
        ranks[order[1:]] = np.cumsum(~again)
        grams = ranks[:-k] * len(words) + ranks[k:]
        k *= 2
    return sorted(found)


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs of a sequence of word numbers as (start, length, period), by start and period."""
    runs = []
    for low, high in surviving_segments(words):
        segment = words[low:high]
        seen = set()
        for lag in _lags(segment):
            starts, ends = _stretches(segment[lag:] == segment[:-lag])
            enough = ends - starts + lag >= max(LEAST_WORDS, LEAST_REPEATS * lag)
            for start, end in zip(starts[enough].tolist(), ends[enough].tolist(), strict=True):
                # The same stretch at a smaller lag: this lag is a multiple of its period.
                if (start, end + lag) not in seen:
                    seen.add((start, end + lag))
                    runs.append((low + start, end + lag - start, lag))
    return sorted(runs, key=lambda run: (run[0], run[2]))


def _collapse(text: bytes) -> tuple[list[tuple[int, int, int]], bytes]:
    """A text's runs, and its words without the repeats, joined by single spaces."""
    words = text.split()
    if len(words) < LEAST_WORDS:
        return [], b" ".join(words)
    numbers: dict[bytes, int] = {}
    runs = find_runs(np.array([numbers.setdefault(word, len(numbers)) for word in words]))
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period : start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return runs, b" ".join(words)


def _collapse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = batch.column("text").fill_null("").cast(pa.binary())
        low, size, done = 0, 0, []
        for i, text in enumerate(texts):
            done.append(_collapse(text.as_py()))
            size += len(text.as_buffer() or b"")
            if size >= _PIECE_BYTES or i + 1 == len(texts):
                runs = [[{"start": s, "length": n, "period": p} for s, n, p in found] for found, _ in done]
                columns = [batch.column("doc_id").slice(low, len(done)), pa.array(runs, _RUNS), pa.array([t for _, t in done], pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "runs", "collapsed"])
                low, size, done = i + 1, 0, []
    release_memory()


def periodic_runs(documents: DataFrame) -> DataFrame:
    """Find every periodic run of every text, and the texts with each run cut to one period.

    Words are runs without ASCII white space, compared as they are written. A run is as long as it can
    be, and ``period`` is the least one it has. Runs may overlap by less than a period.

    ``documents`` has ``doc_id`` and ``text``; other columns are ignored. Returns one row per input
    row: doc_id, runs (start in words from 0, length, period; ordered by start, then period) and
    collapsed, the words outside all repeats joined by single spaces. A NULL text and one without words
    have no runs and collapse to an empty text; NULL doc_ids and repeated rows stay as they are.
    """
    runs = "runs array<struct<start: long, length: long, period: long>>"
    return documents.select("doc_id", "text").mapInArrow(_collapse_batches, f"doc_id long, {runs}, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """One row per document of :func:`periodic_runs`: the number of runs, the run that repeats most
    often (NULLs without runs; ties to the first), and SHA-256 sums of the runs and of the collapsed text."""
    runs = F.col("runs")
    often = F.reduce(runs, F.get(runs, F.lit(0)), lambda best, run: F.when(run["length"] * best["period"] > best["length"] * run["period"], run).otherwise(best))
    lines = F.transform(runs, lambda run: F.concat(F.concat_ws(",", run["start"].cast("string"), run["length"].cast("string"), run["period"].cast("string")), F.lit("\n")))
    return found.withColumn("most", often).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("most.length * 1000 div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
