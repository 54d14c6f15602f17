"""A hashed maximum-entropy language model with a class-factored softmax.

The probability of a word is that of its class given the words before, times the word's share of
its class. The class comes from a log-linear model over hashed features: the last word, the last
two, and the endings of the four words before, one at a time (skip features). The shares come from
counts of all training words, so the vocabulary has no limit.

* One pass counts the training words and how often endings stand near each other. Endings that
  keep the same company become one class.
* Tasks then improve shared weights by gradient steps, each on its own part of all documents. After
  every round a feature's weights are averaged over the tasks by how often each met the feature.
* A last pass scores every text, with a sparse row of feature numbers per word. Counts of frequent
  words, a bounded table, are sent to each task; rarer words are joined with their counts.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.words import Words, mix, split_words
from kpiforge.session import job_folder

ENDINGS = 1024  # hashed word endings; 0 is the end of a text
CLASSES = 32
BUCKETS = 1 << 14  # hashed features of whole words
DISTANCES = 4  # how far back endings are looked at
SMOOTHING = 0.1

ROUNDS = 3
STEP_WORDS = 4096
LEARNING_RATE = 0.3
PART_FEATURES = 1024  # weights are averaged in parts of so many features

# Words whose counts are sent to every task (12 bytes each).
FREQUENT_WORDS = 1 << 20

_END = np.uint64(0x51ED270B7A1B2C3D)  # stands for the end of a text
_TO_LOWER = np.where((np.arange(256) >= 0x41) & (np.arange(256) <= 0x5A), np.arange(256) + 32, np.arange(256)).astype(np.uint64)


@dataclass
class Tokens:
    """Words and the end of each text, in order; text i has bounds[i] .. bounds[i + 1]."""

    bounds: np.ndarray
    words: np.ndarray
    endings: np.ndarray


def _tokens(words: Words) -> Tokens:
    ending = np.zeros(len(words.hashes), np.uint64)
    for back in range(1, 4):
        at = words.ends - back
        letters = _TO_LOWER[words.data[np.maximum(at, 0)]] + np.uint64(1) if len(words.data) else ending
        ending = ending * np.uint64(257) + np.where(at >= words.starts, letters, np.uint64(0))
    ending = (mix(ending) % np.uint64(ENDINGS - 1)).astype(np.int64) + 1
    after = words.bounds[1:]
    return Tokens(words.bounds + np.arange(len(words.bounds)), np.insert(words.hashes, after, _END), np.insert(ending, after, 0))


def _before(values: np.ndarray, tokens: Tokens, distance: int, missing: int) -> np.ndarray:
    """For each token the value ``distance`` places earlier in the same text."""
    out = np.full(len(values), missing, values.dtype)
    out[distance:] = values[: len(values) - distance]
    for place in range(distance):
        starts = tokens.bounds[:-1] + place
        out[starts[starts < tokens.bounds[1:]]] = missing
    return out


def _features(tokens: Tokens) -> np.ndarray:
    """A row of weight numbers per token."""
    last, second = _before(tokens.words, tokens, 1, 1), _before(tokens.words, tokens, 2, 1)
    columns = [(last % np.uint64(BUCKETS)).astype(np.int32), (mix(last + second * np.uint64(3)) % np.uint64(BUCKETS)).astype(np.int32)]
    for distance in range(1, DISTANCES + 1):
        columns.append((BUCKETS + (distance - 1) * ENDINGS + _before(tokens.endings, tokens, distance, 0)).astype(np.int32))
    return np.stack(columns, axis=1)


def _class_scores(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """All classes' scores for each row of features, small enough for exp()."""
    scores = weights.take(features[:, 0], axis=0)
    for column in range(1, features.shape[1]):
        scores += weights.take(features[:, column], axis=0)
    if len(scores) and max(scores.max(), -scores.min()) > 60:
        scores -= scores.max(axis=1, keepdims=True)
    return scores


def _log_shares(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Natural logarithms of all classes' probabilities for each row of features."""
    scores = _class_scores(weights, features)
    return scores - np.log(np.exp(scores).sum(axis=1, keepdims=True))


def _survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of this task's words, and for each ending those that stand up to two before it."""

    def rows(words: np.ndarray, endings: np.ndarray, counts: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(words.view(np.int64)), pa.array(endings.astype(np.int32)), pa.array(counts.astype(np.int64)), pa.nulls(len(words), pa.binary())],
            names=["word", "ending", "n", "near"],
        )

    together = np.zeros(ENDINGS * ENDINGS, np.int32)
    held: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0
    for batch in batches:
        for words in split_words(batch.column("text")):
            tokens = _tokens(words)
            for distance in (1, 2):
                np.add.at(together, tokens.endings * ENDINGS + _before(tokens.endings, tokens, distance, 0), np.int32(1))
            held.append((tokens.words, tokens.endings))
            size += len(tokens.words)
            if size >= 4_000_000:
                yield rows(*_counted(held))
                held, size = [], 0
    if held:
        yield rows(*_counted(held))
        near = together.reshape(ENDINGS, ENDINGS)
        there = np.flatnonzero(near.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.nulls(len(there), pa.int64()), pa.array(there.astype(np.int32)), pa.nulls(len(there), pa.int64()), pa.array([near[i].astype("<i4").tobytes() for i in there], pa.binary())],
            names=["word", "ending", "n", "near"],
        )


def _counted(held: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    words, first, counts = np.unique(np.concatenate([w for w, _ in held]), return_index=True, return_counts=True)
    return words, np.concatenate([e for _, e in held])[first], counts


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The sums of this task's rows per ending, as one row each."""
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for ending, near in zip(batch.column("ending").to_pylist(), batch.column("near"), strict=True):
            sums[ending] = sums.get(ending, 0) + np.frombuffer(near.as_buffer(), "<i4").astype("<i8")
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], names=["ending", "near"])


def ending_classes(near: np.ndarray) -> np.ndarray:
    """The class of each ending: k-means over what stands before it. Class 0 is the end of text."""
    totals = near.sum(axis=1)
    points = np.sqrt(near / np.maximum(totals, 1)[:, None])
    centres = points[np.argsort(-totals[1:], kind="stable")[: CLASSES - 1] + 1]
    for _ in range(12):
        nearest = (points @ centres.T).argmax(axis=1)
        for k in range(len(centres)):
            own = nearest == k
            own[0] = False
            if own.any():
                centre = (points[own] * totals[own, None]).sum(axis=0)
                centres[k] = centre / max(np.linalg.norm(centre), 1e-12)
    classes = nearest + 1
    classes[0] = 0
    return classes


def _step(weights: np.ndarray, squares: np.ndarray, times: np.ndarray, rows: np.ndarray, right: np.ndarray) -> None:
    """One gradient step on rows of features and their classes; ``times`` counts the features."""
    error = np.exp(_class_scores(weights, rows))
    error /= error.sum(axis=1, keepdims=True)
    error[np.arange(len(right)), right] -= 1
    error *= np.float32(1 / np.sqrt(len(right)))
    pairs, places = error.view(np.complex64).ravel(), np.arange(CLASSES // 2)  # complex numbers add two classes at once
    for column in rows.T:
        low = column.min()
        numbers = column - low
        met = np.bincount(numbers)
        own = np.flatnonzero(met)
        touched = own + low
        times[touched] += met[own]
        starts = np.empty(len(met), np.intp)
        starts[own] = np.arange(len(own)) * len(places)
        gradient = np.zeros((len(own), CLASSES), np.float32)
        np.add.at(gradient.view(np.complex64).ravel(), (starts[numbers][:, None] + places).ravel(), pairs)
        squares[touched] += np.einsum("ij,ij->i", gradient, gradient) / np.float32(CLASSES)
        gradient *= (np.float32(LEARNING_RATE / rows.shape[1]) / np.sqrt(squares[touched]))[:, None]
        weights[touched] -= gradient


def _learn(weights: np.ndarray, classes: np.ndarray, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gradient steps from the shared weights over this task's documents; the weights in parts."""
    weights, learned = weights.copy(), False
    squares = np.full(len(weights), 1e-2, np.float32)
    times = np.full(len(weights), 1e-6)  # above 0, so that features that no task meets keep their weights
    for batch in batches:
        for words in split_words(batch.column("text")):
            tokens = _tokens(words)
            features, targets = _features(tokens), classes[tokens.endings]
            for low in range(0, len(targets), STEP_WORDS):
                _step(weights, squares, times, features[low : low + STEP_WORDS], targets[low : low + STEP_WORDS])
            learned = True
    if learned:
        lows = range(0, len(weights), PART_FEATURES)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(lows, pa.int32()),
                pa.array([times[i : i + PART_FEATURES].astype("<f8").tobytes() for i in lows], pa.binary()),
                pa.array([weights[i : i + PART_FEATURES].astype("<f4").tobytes() for i in lows], pa.binary()),
            ],
            names=["low", "times", "weights"],
        )


def _averaged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The mean weights of each part, every feature weighted by how often a task met it."""
    sums: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    for batch in batches:
        for low, times, weights in zip(batch.column("low").to_pylist(), batch.column("times"), batch.column("weights"), strict=True):
            met = np.frombuffer(times.as_buffer(), "<f8")[:, None]
            total, weighted = sums.get(low, (0, 0))
            sums[low] = total + met, weighted + met * np.frombuffer(weights.as_buffer(), "<f4").reshape(-1, CLASSES)
    means = [(weighted / total).astype("<f4").tobytes() for total, weighted in sums.values()]
    yield pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array(means, pa.binary())], names=["low", "weights"])


@dataclass
class Model:
    weights: np.ndarray
    classes: np.ndarray  # by ending
    frequent: np.ndarray  # sorted hashes of frequent words
    counts: np.ndarray
    class_logs: np.ndarray  # log10 of each class's smoothed total
    total_log: float  # log10 of all words' smoothed total
    tokens: int


def _score(model: Model, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per document: what is known without the counts of rarer words, and those words."""
    for batch in batches:
        for words in split_words(batch.column("text")):
            tokens = _tokens(words)
            classes, starts = model.classes[tokens.endings], tokens.bounds[:-1]
            features = _features(tokens)
            shares = np.empty(len(classes))
            for low in range(0, len(classes), 8192):
                own = classes[low : low + 8192]
                shares[low : low + 8192] = _log_shares(model.weights, features[low : low + 8192])[np.arange(len(own)), own]
            order = np.argsort(tokens.words)  # neighbours are found faster one after another
            at = np.empty(len(order), np.intp)
            at[order] = np.minimum(np.searchsorted(model.frequent, tokens.words[order]), max(len(model.frequent) - 1, 0))
            frequent = model.frequent[at] == tokens.words if len(model.frequent) else np.zeros(len(at), bool)
            logs = np.where(frequent, np.log10(model.counts[at] + SMOOTHING), 0.0) if len(model.frequent) else np.zeros(len(at))
            rare = tokens.words[~frequent].view(np.int64)
            lengths = np.diff(tokens.bounds)
            ends = np.concatenate([[0], np.cumsum(np.add.reduceat(~frequent, starts, dtype=np.int64))])
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("row").slice(words.first, words.documents),
                    batch.column("doc_id").slice(words.first, words.documents),
                    pa.array(lengths),
                    pa.array(np.add.reduceat(frequent, starts, dtype=np.int64)),
                    pa.array(np.add.reduceat(logs, starts)),
                    pa.array(np.add.reduceat(shares / np.log(10) - model.class_logs[classes], starts)),
                    pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(rare)),
                ],
                names=["row", "doc_id", "n_tokens", "known", "count_logs", "class_part", "rare"],
            )


def fit(training: DataFrame, folder: str) -> Model:
    """Fit a model on the rows (doc_id, text) of ``training``. Word counts are left in ``folder``/words."""
    spark = training.sparkSession
    texts = training.select("text")
    texts.mapInArrow(_survey, "word long, ending int, n long, near binary").write.parquet(survey := f"{folder}/survey")
    surveyed = spark.read.parquet(survey)
    surveyed.filter("word IS NOT NULL").groupBy("word").agg(F.min("ending").alias("ending"), F.sum("n").alias("n")).write.parquet(f"{folder}/words")
    counted = spark.read.parquet(f"{folder}/words")

    near = np.zeros((ENDINGS, ENDINGS))
    sums = surveyed.filter("near IS NOT NULL").select("ending", "near").repartition(8, "ending").mapInArrow(_added, "ending int, near binary")
    for row in sums.toLocalIterator():
        near[row.ending] = np.frombuffer(row.near, "<i8")
    classes = ending_classes(near)

    totals, different = np.zeros(CLASSES), np.zeros(CLASSES)
    for row in counted.groupBy("ending").agg(F.sum("n").alias("n"), F.count("*").alias("words")).toLocalIterator():
        totals[classes[row.ending]] += row.n
        different[classes[row.ending]] += row.words
    frequent = counted.orderBy(F.desc("n"), "word").limit(FREQUENT_WORDS).select("word", F.col("n").cast("long")).toArrow()
    hashes = frequent.column("word").to_numpy().view(np.uint64)
    order = np.argsort(hashes)

    weights = np.zeros((BUCKETS + DISTANCES * ENDINGS, CLASSES), np.float32)
    for _ in range(ROUNDS):
        learned = texts.mapInArrow(partial(_learn, weights, classes), "low int, times binary, weights binary")
        means = learned.repartition(8, "low").mapInArrow(_averaged, "low int, weights binary").collect()
        weights = weights.copy()
        for part in means:
            weights[part.low : part.low + PART_FEATURES] = np.frombuffer(part.weights, "<f4").reshape(-1, CLASSES)
    return Model(
        weights,
        classes,
        hashes[order],
        frequent.column("n").to_numpy()[order],
        np.log10(totals + SMOOTHING * (different + 1)),
        float(np.log10(totals.sum() + SMOOTHING * (different.sum() + 1))),
        int(totals.sum()),
    )


def score_texts(documents: DataFrame, training: DataFrame) -> DataFrame:
    """The log10 probability of every text under a model learned from ``training``.

    Words are runs without ASCII white space, with A-Z lower-cased; each text ends with one end
    token. Returns per row of ``documents`` (doc_id, text): doc_id, n_tokens, n_known (tokens that
    ``training`` has), train_tokens, base_score (a smoothed unigram model) and score. A NULL text is
    empty: it has only the end. All words that training lacks count as one unknown word per class.
    """
    spark = documents.sparkSession
    folder = job_folder(spark, "maxent-lm")
    model = fit(training, folder)
    shared = spark.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _score(shared.value, batches)

    rows = documents.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    schema = "row long, doc_id long, n_tokens long, known long, count_logs double, class_part double, rare array<long>"
    rows.mapInArrow(score, schema).write.parquet(f"{folder}/scored")
    scored = spark.read.parquet(f"{folder}/scored")

    met = scored.select("row", F.explode("rare").alias("word")).join(spark.read.parquet(f"{folder}/words").select("word", "n"), "word", "left")
    rare = met.groupBy("row").agg(F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + SMOOTHING)).alias("rare_logs"))
    logs = F.col("count_logs") + F.coalesce("rare_logs", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        (F.col("known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"),
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        (logs - F.col("n_tokens") * model.total_log).alias("base_score"),
        (logs + F.col("class_part")).alias("score"),
    )


def is_held_out(doc_id: Column) -> Column:
    """True for the tenth of documents that the model doesn't learn from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 10 == 0, F.lit(False))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Language-model scores of every document, learned from nine tenths of them."""
    documents = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    scores = score_texts(documents, documents.filter(~is_held_out(F.col("doc_id"))))
    return scores.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), *scores.columns[1:])
