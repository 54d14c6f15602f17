"""Hard negatives for contrastive training: vectors of another label that score nearly as high as a positive.

The search is a vertical scan. A block keeps its vectors by component. For each anchor the components
are read from its largest to its smallest, and partial scores are added up for the candidates in a
bitmap only. What the components still to come can add at least and at most is known from the least
and greatest value of each, so candidates that can no longer matter leave the bitmap early. Those
that stay to the end have exact scores.

There are two scans: the first finds each anchor's positives, the second the negatives
within the windows that the positives' scores define.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

POSITIVES = 5
NEGATIVES = 5

# A negative's score is from so many hundredths of the positive's score up to all of it.
LEAST_PERCENT = 80

# Rows and components of a block: what a task holds of candidates and of anchors at a time.
CANDIDATE_ROWS = 8192
ANCHOR_ROWS = 512
BLOCK_COMPONENTS = 1 << 20

# Components read between two looks at the bitmap.
_STEP = 8


def _packed(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
    table = pa.Table.from_batches(parts).combine_chunks()
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return pa.RecordBatch.from_arrays([table.column("vec_id").chunk(0).slice(0, 1), pa.array([sink.getvalue().to_pybytes()], pa.binary())], names=["first_id", "block"])


def _blocks(rows: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of a task in blocks, each in one binary value."""
    held: list[pa.RecordBatch] = []
    n, longest = 0, 1
    for batch in batches:
        low = 0
        while low < len(batch):
            length = max(longest, int(np.max(batch.column("weights").slice(low, rows).value_lengths().to_numpy())))
            room = min(rows, max(1, BLOCK_COMPONENTS // length)) - n
            if room <= 0:
                yield _packed(held)
                held, n, longest = [], 0, 1
                continue
            part = batch.slice(low, room)
            held.append(part)
            n, longest, low = n + len(part), length, low + len(part)
    if held:
        yield _packed(held)


def _columns(lists: pa.ListArray) -> np.ndarray:
    """One row per component and one column per vector; missing components are zero."""
    lengths = lists.value_lengths().to_numpy()
    out = np.zeros((len(lists), int(lengths.max(initial=0))), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
    return np.ascontiguousarray(out.T)


class _Block:
    """Candidates by component, with each component's range."""

    def __init__(self, table: pa.Table) -> None:
        self.ids, self.labels = table.column("vec_id").to_numpy(), table.column("label").to_numpy()
        self.columns = _columns(table.column("weights").combine_chunks())
        self.least, self.most = self.columns.min(axis=1), self.columns.max(axis=1)

    def scan(self, anchor: np.ndarray, rows: np.ndarray, narrow) -> tuple[np.ndarray, np.ndarray]:
        """Those of ``rows`` that ``narrow(least, most)`` keeps to the end, and their exact scores."""
        shared = min(len(anchor), len(self.columns))
        order = np.argsort(-np.abs(anchor[:shared]), kind="stable")
        ends = anchor[order] * self.least[order], anchor[order] * self.most[order]
        least, most = np.minimum(*ends), np.maximum(*ends)
        scores = np.zeros(len(rows), np.int64)
        for low in range(0, shared, _STEP):
            if not len(rows):
                break
            for component in order[low : low + _STEP]:
                scores += anchor[component] * self.columns[component][rows]
            stay = narrow(scores + least[low + _STEP :].sum(), scores + most[low + _STEP :].sum())
            if not stay.all():
                rows, scores = rows[stay], scores[stay]
        return rows, scores


def _first(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids, in that order."""
    if len(scores) > 4 * k:
        high = np.flatnonzero(scores >= np.partition(scores, len(scores) - k)[len(scores) - k])
    else:
        high = np.arange(len(scores))
    return high[np.lexsort((ids[high], -scores[high]))[:k]]


def _pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[_Block, dict, np.ndarray]]:
    """Each block of candidates with each row of a block of anchors, and the anchor's vector."""
    for batch in batches:
        for i in range(len(batch)):
            candidates, anchors = (pa.ipc.open_stream(batch.column(name)[i].as_buffer()).read_all() for name in ("candidates", "anchors"))
            block, vectors = _Block(candidates), _columns(anchors.column("weights").combine_chunks())
            for j, row in enumerate(anchors.drop_columns("weights").to_pylist()):
                yield block, row, vectors[:, j]


def _found(names: list[str], rows: list[list[np.ndarray]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(column).astype(np.int64)) for column in zip(*rows, strict=True)], names=names)


def _in_pieces(names: list[str], rows: Iterator[list[np.ndarray]]) -> Iterator[pa.RecordBatch]:
    held: list[list[np.ndarray]] = []
    for row in rows:
        held.append(row)
        if len(held) == 4096:
            yield _found(names, held)
            held = []
    if held:
        yield _found(names, held)


def _positives(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each anchor's best rows of its own label in each block."""

    def rows() -> Iterator[list[np.ndarray]]:
        for block, row, vector in _pairs(batches):

            def among_best(least: np.ndarray, most: np.ndarray) -> np.ndarray:
                return most >= np.partition(least, len(least) - k)[len(least) - k] if len(least) > k else np.ones(len(least), bool)

            own = np.flatnonzero((block.labels == row["label"]) & (block.ids != row["vec_id"]))
            found, scores = block.scan(vector, own, among_best)
            best = _first(scores, block.ids[found], k)
            yield [np.full(len(best), row["vec_id"]), block.ids[found[best]], scores[best]]

    return _in_pieces(["anchor_id", "positive_id", "positive_score"], rows())


def _negatives(k: int, percent: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each anchor and positive the best rows of other labels in its window, in each block."""

    def rows() -> Iterator[list[np.ndarray]]:
        for block, row, vector in _pairs(batches):
            windows = [(-(-percent * p["positive_score"] // 100), p["positive_score"], p["positive_id"]) for p in row["positives"]]

            def in_a_window(least: np.ndarray, most: np.ndarray) -> np.ndarray:
                return np.logical_or.reduce([(most >= low) & (least <= high) for low, high, _ in windows if low <= high] or [np.zeros(len(least), bool)])

            found, scores = block.scan(vector, np.flatnonzero(block.labels != row["label"]), in_a_window)
            for low, high, positive in windows:
                inside = np.flatnonzero((scores >= low) & (scores <= high))
                best = inside[_first(scores[inside], block.ids[found[inside]], k)]
                yield [np.full(len(best), row["vec_id"]), np.full(len(best), positive), np.full(len(best), high), block.ids[found[best]], scores[best]]

    return _in_pieces(["anchor_id", "positive_id", "positive_score", "negative_id", "negative_score"], rows())


def _meet(anchors: DataFrame, candidates: DataFrame, lanes: int) -> DataFrame:
    """Every block of anchors beside every block of candidates."""
    blocks = "first_id long, block binary"
    dealt = candidates.mapInArrow(partial(_blocks, CANDIDATE_ROWS), blocks).select(F.pmod(F.xxhash64("first_id"), F.lit(lanes)).alias("lane"), F.col("block").alias("candidates"))
    copies = anchors.mapInArrow(partial(_blocks, ANCHOR_ROWS), blocks).select(F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long"))).alias("lane"), F.col("block").alias("anchors"))
    return dealt.join(copies, "lane").select("candidates", "anchors")


def hard_negatives(vectors: DataFrame, is_anchor: str, positives: int = POSITIVES, negatives: int = NEGATIVES, least_percent: int = LEAST_PERCENT) -> DataFrame:
    """Hard negatives of every anchor and each of its positives.

    ``vectors`` has ``vec_id``, ``label`` and ``weights``, an array of integers; ``is_anchor`` is a SQL
    condition on these columns. A score is the inner product with the anchor, missing components counting as
    zero. An anchor's positives are the ``positives`` highest-scoring other rows of its label. For each, the
    ``negatives`` highest-scoring rows of other labels are returned whose score lies between
    ``least_percent`` hundredths of the positive's score and that score; none if it is negative. Ties go to the
    smaller vec_id, and where there are fewer rows all are taken.

    Returns anchor_id, positive_id, rank from 1, negative_id, positive_score and negative_score. Rows with
    a NULL id, label, vector or component take no part. Rows that repeat a vec_id are copies and count once.
    Other columns are ignored.
    """
    usable = vectors.filter("vec_id IS NOT NULL AND label IS NOT NULL AND weights IS NOT NULL AND NOT exists(weights, x -> x IS NULL)")
    rows = usable.select(*(F.col(c).cast("long").alias(c) for c in ("vec_id", "label")), F.col("weights").cast("array<long>").alias("weights")).dropDuplicates(["vec_id"])
    lanes = 1 + rows.count() // CANDIDATE_ROWS
    anchors = rows.filter(is_anchor)

    def ranked(found: DataFrame, by: list[str], score: str, other: str, k: int) -> DataFrame:
        place = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc(score), other))
        return found.withColumn("rank", place).filter(F.col("rank") <= k)

    found = _meet(anchors, rows, lanes).mapInArrow(partial(_positives, positives), "anchor_id long, positive_id long, positive_score long")
    best = ranked(found, ["anchor_id"], "positive_score", "positive_id", positives).groupBy("anchor_id").agg(F.collect_list(F.struct("positive_id", "positive_score")).alias("positives"))
    asking = anchors.join(best.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    schema = "anchor_id long, positive_id long, positive_score long, negative_id long, negative_score long"
    mined = _meet(asking, rows, lanes).mapInArrow(partial(_negatives, negatives, least_percent), schema)
    return ranked(mined, ["anchor_id", "positive_id"], "negative_score", "negative_id", negatives).select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")


def whole_weights(embedding: str = "embedding", scale: int = 256) -> Column:
    """The components of a vector as whole multiples of 1 / ``scale``, rounded down; NULL if one of
    them is missing or not finite."""
    finite = f"exists({embedding}, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    return F.when(~F.expr(finite), F.transform(embedding, lambda x: F.floor(x.cast("double") * scale)))
