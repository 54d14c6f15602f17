"""Exact top-k search by inner product over quantized vectors.

Vectors are sparse rows of integer weights. Each block of candidates keeps, per component, the
postings of candidates where it isn't zero. A query goes through its own components one at a time
and adds weight times posting into a dense array of scores; the best of each block are picked by
partition and merged over blocks. A posting of most candidates stands in full, zeros included, because
adding whole arrays is several times cheaper than adding to picked places.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

NEIGHBOURS = 5
QUERY_EVERY = 50

# Rows per block: what one task holds of candidates and of queries at a time.
CANDIDATE_ROWS = 8192
QUERY_ROWS = 1024


def _blocks(rows: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors packed into blocks: ids, and (row, component, weight) of weights other than zero."""

    def packed(parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]) -> pa.RecordBatch:
        ids = np.concatenate([p[0] for p in parts])
        lengths = np.concatenate([p[1] for p in parts])
        values = np.concatenate([p[2] for p in parts])
        row = np.repeat(np.arange(len(ids)), lengths)
        component = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        there = values != 0
        columns = [ids.astype("<i8"), row[there].astype("<i4"), component[there].astype("<i4"), values[there].astype("<i8")]
        return pa.RecordBatch.from_arrays([pa.array([c.tobytes()], pa.binary()) for c in columns], names=["ids", "rows", "components", "weights"])

    held: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
    n = 0
    for batch in batches:
        for low in range(0, len(batch), rows):
            part = batch.slice(low, rows)
            lists = part.column("weights")
            own = part.column("vec_id").to_numpy(), lists.value_lengths().to_numpy(), lists.flatten().to_numpy()
            if n and n + len(part) > rows:
                yield packed(held)
                held, n = [], 0
            held.append(own)
            n += len(part)
    if n:
        yield packed(held)


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k highest scores, ties to smaller ids, in that order."""
    if len(scores) > k:
        least = np.partition(scores, len(scores) - k)[len(scores) - k]
        above, tied = np.flatnonzero(scores > least), np.flatnonzero(scores == least)
        wanted = k - len(above)
        if len(tied) > wanted:
            tied = tied[np.argpartition(ids[tied], wanted - 1)[:wanted]]
        places = np.concatenate([above, tied])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))]


def _posting(rows: np.ndarray, weights: np.ndarray, size: int) -> tuple[np.ndarray | slice, np.ndarray]:
    """Where a component isn't zero in a block of so many rows, and its weights there; in full if that takes no more memory."""
    if 3 * len(rows) < 2 * size:
        return rows, weights
    full = np.zeros(size, weights.dtype)
    full[rows] = weights
    return slice(None), full


def _sum_type(weights: np.ndarray, q_weights: np.ndarray, terms: int) -> type[np.integer]:
    """The smaller integer type that holds any sum of so many products; half the bytes take half the time."""
    largest, q_largest = (max(int(w.max(initial=1)), -int(w.min(initial=-1))) for w in (weights, q_weights))
    return np.int32 if terms * largest * q_largest < 2**31 else np.int64


def _score(k: int, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each pair of a query block and a candidate block, each query's best candidates."""
    for batch in batches:
        for i in range(len(batch)):
            read = {name: batch.column(name)[i].as_buffer() for name in batch.schema.names}
            ids, q_ids = np.frombuffer(read["ids"], "<i8"), np.frombuffer(read["q_ids"], "<i8")
            rows, components, weights = (np.frombuffer(read[n], t) for n, t in (("rows", "<i4"), ("components", "<i4"), ("weights", "<i8")))
            order = np.argsort(components, kind="stable")
            terms, starts = np.unique(components[order], return_index=True)
            ends = np.append(starts[1:], len(order))
            q_rows, q_components, q_weights = (np.frombuffer(read[n], t) for n, t in (("q_rows", "<i4"), ("q_components", "<i4"), ("q_weights", "<i8")))
            kind = _sum_type(weights, q_weights, len(terms))
            weights = weights.astype(kind, copy=False)
            postings = {term: _posting(rows[order[a:b]], weights[order[a:b]], len(ids)) for term, a, b in zip(terms.tolist(), starts, ends[: len(terms)], strict=True)}
            bounds = np.searchsorted(q_rows, np.arange(len(q_ids) + 1))
            found = []
            for q, (low, high) in enumerate(zip(bounds[:-1], bounds[1:], strict=True)):
                scores = np.zeros(len(ids), kind)
                for component, weight in zip(q_components[low:high].tolist(), q_weights[low:high].tolist(), strict=True):
                    if component in postings:
                        where, posting = postings[component]
                        scores[where] += weight * posting
                others = np.flatnonzero(ids != q_ids[q])
                best = others[_best(scores[others], ids[others], k)]
                found.append((np.full(len(best), q_ids[q]), ids[best], scores[best].astype(np.int64)))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c)) for c in zip(*found, strict=True)], names=["query_id", "vec_id", "score"])


def top_neighbours(vectors: DataFrame, is_query: str, k: int = NEIGHBOURS) -> DataFrame:
    """The k candidates with the highest integer inner product for every query.

    ``vectors`` has ``vec_id`` and ``weights``, an array of integers; ``is_query`` is a SQL
    condition on its rows that picks the queries. All rows are candidates of every query, but for
    those with its own id. Missing components count as zero. Ties go to the smaller vec_id; a query
    with fewer candidates gets them all. Rows with a NULL id, a NULL vector or a NULL component
    take no part. Returns query_id, rank from 1, vec_id and score.

    Queries and candidates meet in blocks: each query block is sent to every candidate block once.
    """
    usable = vectors.filter("vec_id IS NOT NULL AND weights IS NOT NULL AND NOT exists(weights, x -> x IS NULL)")
    schema = "ids binary, rows binary, components binary, weights binary"
    numbered = usable.select("vec_id", F.col("weights").cast("array<long>").alias("weights"), F.expr(is_query).alias("asks"))
    candidates = numbered.drop("asks").mapInArrow(partial(_blocks, CANDIDATE_ROWS), schema)
    queries = numbered.filter("asks").drop("asks").mapInArrow(partial(_blocks, QUERY_ROWS), schema).toDF("q_ids", "q_rows", "q_components", "q_weights")
    lanes = 1 + numbered.count() // CANDIDATE_ROWS
    dealt = candidates.withColumn("lane", F.pmod(F.xxhash64("ids"), F.lit(lanes)))
    copies = queries.withColumn("lane", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(lanes - 1).cast("long"))))
    found = dealt.join(copies, "lane").drop("lane").mapInArrow(partial(_score, k), "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one, components rounded down to 1/256."""
    vectors = spark.read.parquet(os.path.join(folder, "embeddings.parquet"))
    finite = "NOT exists(embedding, x -> x IS NULL OR isnan(x) OR abs(x) = double('infinity'))"
    weights = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    return top_neighbours(vectors.filter(finite).select("vec_id", weights.alias("weights")), f"vec_id % {QUERY_EVERY} = 0")
