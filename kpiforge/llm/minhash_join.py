"""Near-duplicate documents by an inverted join over MinHash signatures, confirmed on whole sets.

A signature has one minimum per coordinate. Every distinct set is posted under each of its
(coordinate, minimum) pairs, so sets that collide stand in the same list. Two similar sets collide in
at least ``LEAST_MATCHES`` lists; they then still share a list when each leaves out its
``LEAST_MATCHES - 1`` longest ones (prefix merging), which removes nearly all lists of common
passages.

The sets of a list aren't paired with each other. Each is compared with the list's leader, the set
with the most collisions, on whole shingle sets. Sets that link to their leader are one group and are
skipped from then on. A set that doesn't is compared with the others under the same leader: their
collisions are counted, and those with enough are confirmed. For that only the differences to the
leader are needed, since two sets differ where exactly one of them differs from it; among near copies these
are few. So rows grow with the number of sets in a list, not with its square.
"""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.llm.graph import components
from kpiforge.llm.words import mix, release_memory, shingles, split_words
from kpiforge.operators.joins import broadcast_if_small
from kpiforge.session import job_folder

SHINGLE_WORDS = 5
SIMILARITY_PERCENT = 85

# At a similarity of 0.85 two sets collide in 41 of 48 coordinates on average; fewer than 24 have a
# chance of about one in a billion.
COORDINATES = 48
LEAST_MATCHES = 24

# Sets, and differing shingles, under one leader that a task holds of each of two blocks.
BLOCK_SETS = 2048
BLOCK_SHINGLES = 4_000_000

_SALTS = mix(np.arange(1, 2 * COORDINATES + 1, dtype=np.uint64))
_FLIPS, _FACTORS = _SALTS[:COORDINATES], _SALTS[COORDINATES:] | np.uint64(1)


def _signatures(found: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The upper halves of each set's least hashed shingles; one row per set, none of them empty."""
    out = np.zeros((len(starts), COORDINATES), np.uint32)
    for k in range(COORDINATES if len(starts) else 0):
        out[:, k] = np.minimum.reduceat((found ^ _FLIPS[k]) * _FACTORS[k], starts) >> np.uint64(32)
    return out


def _sets(batch: pa.RecordBatch) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """Per piece of a batch: first row, shingles, bounds per document and a hash of each set."""
    for words in split_words(batch.column("text")):
        docs, found = shingles(words, SHINGLE_WORDS)
        sizes = np.bincount(docs, minlength=words.documents)
        bounds = np.concatenate([[0], np.cumsum(sizes)])
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(found), dtype=np.uint64)])
        yield words.first, found, bounds, mix(sums[bounds[1:]] - sums[bounds[:-1]] + sizes.astype(np.uint64)).view(np.int64)


def _summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per document: its set's hash, size and signature."""
    for batch in batches:
        for first, found, bounds, hashes in _sets(batch):
            sizes = np.diff(bounds)
            there = sizes > 0
            signatures = np.zeros((len(sizes), COORDINATES), np.uint32)
            signatures[there] = _signatures(found, bounds[:-1][there])
            values = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * COORDINATES), pa.array(signatures.ravel().view(np.int32)))
            columns = [batch.column("doc_id").slice(first, len(sizes)), pa.array(hashes), pa.array(sizes.astype(np.int64)), values]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "set", "n", "signature"])
    release_memory()


def _whole_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, found, bounds, hashes in _sets(batch):
            whole = [found[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:], strict=True)]
            yield pa.RecordBatch.from_arrays([pa.array(hashes), pa.array(whole, pa.binary())], names=["set", "shingles"])
    release_memory()


def _similar(sizes: np.ndarray | int, different: np.ndarray | int) -> np.ndarray | bool:
    """Whether two sets link, from the sum of their sizes and the number of shingles only one of them has."""
    return (100 - SIMILARITY_PERCENT) * sizes >= (100 + SIMILARITY_PERCENT) * different


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Members with their differences to the leader's set, and whether they link to it."""
    for batch in batches:
        rows = []
        for own, other in zip(batch.column("shingles"), batch.column("leading"), strict=True):
            a, b = np.frombuffer(own.as_buffer(), np.uint64), np.frombuffer(other.as_buffer(), np.uint64)
            different = np.setxor1d(a, b, assume_unique=True)
            signature = _signatures(a, np.zeros(1, np.int64))
            rows.append((len(a), len(different), bool(_similar(len(a) + len(b), len(different))), different.tobytes(), signature.tobytes()))
        columns = list(zip(*rows, strict=True)) or [()] * 5
        kinds = [pa.int64(), pa.int64(), pa.bool_(), pa.binary(), pa.binary()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("leader"), batch.column("set"), *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))],
            names=["leader", "set", "n", "differing", "linked", "differences", "signature"],
        )


def _links_under_leader(table: pa.Table) -> pa.Table:
    """Links among the members of one leader that join groups not joined yet."""
    sets, sizes, linked = (table.column(c).to_numpy() for c in ("set", "n", "linked"))
    parts = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("differences")]
    lengths = np.array([len(x) for x in parts])
    signatures = np.array([np.frombuffer(x.as_buffer(), np.uint32) for x in table.column("signature")])
    shingle, owner = np.concatenate(parts), np.repeat(np.arange(len(sets)), lengths)
    order = np.argsort(shingle, kind="stable")
    shingle, owner = shingle[order], owner[order]
    group = np.where(linked, -1, np.arange(len(sets)))
    links = []
    for own in np.flatnonzero(~linked).tolist():
        matches = (signatures == signatures[own]).sum(axis=1)
        if not ((matches >= LEAST_MATCHES) & (group != group[own])).any():
            continue
        low, high = np.searchsorted(shingle, parts[own], "left"), np.searchsorted(shingle, parts[own], "right")
        counts = high - low
        places = np.arange(counts.sum()) + np.repeat(low - np.cumsum(counts) + counts, counts)
        shared = np.bincount(owner[places], minlength=len(sets))
        near = (matches >= LEAST_MATCHES) & _similar(sizes + sizes[own], lengths + lengths[own] - 2 * shared)
        for other in np.flatnonzero(near).tolist():
            if group[other] != group[own]:
                links.append((sets[own], sets[other]))
                group[group == group[own]] = group[other]
    a, b = zip(*links, strict=True) if links else ((), ())
    return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})


def _written(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _members(sets: DataFrame) -> DataFrame:
    """Each set that collides often enough with others, with the leader of every list it's merged in."""
    posted = sets.select("set", F.posexplode("signature").alias("coordinate", "value"))
    posted = posted.select("set", (F.shiftleft(F.col("coordinate").cast("long"), 32) + F.col("value")).alias("list"))
    lists = posted.groupBy("list").agg(F.count("*").alias("size")).filter("size > 1")
    collisions = posted.join(lists, "list").groupBy("set").agg(F.array_sort(F.collect_list(F.struct("size", "list"))).alias("lists"), F.sum("size").alias("met"))
    rarest = F.expr(f"slice(lists, 1, size(lists) - {LEAST_MATCHES - 1})")
    merged = collisions.filter(F.size("lists") >= LEAST_MATCHES).select("set", "met", F.explode(rarest).alias("entry")).select("set", "met", "entry.list")
    leaders = merged.groupBy("list").agg(F.max(F.struct("met", "set")).alias("most"), F.count("*").alias("size")).filter("size > 1").select("list", F.col("most.set").alias("leader"))
    return merged.join(leaders, "list").filter("set <> leader").select("leader", "set").distinct()


def _links(documents: DataFrame, sets: DataFrame, folder: str) -> DataFrame:
    """Links (a, b) between sets that join all similar ones."""
    members = _written(_members(sets), os.path.join(folder, "members"))
    wanted = members.select(F.explode(F.array("leader", "set")).alias("set")).distinct()
    ids = sets.join(wanted, "set", "left_semi").select(F.col("first_id").alias("doc_id"))
    whole = documents.join(broadcast_if_small(ids), "doc_id", "left_semi").mapInArrow(_whole_sets, "set long, shingles binary").dropDuplicates(["set"])
    both = members.join(whole, "set").join(whole.toDF("leader", "leading"), "leader")
    schema = "leader long, set long, n long, differing long, linked boolean, differences binary, signature binary"
    compared = _written(both.select("leader", "set", "shingles", "leading").mapInArrow(_compare, schema), os.path.join(folder, "compared"))

    groups = compared.groupBy("leader").agg(F.count("*").alias("members"), F.sum("differing").alias("differing"), F.min("linked").alias("closed"))
    blocks = 1 + F.greatest(F.floor(F.col("members") / BLOCK_SETS), F.floor(F.col("differing") / BLOCK_SHINGLES))
    still_open = groups.filter("members > 1 AND NOT closed").select("leader", blocks.alias("blocks"))
    dealt = compared.join(still_open, "leader").withColumn("own", F.pmod(F.xxhash64("set"), "blocks")).withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
    pairs = dealt.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")}).drop("own", "other", "blocks", "differing")
    found = pairs.groupBy("leader", "low", "high").applyInArrow(_links_under_leader, "a long, b long")
    return compared.filter("linked").select(F.col("leader").alias("a"), F.col("set").alias("b")).unionByName(found)


def near_copies(documents: DataFrame) -> DataFrame:
    """Group documents that are linked, directly or through others, and keep one of each group.

    Words are runs without ASCII white space, with A-Z lower-cased. A document's set holds its
    distinct runs of five words; a shorter text is one run. Two documents link when their sets'
    Jaccard similarity is at least 0.85.

    ``documents`` has an integer ``doc_id`` and a ``text``; other columns are ignored. Returns one row per
    input row: doc_id, n_shingles, component_id (the smallest doc_id of the group) and kept, whether it is
    that document. A NULL text or one without words has no shingles and is kept as its own group. Rows
    without a doc_id link with nothing, get a NULL component_id and are kept. Repeated rows are copies
    of each other and alike in all columns.
    """
    spark = documents.sparkSession
    folder = job_folder(spark, "near-copies", uuid.uuid4().hex)
    texts = documents.select("doc_id", "text")
    rows = _written(texts.mapInArrow(_summarise, "doc_id long, set long, n long, signature array<int>"), os.path.join(folder, "rows"))
    distinct = rows.filter("n > 0 AND doc_id IS NOT NULL").groupBy("set").agg(F.min("doc_id").alias("first_id"), F.first("signature").alias("signature"))
    sets = _written(distinct, os.path.join(folder, "sets"))

    grouped = components(_links(texts.filter("doc_id IS NOT NULL"), sets, folder))
    labelled = sets.join(grouped, F.col("set") == F.col("node"), "left").select("set", "first_id", F.coalesce("component", "set").alias("group"))
    least = labelled.groupBy("group").agg(F.min("first_id").alias("least_id"))
    named = labelled.join(least, "group").select("set", "least_id")
    component = F.when((F.col("n") == 0) | F.col("doc_id").isNull(), F.col("doc_id")).otherwise(F.col("least_id"))
    out = rows.select("doc_id", "set", "n").join(named, "set", "left").select("doc_id", F.col("n").alias("n_shingles"), component.alias("component_id"))
    return out.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def near_copy_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies in the whole ``documents`` table."""
    return near_copies(spark.read.parquet(os.path.join(folder, "documents.parquet")))
