"""Language identification by compression.

Each language has a zstandard dictionary of sample text. A text's language is the one whose
dictionary encodes it in the fewest bytes; the lead over the next language says how sure that is.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.llm.words import release_memory

# The sample per language: whole texts of labelled documents, so many and about so many characters.
SAMPLE_DOCUMENTS = 256
SAMPLE_CHARACTERS = 400_000

# Texts are encoded in parts of this many bytes, so that the dictionary matters in long ones too.
PART_BYTES = 4096
LEVEL = 3

# A lead of less than this share of the encoded size rejects the prediction. Texts in a language without a
# dictionary mostly have less, those in one with a dictionary have 0.06 and more.
LEAST_LEAD = 0.02

UNKNOWN = "und"

_NO_LETTERS = re.compile(r"[\W\d_]+")


def _normal(text: str) -> bytes:
    """Lower-case words of letters with single spaces: signs and digits tell no language."""
    return _NO_LETTERS.sub(" ", text.lower()).encode()


def language_samples(labelled: DataFrame) -> list[tuple[str, bytes]]:
    """Sample text per language, the most frequent language first.

    ``labelled`` has doc_id, text and lang. Whole texts are taken in the order of a hash, so the
    sample doesn't depend on the order of rows, until SAMPLE_DOCUMENTS or SAMPLE_CHARACTERS is
    reached. Texts longer than an eighth of the sample come last: a language has them only if its
    other texts don't fill the sample. Equal texts count once.
    """
    length = F.length("text")
    rows = labelled.filter("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text", F.xxhash64("doc_id", "text").alias("key"), (length > SAMPLE_CHARACTERS // 8).alias("long"))
    counts = {(r.lang, r.long): r["count"] for r in rows.groupBy("lang", "long").count().toLocalIterator()}
    if not counts:
        return []
    # Hashes below a language's limit leave some four times the sample to put in order.
    limits = F.create_map(*(F.lit(x) for (lang, long), n in counts.items() for x in (f"{int(long)} {lang}", min(1.0, 4 * SAMPLE_DOCUMENTS / n) * 2**40)))
    near = F.col("key").bitwiseAND(F.lit(2**40 - 1)) < limits[F.concat_ws(" ", F.col("long").cast("int"), "lang")]
    order = Window.partitionBy("lang").orderBy("long", F.col("key").bitwiseAND(F.lit(2**40 - 1)), "key")
    ranked = rows.filter(near).withColumn("rank", F.row_number().over(order)).withColumn("before", F.sum(length).over(order.rowsBetween(Window.unboundedPreceding, -1)))
    taken = ranked.filter((F.col("rank") <= SAMPLE_DOCUMENTS) & (F.coalesce("before", F.lit(0)) < SAMPLE_CHARACTERS))
    samples = {r.lang: _normal("\n".join(sorted(set(r.texts)))) for r in taken.groupBy("lang").agg(F.collect_list("text").alias("texts")).toLocalIterator()}
    totals = {lang: sum(n for (name, _), n in counts.items() if name == lang) for lang in samples}
    return [(lang, samples[lang]) for lang in sorted(samples, key=lambda x: (-totals[x], x))]


@lru_cache(2)
def _compressors(samples: tuple[tuple[str, bytes], ...]) -> list:
    import zstandard

    made = []
    for _, sample in samples:
        dictionary = zstandard.ZstdCompressionDict(sample, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        dictionary.precompute_compress(level=LEVEL)
        made.append(zstandard.ZstdCompressor(level=LEVEL, dict_data=dictionary, write_content_size=False))
    return made


def encoded_sizes(text: str, samples: tuple[tuple[str, bytes], ...]) -> np.ndarray:
    """Bytes that the whole text takes with each language's dictionary."""
    data = _normal(text)
    parts = [data[i : i + PART_BYTES] for i in range(0, len(data), PART_BYTES)]
    return np.array([sum(len(c.compress(p)) for p in parts) for c in _compressors(samples)])


def _identify(samples: tuple[tuple[str, bytes], ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in (whole.slice(low, 1000) for whole in batches for low in range(0, len(whole), 1000)):
        names, scores, margins, sizes_taken = [], [], [], []
        for value in batch.column("_text"):
            text = value.as_py()
            if not samples or not text or not any(map(str.isalpha, text)):
                names.append(UNKNOWN)
                scores.append(0.0)
                margins.append(0)
                sizes_taken.append(0)
                continue
            sizes = encoded_sizes(text, samples)
            best = int(sizes.argmin())
            lead = sizes - sizes[best]
            names.append(samples[best][0])
            scores.append(float(1 / np.exp2(-lead.astype(float)).sum()))
            margins.append(int(np.partition(lead, 1)[1]) if len(lead) > 1 else int(len(text)))
            sizes_taken.append(int(sizes[best]))
        columns = [*batch.drop_columns(["_text"]).columns, pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(margins, pa.int64()), pa.array(sizes_taken, pa.int64())]
        yield pa.RecordBatch.from_arrays(columns, names=[*(n for n in batch.schema.names if n != "_text"), "lang_pred", "score", "margin", "size"])
    release_memory()


def identify(documents: DataFrame, samples: list[tuple[str, bytes]], keep: tuple[str, ...] = ("doc_id",)) -> DataFrame:
    """The columns ``keep`` of every document with lang_pred, score, margin, size and accepted.

    The whole ``text`` is encoded with each dictionary; nothing else is looked at. ``margin`` is
    the lead in bytes over the next language, ``size`` the bytes that the best one takes, and
    ``score`` (0 to 1) the best language's share when each byte halves a language's weight.
    ``accepted`` is false where the margin is under LEAST_LEAD of the size. Texts that are NULL or hold no letter, and all texts if there are no samples,
    are ``und`` with score 0, not accepted. Ties go to the language with more samples' documents.
    """
    fields = ", ".join([f"`{c}` {documents.schema[c].dataType.simpleString()}" for c in keep] + ["lang_pred string, score double, margin long, size long"])
    found = documents.select(*keep, F.col("text").alias("_text")).mapInArrow(partial(_identify, tuple(samples)), fields)
    return found.withColumn("accepted", (F.col("lang_pred") != UNKNOWN) & ((F.col("margin") > 0) & (F.col("margin") >= LEAST_LEAD * F.col("size"))))


def is_held_out(doc_id: Column) -> Column:
    """True for the quarter of documents from whose labels nothing is learned."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document's text, learned from three quarters of the labels."""
    documents = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    samples = language_samples(documents.filter(~is_held_out(F.col("doc_id"))))
    found = identify(documents, samples)
    return found.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score", "margin", "accepted")
