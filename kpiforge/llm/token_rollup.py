"""Token totals by source, language and tokenizer version, maintained from signed changes.

The totals are sums, so a batch of changes is folded into one small partial total and stored under
the batch's name. Committing the same batch again replaces its partial total and changes nothing.
A commit only adds files, so one that is stopped half-way leaves the earlier totals as they were.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Iterator
from functools import lru_cache, partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.session import job_folder
from kpiforge.sources.keyed import merge_into, read_keyed

KEYS = ("source", "lang", "tokenizer")
SUMS = ("documents", "characters", "tokens")
_STORED = "source string, lang string, tokenizer string, documents long, characters long, tokens long, batch string, settled boolean"

_SETTLED = ""  # stands for all settled batches

# Tokenizer version: file of token ranks in the tokenizers' folder.
TOKENIZERS = {"byte_bpe_50k": "byte_bpe_50k.tiktoken"}

# How the rank files' vocabularies split text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(4)
def _encoding(path: str):
    import tiktoken

    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _count(paths: dict[str, str], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = [x or "" for x in batch.column("text").to_pylist()]
        for version, path in paths.items():
            counts = [len(_encoding(path).encode_ordinary(x)) for x in texts]
            columns = [batch.column(c) for c in ("source", "lang", "sign")]
            yield pa.RecordBatch.from_arrays(
                [*columns, pa.array([version] * len(texts)), pa.array([len(x) for x in texts], pa.int64()), pa.array(counts, pa.int64())],
                names=["source", "lang", "sign", "tokenizer", "characters", "tokens"],
            )


def token_changes(rows: DataFrame, sign: int, tokenizer_dir: str | None = None, tokenizers: dict[str, str] | None = None) -> DataFrame:
    """Signed counts of ``rows`` (text, source, lang), one row per document and tokenizer.

    ``sign`` is 1 for inserted documents and -1 for deleted ones; a revised document is a deleted
    old text and an inserted new one. A new tokenizer version is an insert of all documents with
    that version alone. A NULL text counts as a document without tokens.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    paths = {version: os.path.join(folder, file) for version, file in (tokenizers or TOKENIZERS).items()}
    read = rows.select("source", "lang", "text", F.lit(sign).alias("sign"))
    counted = read.mapInArrow(partial(_count, paths), "source string, lang string, sign int, tokenizer string, characters long, tokens long")
    return counted.select(*KEYS, *((F.col("sign") * x).cast("long").alias(name) for x, name in ((F.lit(1), "documents"), (F.col("characters"), "characters"), (F.col("tokens"), "tokens"))))


class TokenRollup:
    """A rollup stored as partial totals of its batches in a shared folder."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder

    def _stored(self) -> DataFrame:
        return read_keyed(self.spark, self.folder, _STORED)

    def _replace(self, totals: DataFrame) -> None:
        merge_into(self.spark, self.folder, totals, ["batch"], replace_groups=True)

    def _marks(self, batches: DataFrame, settled: bool) -> DataFrame:
        """A row without documents per batch, so that a batch without changes is known too."""
        keys = [F.lit(None).cast("string").alias(k) for k in KEYS]
        return batches.select(*keys, *(F.lit(0).cast("long").alias(c) for c in SUMS), "batch", F.lit(settled).alias("settled"))

    def commit(self, batch: str, changes: DataFrame) -> None:
        """Fold the signed ``changes`` into the partial total of ``batch``, any name but an empty one.

        A batch that failed half-way or is delivered again may be committed again: its total is
        replaced as a whole. The changes must then be all of the batch's. A settled batch stays
        as it is.
        """
        if batch == _SETTLED:
            raise ValueError("A batch needs a name")
        if not self._stored().filter((F.col("batch") == batch) & F.col("settled")).isEmpty():
            return
        name = self.spark.range(1).select(F.lit(batch).alias("batch"))
        total = changes.groupBy(*KEYS).agg(*(F.sum(c).alias(c) for c in SUMS))
        self._replace(total.withColumn("batch", F.lit(batch)).withColumn("settled", F.lit(False)).unionByName(self._marks(name, False)))

    def settle(self) -> None:
        """Add up all batches into one total; of each batch only its name remains.

        Do this now and then, for batches that won't change any more: the cost of reading the
        totals then follows the number of groups, not the number of batches.
        """
        stored = self._stored()
        total = stored.groupBy(*KEYS).agg(*(F.sum(c).alias(c) for c in SUMS))
        names = stored.filter(F.col("batch") != _SETTLED).select("batch").distinct()
        self._replace(total.withColumn("batch", F.lit(_SETTLED)).withColumn("settled", F.lit(True)).unionByName(self._marks(names, True)))

    def totals(self) -> DataFrame:
        """Current totals. Groups whose documents have all been deleted are left out."""
        return self._stored().groupBy(*KEYS).agg(*(F.sum(c).alias(c) for c in SUMS)).filter(" OR ".join(f"{c} <> 0" for c in SUMS))


def token_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Documents, characters and tokens of the whole ``documents`` table by source, language and
    tokenizer version, committed as the first batch of a new rollup."""
    rollup = TokenRollup(spark, job_folder(spark, "token-rollup"))
    rollup.commit("first", token_changes(spark.read.parquet(os.path.join(folder, "documents.parquet")), 1))
    return rollup.totals()
