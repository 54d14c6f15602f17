"""Stable shards by jump consistent hashing, with DataFrame functions only.

A key jumps from shard to shard with growing steps until a jump would leave the last shard. The
jumps depend on the key alone, so adding one shard moves only the keys whose next jump lands in it.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpiforge.session import job_folder

SHARDS = 16

# A key makes about ln(shards) jumps; more than this many have a chance below 1e-60.
MOST_JUMPS = 128


def jump_shard(key: Column, shards: int) -> Column:
    """The shard (0 .. shards - 1) of a key; equal keys and NULL keys share one."""

    def jump(state: Column, step: Column) -> Column:
        draw = (F.shiftrightunsigned(F.xxhash64(key, step), 33) + 1) / F.lit(float(1 << 31))
        further = F.floor((state["next"] + 1) / draw)
        return F.when(state["next"] < shards, F.struct(state["next"].alias("shard"), further.alias("next"))).otherwise(state)

    start = F.struct(F.lit(0).cast("long").alias("shard"), F.lit(0).cast("long").alias("next"))
    steps = F.sequence(F.lit(1), F.lit(min(shards, MOST_JUMPS)))
    return F.aggregate(steps, start, jump, lambda state: state["shard"].cast("int"))


def assign_shards(rows: DataFrame, key: str, shards: int = SHARDS) -> DataFrame:
    """``rows`` with ``shard``, ``grown_shard`` (with one shard more) and ``slot``, the row's
    place in its shard, from 0 without gaps.

    Slots follow the order in which the table is read. Rows are numbered within each input
    partition, and a running total over partitions gives where each begins, so no shard is
    gathered in one task, however often a key repeats. Columns of these names are replaced.
    """
    placed = rows.withColumns(
        {
            "shard": jump_shard(F.col(key), shards),
            "grown_shard": jump_shard(F.col(key), shards + 1),
            "_part": F.spark_partition_id(),
            "_row": F.monotonically_increasing_id(),
        }
    )
    placed.write.parquet(folder := job_folder(rows.sparkSession, "shards"))
    placed = rows.sparkSession.read.parquet(folder)
    before = Window.partitionBy("shard").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("_part", "shard").count().withColumn("_start", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    within = F.row_number().over(Window.partitionBy("_part", "shard").orderBy("_row"))
    numbered = placed.withColumn("slot", within.cast("long")).join(starts, ["_part", "shard"])
    return numbered.withColumn("slot", F.col("slot") - 1 + F.col("_start")).drop("_part", "_row", "_start")


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The shard and slot of every document, keyed by doc_id. ``size`` is the text's UTF-8 bytes
    plus one; a NULL text has no bytes."""
    documents = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    text = F.coalesce("text", F.lit("")).cast("binary")
    digests = documents.select("doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32"), F.lit("key").alias("law"))
    return assign_shards(digests, "doc_id").select("doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard")
