"""Exact global ranks without a single-partition window.

A global ``rank()`` over all rows sends every row to one task. Instead, the values
are reduced to a histogram (one row per distinct value), range-partitioned so each
task holds one contiguous value range, counted within each range, and offset by the
sizes of the preceding ranges (one row per partition, so tiny). The histogram is
checkpointed to the shared checkpoint folder, which fixes the range boundaries and
lets a lost executor's work be read back instead of recomputed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpiforge.session import checkpoint_root


def count_strictly_before(df: DataFrame, col: str, descending: bool = False) -> DataFrame:
    """For each distinct value of ``col``: how many rows of ``df`` come strictly before it.

    "Before" means a smaller value, or a larger one with ``descending``. Returns
    ``col``, ``before`` (long) and ``total`` (rows of ``df`` with a non-NULL value).
    """
    checkpoint_root(df.sparkSession)
    key = F.col(col)
    hist = df.filter(key.isNotNull()).groupBy(key.alias(col)).agg(F.count(F.lit(1)).alias("_n"))
    order = F.col(col).desc() if descending else F.col(col).asc()
    parts = hist.repartitionByRange(order).withColumn("_p", F.spark_partition_id()).checkpoint()
    within = Window.partitionBy("_p").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = parts.withColumn("_local", F.coalesce(F.sum("_n").over(within), F.lit(0)))
    sizes = parts.groupBy("_p").agg(F.sum("_n").alias("_size"))
    preceding = Window.orderBy("_p").rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy(F.lit(0))
    offsets = sizes.select(
        "_p",
        F.coalesce(F.sum("_size").over(preceding), F.lit(0)).alias("_offset"),
        F.sum("_size").over(everything).alias("total"),
    )
    return local.join(F.broadcast(offsets), "_p").select(
        col, (F.col("_local") + F.col("_offset")).cast("long").alias("before"), F.col("total").cast("long")
    )


def quintile_score(df: DataFrame, col: str, name: str, descending: bool = False) -> DataFrame:
    """Add ``name`` = 1 + floor(5 * rows strictly before / rows), an int from 1 to 5.

    Equal values share a score. The score column is joined back on the value.
    """
    ranks = count_strictly_before(df, col, descending).select(
        col, (F.floor(F.lit(5) * F.col("before") / F.col("total")) + 1).cast("int").alias(name)
    )
    return df.join(ranks, col, "left")


def discrete_percentile(
    df: DataFrame, groups: list[str], value: str, fraction: float, bucket_width: float
) -> DataFrame:
    """Exact discrete percentile per group: the smallest value ``v`` such that at least
    ``fraction`` of the group's non-NULL values are ``<= v``.

    Two passes keep every step distributed: a coarse histogram (values bucketed by
    ``bucket_width``) locates the bucket holding the target rank in each group; only
    the values of that one bucket per group are then ranked. No task ever holds all
    values of a group, unlike a sort-based percentile aggregate.

    Returns the group columns and ``value`` (NULL-free groups only).
    """
    v = F.col(value)
    vals = df.filter(v.isNotNull()).select(*groups, value, F.floor(v / F.lit(bucket_width)).alias("_b"))
    hist = vals.groupBy(*groups, "_b").agg(F.count(F.lit(1)).alias("_n"))
    w_all = Window.partitionBy(*groups)
    w_run = w_all.orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    located = (
        hist.withColumn("_total", F.sum("_n").over(w_all))
        .withColumn("_before", F.coalesce(F.sum("_n").over(w_run), F.lit(0)))
        .withColumn("_k", F.ceil(F.col("_total") * F.lit(fraction)).cast("long"))
        .filter((F.col("_before") < F.col("_k")) & (F.col("_k") <= F.col("_before") + F.col("_n")))
        .select(*[F.col(g).alias(f"_g{i}") for i, g in enumerate(groups)], F.col("_b").alias("_lb"),
                (F.col("_k") - F.col("_before")).alias("_r"))
    )
    cond = [F.col(g).eqNullSafe(F.col(f"_g{i}")) for i, g in enumerate(groups)] + [F.col("_b") == F.col("_lb")]
    cut = vals.join(F.broadcast(located), cond).select(*groups, value, "_r")
    w_pick = Window.partitionBy(*groups).orderBy(value)
    return (
        cut.withColumn("_rn", F.row_number().over(w_pick))
        .filter(F.col("_rn") == F.col("_r"))
        .select(*groups, value)
    )
