"""Keyed Parquet tables kept as appended changes.

A merge only writes the rows of its batch, as a new version; readers take the newest version of each
key. So the cost of a merge follows the batch and not the table, and nothing that is already stored
is touched: a job that is stopped at any point loses no row, and applying its batch again gives the
same table. A version can also state that keys are gone.

After ``COMPACT_AFTER`` versions the current rows are written out once, placed in buckets by a hash, and
later versions build on that. A table's folder holds

* ``base=<n>/rows``    - the rows as of version n, by bucket (nothing for n = 0);
* ``base=<n>/changes`` - the versions since then;
* ``bases``            - one row per base that is complete, with the table's key columns.

Readers use the last complete base; the folders of earlier ones may be removed at any time. One job
may write to a table at a time.
"""

from __future__ import annotations

import os
import re
from functools import reduce
from operator import and_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

BUCKETS = 64
COMPACT_AFTER = 24

BUCKET, GONE, VERSION = "_bucket", "_gone", "_version"


def table_exists(spark: SparkSession, path: str) -> bool:
    """Whether Parquet files exist at ``path`` (on any Hadoop file system)."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def _base(spark: SparkSession, path: str) -> Row | None:
    """The last complete base: its number, key columns and the columns that place rows in buckets."""
    try:
        bases = spark.read.schema("number long, keys array<string>, placed_by array<string>").parquet(os.path.join(path, "bases"))
    except AnalysisException:
        return None
    return bases.orderBy(F.desc("number")).first()


def _start_base(spark: SparkSession, path: str, number: int, keys: list[str], placed_by: list[str]) -> Row:
    row = spark.createDataFrame([(number, keys, placed_by)], "number long, keys array<string>, placed_by array<string>")
    row.coalesce(1).write.mode("append").parquet(os.path.join(path, "bases"))
    return Row(number=number, keys=keys, placed_by=placed_by)


def _folder(path: str, base: Row, kind: str) -> str:
    return os.path.join(path, f"base={base.number}", kind)


def _changes(spark: SparkSession, path: str, base: Row) -> DataFrame | None:
    try:
        return spark.read.parquet(_folder(path, base, "changes"))
    except AnalysisException:
        return None


def _bucket_of(columns: list[str]) -> Column:
    return F.pmod(F.xxhash64(*columns), F.lit(BUCKETS)).cast("int")


def _same(keys: list[str], left: DataFrame, right: DataFrame) -> Column:
    """Equality of all keys; NULL keys are equal."""
    return reduce(and_, (left[k].eqNullSafe(right[f"_new_{k}"]) for k in keys))


def _current(spark: SparkSession, path: str, base: Row, groups: DataFrame | None = None) -> DataFrame | None:
    """The rows that count now; only those in ``groups``, if given, which holds values of ``placed_by``."""

    def wanted(rows: DataFrame) -> DataFrame:
        return rows if groups is None else rows.join(groups, base.placed_by, "left_semi").select(*rows.columns)

    changes, rows = _changes(spark, path, base), None
    if changes is not None:
        newest = F.rank().over(Window.partitionBy(*base.keys).orderBy(F.desc(VERSION)))
        rows = wanted(changes.withColumn("_place", newest).filter(f"_place = 1 AND NOT {GONE}").drop("_place", GONE, VERSION))
    if base.number:
        stored = spark.read.parquet(_folder(path, base, "rows"))
        if groups is not None:
            buckets = groups.select(_bucket_of(base.placed_by).alias(BUCKET)).distinct()
            stored = wanted(stored.join(F.broadcast(buckets), BUCKET, "left_semi"))
        stored = stored.drop(BUCKET)
        if changes is not None:
            changed = changes.select(*(F.col(k).alias(f"_new_{k}") for k in base.keys)).distinct()
            stored = stored.join(changed, _same(base.keys, stored, changed), "left_anti")
        rows = stored if rows is None else stored.unionByName(rows)
    return rows


def _nothing(spark: SparkSession, schema: T.StructType | str | None) -> DataFrame:
    return spark.createDataFrame([], schema or T.StructType())


def read_keyed(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """The current rows of the keyed table at ``path``. If nothing was ever merged into it, an empty
    DataFrame with ``schema``."""
    base = _base(spark, path)
    rows = _current(spark, path, base) if base else None
    return _nothing(spark, schema) if rows is None else rows


def read_groups(spark: SparkSession, path: str, schema: T.StructType | str | None, groups: DataFrame, columns: list[str]) -> DataFrame:
    """Current rows of the keyed table at ``path`` whose ``columns`` values occur in ``groups``.

    ``columns`` must be the table's ``bucket_by``; of the stored rows only the buckets of the wanted groups
    are read.
    """
    base = _base(spark, path)
    if base and list(base.placed_by) != columns:
        raise ValueError(f"{path} is placed by {list(base.placed_by)}, not by {columns}")
    rows = _current(spark, path, base, groups.select(*columns).distinct()) if base else None
    return _nothing(spark, schema) if rows is None else rows


def merge_into(
    spark: SparkSession,
    path: str,
    batch: DataFrame,
    keys: list[str],
    replace_groups: bool = False,
    bucket_by: list[str] | None = None,
    gone: DataFrame | None = None,
) -> None:
    """Merge ``batch`` into the keyed table at ``path`` (created if missing).

    Default: one row per key; a key present in the batch takes the batch row, a new key is inserted once,
    nothing else changes. With ``replace_groups`` a key may have several rows: all existing rows whose
    ``keys`` appear in the batch are replaced by the batch's rows for those keys. NULL keys are equal.

    ``gone`` holds keys to remove; none of them may be in ``batch``. ``bucket_by`` (default ``keys``) chooses
    the columns by which :func:`read_groups` can find rows; it's fixed when the table is created.
    """
    rows = (batch if replace_groups else batch.dropDuplicates(keys)).withColumn(GONE, F.lit(False))
    if gone is not None:
        rows = rows.unionByName(gone.select(*keys).distinct().withColumn(GONE, F.lit(True)), allowMissingColumns=True)
    base = _base(spark, path) or _start_base(spark, path, 0, keys, bucket_by or keys)
    changes = _changes(spark, path, base)
    versions = {int(v) for f in (changes.inputFiles() if changes is not None else []) for v in re.findall(rf"/{VERSION}=(\d+)/", f)}
    version = max(versions, default=base.number) + 1
    rows.write.mode("overwrite").parquet(os.path.join(_folder(path, base, "changes"), f"{VERSION}={version}"))
    if len(versions) + 1 >= COMPACT_AFTER:
        current = _current(spark, path, base).withColumn(BUCKET, _bucket_of(list(base.placed_by)))
        # Rows of a bucket are brought together first, so that each gets few files.
        rebalanced = current.hint("rebalance", F.col(BUCKET))
        rebalanced.write.mode("overwrite").partitionBy(BUCKET).parquet(os.path.join(path, f"base={version}", "rows"))
        _start_base(spark, path, version, list(base.keys), list(base.placed_by))
