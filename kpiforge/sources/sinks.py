"""Writing reports: sorted CSV exports read back for checking."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _plain_text(c: Column, dtype: T.DataType) -> Column:
    """Render numbers without exponent: doubles via a 6-place decimal, zeros trimmed."""
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        text = c.cast("decimal(38,6)").cast("string")
        return F.regexp_replace(text, r"\.?0+$", "")
    return c.cast("string")


class ExportMismatch(RuntimeError):
    """The files read back do not hold the rows that were written."""


_SPACES = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}


def read_export(spark: SparkSession, path: str, schema: T.StructType, rows: int) -> DataFrame:
    """Read an exported CSV folder back; fails unless it holds exactly ``rows`` rows."""
    written = spark.read.schema(schema).options(header=True, **_SPACES).csv(path)
    got = written.count()
    if got != rows:
        raise ExportMismatch(f"{path}: wrote {rows} rows, read back {got}")
    return written


def write_csv_sorted(df: DataFrame, path: str, order: list[Column | str]) -> DataFrame:
    """Write ``df`` sorted by ``order`` as a CSV folder with a header row and read it back.

    * Numbers are written without exponent; NULL is an empty field. Text keeps its spaces.
    * A rerun replaces the folder (overwrite), it never appends.
    * The global sort range-partitions the rows, so part files in name order hold the
      rows in order; no single task receives the whole report.
    * The folder is read back with the report's schema and its row count compared
      with the written rows; the sorted rows read back are returned.
    """
    schema = df.schema
    rows = Observation()
    # Counted after the sort, which reads its input twice, so that each row counts once.
    counted = df.orderBy(*order).observe(rows, F.count(F.lit(1)).alias("n"))
    sorted_text = counted.select(*[_plain_text(F.col(f.name), f.dataType).alias(f.name) for f in schema.fields])
    sorted_text.write.mode("overwrite").options(header=True, **_SPACES).csv(path)
    return read_export(df.sparkSession, path, schema, rows.get["n"]).orderBy(*order)
