"""Declared schemas of the shop's raw tables and readers for them.

Each raw table is one Parquet dataset ``<folder>/<name>.parquet``. Reports read only
the columns they use, so Spark prunes the scan to those columns; filters written
after the read are pushed into the Parquet reader by Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_MONEY = T.DecimalType(18, 4)
_TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


SCHEMAS: dict[str, T.StructType] = {
    "products": _schema(
        ("id", T.LongType()),
        ("cost", _MONEY),
        ("category", T.StringType()),
        ("name", T.StringType()),
        ("brand", T.StringType()),
        ("retail_price", _MONEY),
        ("department", T.StringType()),
        ("sku", T.StringType()),
        ("distribution_center_id", T.LongType()),
    ),
    "distribution_centers": _schema(
        ("id", T.LongType()),
        ("name", T.StringType()),
        ("latitude", T.DoubleType()),
        ("longitude", T.DoubleType()),
    ),
    "shoppers": _schema(
        ("id", T.LongType()),
        ("first_name", T.StringType()),
        ("last_name", T.StringType()),
        ("email", T.StringType()),
        ("age", T.IntegerType()),
        ("gender", T.StringType()),
        ("state", T.StringType()),
        ("city", T.StringType()),
        ("country", T.StringType()),
        ("postal_code", T.StringType()),
        ("traffic_source", T.StringType()),
        ("created_at", _TS),
    ),
    "shop_orders": _schema(
        ("order_id", T.LongType()),
        ("user_id", T.LongType()),
        ("status", T.StringType()),
        ("gender", T.StringType()),
        ("created_at", _TS),
        ("returned_at", _TS),
        ("shipped_at", _TS),
        ("delivered_at", _TS),
        ("num_of_item", T.IntegerType()),
    ),
    "order_items": _schema(
        ("id", T.LongType()),
        ("order_id", T.LongType()),
        ("user_id", T.LongType()),
        ("product_id", T.LongType()),
        ("status", T.StringType()),
        ("created_at", _TS),
        ("shipped_at", _TS),
        ("delivered_at", _TS),
        ("returned_at", _TS),
        ("sale_price", _MONEY),
    ),
    "site_events": _schema(
        ("id", T.LongType()),
        ("user_id", T.LongType()),
        ("sequence_number", T.IntegerType()),
        ("session_id", T.StringType()),
        ("created_at", _TS),
        ("ip_address", T.StringType()),
        ("city", T.StringType()),
        ("state", T.StringType()),
        ("postal_code", T.StringType()),
        ("browser", T.StringType()),
        ("traffic_source", T.StringType()),
        ("uri", T.StringType()),
        ("event_type", T.StringType()),
    ),
}


class SchemaMismatch(ValueError):
    """A raw table lacks a declared column or stores it with another type."""


def table_path(folder: str, name: str) -> str:
    """Location of raw table ``name`` inside ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str, *columns: str) -> DataFrame:
    """Read raw table ``name`` from ``folder``, keeping only ``columns`` if given."""
    df = spark.read.parquet(table_path(folder, name))
    return df.select(*columns) if columns else df


def check_schema(df: DataFrame, name: str) -> DataFrame:
    """Fail unless ``df`` has every declared column of ``name`` with its declared type.

    Extra columns are dropped; the declared columns come back in declared order.
    """
    declared = SCHEMAS[name]
    actual = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for field in declared.fields:
        if field.name not in actual:
            problems.append(f"missing column {field.name}")
        elif actual[field.name] != field.dataType:
            problems.append(
                f"column {field.name} is {actual[field.name].simpleString()}, "
                f"declared {field.dataType.simpleString()}"
            )
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))
    return df.select(*declared.fieldNames())


def read_declared(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read raw table ``name`` and enforce its declared schema (see :func:`check_schema`)."""
    return check_schema(spark.read.parquet(table_path(folder, name)), name)


def stream_table(spark: SparkSession, folder: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read raw table ``name`` from ``folder`` as a stream of its Parquet files.

    The table may be one file or a folder of part files; new part files are picked up by
    later triggers. All files that have arrived form one micro-batch, so catching up costs what the rows
    cost however many files they came in; ``files_per_trigger`` makes smaller batches. The declared schema
    is used, so no file is sampled to infer it.
    """
    stream = spark.readStream.schema(SCHEMAS[name])
    if files_per_trigger:
        stream = stream.option("maxFilesPerTrigger", files_per_trigger)
    # As a pattern, the path may name a file as well as a folder.
    return stream.parquet(f"{folder.rstrip('/')}/{name}.parque[t]")
