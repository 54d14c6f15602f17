"""Rows made up for the tests that once were lost, doubled or changed."""

import datetime as dt

from pyspark.sql import functions as F

from kpiforge.functions.dates import micros_between
from kpiforge.sources.keyed import merge_into, read_keyed
from kpiforge.sources.sinks import write_csv_sorted
from kpiforge.streaming import lines


def test_stream_reads_every_part_file_and_later_ones(spark, odd, tmp_path):
    items = spark.read.parquet(f"{odd}/order_items.parquet")
    first, second = items.filter("id % 2 = 0"), items.filter("id % 2 <> 0 OR id IS NULL")
    table, out = f"{tmp_path}/in/order_items.parquet", f"{tmp_path}/out"
    first.repartition(2).write.parquet(table)
    assert lines.streaming_line_upsert(spark, f"{tmp_path}/in", out).count() == first.select("id").distinct().count()
    second.repartition(2).write.mode("append").parquet(table)
    assert lines.streaming_line_upsert(spark, f"{tmp_path}/in", out).count() == items.select("id").distinct().count()


def test_merging_a_null_key_twice_keeps_one_row(spark, tmp_path):
    batch = spark.createDataFrame([("2024-01", None, 1), ("2024-01", "a", 2)], "month string, category string, n int")
    for _ in range(2):
        merge_into(spark, f"{tmp_path}/kpis", batch, ["month", "category"])
    assert read_keyed(spark, f"{tmp_path}/kpis").count() == 2


def test_export_keeps_spaces(spark, tmp_path):
    rows = [(" a", 1.5), ("a ", 2.0), ("a", None)]
    got = write_csv_sorted(spark.createDataFrame(rows, "category string, n double"), f"{tmp_path}/csv", ["category"])
    assert sorted(map(tuple, got.collect()), key=str) == sorted(rows, key=str)


def test_time_differences_ignore_the_session_zone(spark):
    # Six hours over the change to summer time in New York.
    times = spark.createDataFrame([(dt.datetime(2024, 3, 10, 0), dt.datetime(2024, 3, 10, 6))], "a timestamp_ntz, b timestamp_ntz")
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        assert times.select((micros_between("a", "b") / F.lit(3_600_000_000)).alias("h")).first().h == 6
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
