"""Jobs over the click stream: closed browsing sessions and daily event counts.

Both need more than Spark's streaming aggregations offer without dropping late
events (distinct counts; gap sessions that late events may merge), so each
micro-batch first lands its events, one row per event id, into a keyed table
bucketed by the grouping column, and then recomputes exactly the groups (sessions or
days) the batch touched from the landed events, replacing those groups in the
result table. Work per batch follows the batch, late events are never dropped, and
a replayed batch reproduces the same rows.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpiforge.session import job_folder
from kpiforge.sources.keyed import merge_into, read_groups, read_keyed
from kpiforge.sources.tables import SCHEMAS, stream_table
from kpiforge.streaming.runner import run_until_caught_up

EVENT_COLUMNS = ("id", "user_id", "session_id", "created_at", "event_type")
_EVENTS = T.StructType([f for f in SCHEMAS["site_events"].fields if f.name in EVENT_COLUMNS])


def session_windows(events: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Gap sessions per recorded session id: window_start = first event, window_end =
    last event plus the gap, events, and whether any event is a purchase.

    An event exactly ``gap_minutes`` after the previous one still continues the
    session (Spark merges session windows that touch).
    """
    gap = f"{gap_minutes} minutes"
    g = events.groupBy("session_id", F.session_window("created_at", gap).alias("w")).agg(
        F.count(F.lit(1)).alias("events"), F.max(F.col("event_type") == "purchase").alias("purchased")
    )
    return g.select(
        "session_id",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        "events",
        F.coalesce("purchased", F.lit(False)).alias("purchased"),
    )


SESSION_TABLE = T.StructType(
    [
        T.StructField("session_id", T.StringType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("window_end", T.TimestampNTZType()),
        T.StructField("events", T.LongType()),
        T.StructField("purchased", T.BooleanType()),
    ]
)


def streaming_session_windows(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Close browsing sessions (30-minute gap per session id) from the click stream."""
    base = out or job_folder(spark, "streaming_session_windows")
    landed, table = os.path.join(base, "events"), os.path.join(base, "sessions")
    checkpoint = os.path.join(base, "_checkpoint")

    def handle(batch: DataFrame, epoch: int) -> None:
        merge_into(spark, landed, batch, ["id"], bucket_by=["session_id"])
        touched = batch.select("session_id").distinct()
        events = read_groups(spark, landed, _EVENTS, touched, ["session_id"])
        merge_into(spark, table, session_windows(events), ["session_id"], replace_groups=True)

    for _ in range(2):
        run_until_caught_up(stream_table(spark, folder, "site_events").select(*EVENT_COLUMNS), checkpoint, handle)
    return read_keyed(spark, table, SESSION_TABLE)


STREAMING_SESSION_WINDOWS_SQL = """
WITH e AS (SELECT DISTINCT id, session_id, created_at, event_type FROM site_events),
f AS (SELECT *, CASE WHEN lag(created_at) OVER w IS NULL
                       OR created_at > lag(created_at) OVER w + INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
      FROM e WINDOW w AS (PARTITION BY session_id ORDER BY created_at, id)),
v AS (SELECT *, sum(s) OVER (PARTITION BY session_id ORDER BY created_at, id
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS n FROM f)
SELECT session_id, min(created_at) AS window_start, max(created_at) + INTERVAL 30 MINUTE AS window_end,
       count(*) AS events, bool_or(event_type = 'purchase') AS purchased
FROM v GROUP BY session_id, n
"""


def daily_event_counts(events: DataFrame) -> DataFrame:
    """Per calendar date and event type: events, distinct sessions, distinct signed-in users."""
    return events.groupBy(F.to_date("created_at").alias("event_date"), "event_type").agg(
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("session_id").alias("sessions"),
        F.countDistinct("user_id").alias("signed_in_users"),
    )


COUNT_TABLE = T.StructType(
    [
        T.StructField("event_date", T.DateType()),
        T.StructField("event_type", T.StringType()),
        T.StructField("events", T.LongType()),
        T.StructField("sessions", T.LongType()),
        T.StructField("signed_in_users", T.LongType()),
    ]
)


def streaming_funnel_counts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Daily event counts per event type, kept current from the click stream."""
    base = out or job_folder(spark, "streaming_funnel_counts")
    landed, table = os.path.join(base, "events"), os.path.join(base, "daily")
    checkpoint = os.path.join(base, "_checkpoint")
    schema = T.StructType([*_EVENTS.fields, T.StructField("event_date", T.DateType())])

    def handle(batch: DataFrame, epoch: int) -> None:
        dated = batch.withColumn("event_date", F.to_date("created_at"))
        merge_into(spark, landed, dated, ["id"], bucket_by=["event_date"])
        touched = dated.select("event_date").distinct()
        events = read_groups(spark, landed, schema, touched, ["event_date"])
        merge_into(spark, table, daily_event_counts(events), ["event_date"], replace_groups=True)

    for _ in range(2):
        run_until_caught_up(stream_table(spark, folder, "site_events").select(*EVENT_COLUMNS), checkpoint, handle)
    return read_keyed(spark, table, COUNT_TABLE)


STREAMING_FUNNEL_COUNTS_SQL = """
SELECT CAST(created_at AS DATE) AS event_date, event_type, count(*) AS events, count(DISTINCT session_id) AS sessions,
       count(DISTINCT user_id) AS signed_in_users
FROM (SELECT DISTINCT id, user_id, session_id, created_at, event_type FROM site_events) GROUP BY ALL
"""
