"""Abandoned carts, kept current from the click stream.

What decides about a session is its latest cart event, its latest purchase and the first view of each
product. These are least and greatest values, so they can be brought up to date from any batch in any
order, and an event that arrives twice changes nothing. The job keeps them in one table keyed by session
and the abandoned carts in another, from which a later purchase removes its session.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.operators.sessions import viewed_product
from kpiforge.session import job_folder
from kpiforge.sources.keyed import merge_into, read_groups, read_keyed
from kpiforge.sources.tables import stream_table
from kpiforge.streaming.runner import run_until_caught_up

SESSIONS = "session_id string, user_id long, cart_at timestamp_ntz, bought_at timestamp_ntz, views array<struct<product_id: long, at: timestamp_ntz>>"
CARTS = "session_id string, user_id long, cart_at timestamp_ntz, product_ids array<long>"


def session_marks(events: DataFrame, known: DataFrame) -> DataFrame:
    """The ``known`` sessions (see ``SESSIONS``) brought up to date with ``events``, and new ones."""
    kind = F.col("event_type")
    fresh = events.select(
        "session_id",
        "user_id",
        F.when(kind == "cart", F.col("created_at")).alias("cart_at"),
        F.when(kind == "purchase", F.col("created_at")).alias("bought_at"),
        F.when(kind == "product", viewed_product("uri")).alias("product_id"),
        F.col("created_at").alias("at"),
    )
    before = known.select("session_id", "user_id", "cart_at", "bought_at", F.inline_outer("views"))
    marks = [F.min("user_id").alias("user_id"), F.max("cart_at").alias("cart_at"), F.max("bought_at").alias("bought_at")]
    products = fresh.unionByName(before).groupBy("session_id", "product_id").agg(*marks, F.min("at").alias("at"))
    view = F.when(F.col("product_id").isNotNull(), F.struct("product_id", "at"))
    return products.groupBy("session_id").agg(*marks, F.collect_list(view).alias("views"))


def abandoned(sessions: DataFrame) -> DataFrame:
    """The carts of signed-in shoppers without a purchase at or after the latest cart event, with the
    products viewed up to it."""
    left = sessions.filter("user_id IS NOT NULL AND cart_at IS NOT NULL AND (bought_at IS NULL OR bought_at < cart_at)")
    seen = F.transform(F.filter("views", lambda v: v["at"] <= F.col("cart_at")), lambda v: v["product_id"])
    return left.select("session_id", "user_id", "cart_at", F.array_sort(seen).alias("product_ids"))


def keep_carts(spark: SparkSession, events: DataFrame, base: str) -> DataFrame:
    """Process all events available in the stream ``events`` and return the table of abandoned carts."""
    sessions, carts = os.path.join(base, "sessions"), os.path.join(base, "carts")

    def handle(batch: DataFrame, epoch: int) -> None:
        known = read_groups(spark, sessions, SESSIONS, batch.select("session_id"), ["session_id"])
        marks = session_marks(batch, known).persist()
        now = abandoned(marks)
        gone = abandoned(known).select("session_id").join(now, "session_id", "left_anti")
        # The carts come first: until the sessions are written, a repeated batch finds what this one found.
        merge_into(spark, carts, now, ["session_id"], gone=gone)
        merge_into(spark, sessions, marks, ["session_id"])
        marks.unpersist()

    run_until_caught_up(events.select("session_id", "user_id", "created_at", "event_type", "uri"), os.path.join(base, "_checkpoint"), handle)
    return read_keyed(spark, carts, CARTS).select("session_id", "user_id", "cart_at", "product_ids")


def streaming_abandoned_carts(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """The current list of abandoned carts of signed-in shoppers, for reminders.

    Run again with the same ``out``, the job goes on with the events that are new since.
    """
    return keep_carts(spark, stream_table(spark, folder, "site_events"), out or job_folder(spark, "streaming_abandoned_carts"))


STREAMING_ABANDONED_CARTS_SQL = """
WITH e AS (SELECT *, CASE WHEN event_type = 'product'
                     THEN TRY_CAST(nullif(regexp_extract(split_part(uri, '?', 1), '^/product/([0-9]+)$', 1), '') AS BIGINT) END AS product_id
           FROM site_events),
s AS (SELECT session_id, min(user_id) AS user_id, max(created_at) FILTER (WHERE event_type = 'cart') AS cart_at,
             max(created_at) FILTER (WHERE event_type = 'purchase') AS bought_at
      FROM e GROUP BY session_id)
SELECT s.session_id, s.user_id, s.cart_at,
       coalesce(list_sort(list(DISTINCT e.product_id) FILTER (WHERE e.product_id IS NOT NULL AND e.created_at <= s.cart_at)), []) AS product_ids
FROM s JOIN e ON e.session_id = s.session_id
WHERE s.user_id IS NOT NULL AND s.cart_at IS NOT NULL AND (s.bought_at IS NULL OR s.bought_at < s.cart_at)
GROUP BY ALL
"""
