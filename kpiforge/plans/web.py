"""Click-stream reports: sessions, funnels, channel conversion, rebuilt visits and
product page views set against sales.

Events are counted once per event id. Session attributes (channel, browser) come
from the session's first event; they are picked with a ``min`` over a
(sequence_number, id, attributes) struct, an aggregation rather than a window, so
long sessions are no hot spot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions.dates import micros_between, month_key
from kpiforge.functions.numbers import percent_value
from kpiforge.operators.cleaning import one_per_key
from kpiforge.operators.sessions import gap_sessions, viewed_product
from kpiforge.plans import sqltext as q
from kpiforge.sources.tables import read_table


def _events(spark: SparkSession, folder: str, *columns: str) -> DataFrame:
    return one_per_key(read_table(spark, folder, "site_events", "id", *columns), "id")


def session_summary_frame(events: DataFrame) -> DataFrame:
    """One row per session_id from events (one per id)."""
    g = events.groupBy("session_id").agg(
        F.min("user_id").alias("user_id"),
        F.min("created_at").alias("started_at"),
        F.max("created_at").alias("ended_at"),
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("event_type") == "product", 1)).alias("product_views"),
        F.max(F.col("event_type") == "cart").alias("reached_cart"),
        F.max(F.col("event_type") == "purchase").alias("purchased"),
        F.min(F.struct("sequence_number", "id", "traffic_source", "browser")).alias("first"),
    )
    secs = F.floor(micros_between("started_at", "ended_at") / F.lit(1_000_000))
    return g.select(
        "session_id", "user_id", "started_at", "ended_at", secs.cast("long").alias("duration_seconds"), "events",
        "product_views", F.coalesce("reached_cart", F.lit(False)).alias("reached_cart"),
        F.coalesce("purchased", F.lit(False)).alias("purchased"),
        F.col("first.traffic_source").alias("traffic_source"), F.col("first.browser").alias("browser"),
    )


def session_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One summary row per browsing session."""
    cols = ("user_id", "session_id", "created_at", "event_type", "sequence_number", "traffic_source", "browser")
    return session_summary_frame(_events(spark, folder, *cols))


_EVENTS_SQL = "SELECT DISTINCT * FROM site_events"

SESSION_SUMMARY_SQL = """
WITH e AS ({events})
SELECT session_id, min(user_id) AS user_id, min(created_at) AS started_at, max(created_at) AS ended_at,
       CAST((epoch_us(max(created_at)) - epoch_us(min(created_at))) // 1000000 AS BIGINT) AS duration_seconds,
       count(*) AS events, count(*) FILTER (WHERE event_type = 'product') AS product_views,
       bool_or(event_type = 'cart') AS reached_cart, bool_or(event_type = 'purchase') AS purchased,
       arg_min_null(traffic_source, (sequence_number, id)) AS traffic_source,
       arg_min_null(browser, (sequence_number, id)) AS browser
FROM e GROUP BY session_id
""".format(events=_EVENTS_SQL)


def conversion_funnel_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sessions reaching any page, a product view, the cart and a purchase.

    A session belongs to the month of its earliest event.
    """
    e = _events(spark, folder, "session_id", "created_at", "event_type")
    per = e.groupBy("session_id").agg(
        F.min("created_at").alias("start"),
        F.max(F.col("event_type") == "product").alias("p"),
        F.max(F.col("event_type") == "cart").alias("c"),
        F.max(F.col("event_type") == "purchase").alias("b"),
    )
    g = per.groupBy(month_key("start").alias("Month")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("p"), 1)).alias("product_sessions"),
        F.count(F.when(F.col("c"), 1)).alias("cart_sessions"),
        F.count(F.when(F.col("b"), 1)).alias("purchase_sessions"),
    )
    return g.select(
        "Month", "sessions", "product_sessions", "cart_sessions", "purchase_sessions",
        percent_value("cart_sessions", "sessions").alias("cart_rate_pct"),
        percent_value("purchase_sessions", "sessions").alias("purchase_rate_pct"),
    )


CONVERSION_FUNNEL_MONTHLY_SQL = """
WITH e AS ({events}),
s AS (SELECT session_id, min(created_at) AS start, bool_or(event_type = 'product') AS p,
             bool_or(event_type = 'cart') AS c, bool_or(event_type = 'purchase') AS b FROM e GROUP BY session_id),
g AS (SELECT strftime(start, '%Y-%m') AS Month, count(*) AS sessions, count(*) FILTER (WHERE p) AS product_sessions,
             count(*) FILTER (WHERE c) AS cart_sessions, count(*) FILTER (WHERE b) AS purchase_sessions
      FROM s GROUP BY 1)
SELECT *, {cart} AS cart_rate_pct, {buy} AS purchase_rate_pct FROM g
""".format(
    events=_EVENTS_SQL,
    cart=q.pct_value("cart_sessions", "sessions"),
    buy=q.pct_value("purchase_sessions", "sessions"),
)


def traffic_source_conversion(spark: SparkSession, folder: str) -> DataFrame:
    """Sessions, purchase sessions, conversion and guest sessions per channel and browser."""
    cols = ("user_id", "session_id", "created_at", "event_type", "sequence_number", "traffic_source", "browser")
    s = session_summary_frame(_events(spark, folder, *cols))
    g = s.groupBy("traffic_source", "browser").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count(F.when(F.col("purchased"), 1)).alias("purchase_sessions"),
        F.count(F.when(F.col("user_id").isNull(), 1)).alias("guest_sessions"),
    )
    return g.select(
        "traffic_source", "browser", "sessions", "purchase_sessions",
        percent_value("purchase_sessions", "sessions").alias("conversion_pct"), "guest_sessions",
    )


TRAFFIC_SOURCE_CONVERSION_SQL = """
WITH s AS ({sessions}),
g AS (SELECT traffic_source, browser, count(*) AS sessions, count(*) FILTER (WHERE purchased) AS purchase_sessions,
             count(*) FILTER (WHERE user_id IS NULL) AS guest_sessions FROM s GROUP BY ALL)
SELECT traffic_source, browser, sessions, purchase_sessions, {pct} AS conversion_pct, guest_sessions FROM g
""".format(sessions=SESSION_SUMMARY_SQL, pct=q.pct_value("purchase_sessions", "sessions"))


def sessionize_by_gap(spark: SparkSession, folder: str, gap_minutes: int = 30) -> DataFrame:
    """Visits of signed-in shoppers rebuilt from their clicks with an inactivity gap,
    ignoring the recorded session ids."""
    e = _events(spark, folder, "user_id", "session_id", "created_at").filter(F.col("user_id").isNotNull())
    v = gap_sessions(e, "user_id", "created_at", "id", gap_minutes * 60)
    return v.groupBy("user_id", "visit_number").agg(
        F.min("created_at").alias("started_at"),
        F.max("created_at").alias("ended_at"),
        F.count(F.lit(1)).alias("events"),
        F.countDistinct("session_id").alias("recorded_sessions"),
    )


SESSIONIZE_BY_GAP_SQL = """
WITH e AS (SELECT DISTINCT id, user_id, session_id, created_at FROM site_events WHERE user_id IS NOT NULL),
f AS (SELECT *, CASE WHEN lag(created_at) OVER w IS NULL
                       OR created_at - lag(created_at) OVER w > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS s
      FROM e WINDOW w AS (PARTITION BY user_id ORDER BY created_at, id)),
v AS (SELECT *, CAST(sum(s) OVER (PARTITION BY user_id ORDER BY created_at, id
                                  ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS visit_number FROM f)
SELECT user_id, visit_number, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS events,
       count(DISTINCT session_id) AS recorded_sessions
FROM v GROUP BY user_id, visit_number
"""


def product_page_views(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly product page views against lines sold, per product.

    A view is a 'product' event whose path (before any '?') is ``/product/<digits>``.
    Views and sales are aggregated separately per product and month, then combined
    with a full outer join of the two small aggregates.
    """
    e = _events(spark, folder, "created_at", "event_type", "uri").filter(F.col("event_type") == "product")
    views = (
        e.withColumn("pid", viewed_product("uri"))
        .filter(F.col("pid").isNotNull())
        .groupBy(F.col("pid").alias("product_id"), month_key("created_at").alias("Month"))
        .agg(F.count(F.lit(1)).alias("views"))
    )
    items = one_per_key(read_table(spark, folder, "order_items", "id", "product_id", "created_at"), "id")
    sold = (
        items.filter(F.col("product_id").isNotNull() & F.col("created_at").isNotNull())
        .groupBy("product_id", month_key("created_at").alias("Month"))
        .agg(F.count(F.lit(1)).alias("lines_sold"))
    )
    j = views.join(sold, ["product_id", "Month"], "full")
    v = F.coalesce("views", F.lit(0)).cast("long")
    return j.select(
        "product_id", "Month", v.alias("views"), F.coalesce("lines_sold", F.lit(0)).cast("long").alias("lines_sold"),
        percent_value(F.coalesce("lines_sold", F.lit(0)), F.col("views")).alias("lines_per_100_views"),
    )


PRODUCT_PAGE_VIEWS_SQL = """
WITH e AS (SELECT DISTINCT id, created_at, uri FROM site_events WHERE event_type = 'product'),
v AS (SELECT CAST(regexp_extract(split_part(uri, '?', 1), '^/product/([0-9]+)$', 1) AS BIGINT) AS product_id,
             strftime(created_at, '%Y-%m') AS Month, count(*) AS views
      FROM e WHERE regexp_extract(split_part(uri, '?', 1), '^/product/([0-9]+)$', 1) <> '' GROUP BY ALL),
s AS (SELECT product_id, strftime(created_at, '%Y-%m') AS Month, count(*) AS lines_sold
      FROM (SELECT DISTINCT id, product_id, created_at FROM order_items)
      WHERE product_id IS NOT NULL AND created_at IS NOT NULL GROUP BY ALL)
SELECT coalesce(v.product_id, s.product_id) AS product_id, coalesce(v.Month, s.Month) AS Month,
       CAST(coalesce(v.views, 0) AS BIGINT) AS views, CAST(coalesce(s.lines_sold, 0) AS BIGINT) AS lines_sold,
       {pct} AS lines_per_100_views
FROM v FULL JOIN s ON v.product_id = s.product_id AND v.Month = s.Month
""".format(pct=q.pct_value("coalesce(s.lines_sold, 0)", "v.views"))
