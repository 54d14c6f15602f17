"""Which traffic sources bring the revenue: the last visit before an order, and the loss without a source."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpiforge.functions.dates import month_key
from kpiforge.functions.numbers import money
from kpiforge.operators.asof import latest_before, with_next
from kpiforge.operators.cleaning import one_per_key, placed_orders
from kpiforge.sources.tables import read_table


def last_touch_revenue_frame(orders: DataFrame, items: DataFrame, events: DataFrame) -> DataFrame:
    """Monthly orders and revenue by the source of the shopper's latest event before each order.

    Every order with an order time counts once, under 'none' if the shopper is unknown, has no event up
    to then or came from an unknown source. Revenue is the price of all its lines, 0 without any.
    """
    heads = placed_orders(orders).select("order_id", "user_id", "created_at")
    prices = one_per_key(items.filter("order_id IS NOT NULL").select("id", "order_id", "sale_price"), "order_id", "id").groupBy("order_id").agg(F.sum("sale_price").alias("revenue"))
    touched = latest_before(heads, events.select("id", "user_id", "created_at", "traffic_source"), "user_id", "created_at", "id", ["traffic_source"], "touch")
    return (
        touched.join(prices, "order_id", "left")
        .groupBy(month_key("created_at").alias("Month"), F.coalesce("touch.traffic_source", F.lit("none")).alias("touch_source"))
        .agg(F.count("*").alias("orders"), money(F.coalesce(F.sum("revenue"), F.lit(0).cast("decimal(18,4)"))).alias("revenue"))
    )


def last_touch_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Orders and revenue per month, credited to the source of the latest visit before each order."""
    return last_touch_revenue_frame(*(read_table(spark, folder, name) for name in ("shop_orders", "order_items", "site_events")))


LAST_TOUCH_REVENUE_SQL = """
WITH o AS (SELECT DISTINCT order_id, user_id, created_at FROM shop_orders WHERE created_at IS NOT NULL),
e AS (SELECT user_id, created_at, max(id) AS id
      FROM site_events WHERE user_id IS NOT NULL GROUP BY ALL),
s AS (SELECT DISTINCT id, traffic_source FROM site_events),
r AS (SELECT order_id, sum(sale_price) AS revenue FROM (SELECT DISTINCT id, order_id, sale_price FROM order_items) GROUP BY ALL)
SELECT strftime(o.created_at, '%Y-%m') AS Month, coalesce(s.traffic_source, 'none') AS touch_source,
       count(*) AS orders, CAST(round(coalesce(sum(r.revenue), 0), 2) AS DOUBLE) AS revenue
FROM o ASOF LEFT JOIN e ON o.user_id = e.user_id AND o.created_at >= e.created_at
LEFT JOIN s ON s.id = e.id LEFT JOIN r ON r.order_id = o.order_id
GROUP BY ALL
"""


START, BOUGHT, LOST = "start", "bought", "lost"


def visits(events: DataFrame) -> DataFrame:
    """One row per session of a known shopper: its first event's user_id, traffic_source and created_at, and
    whether it has a purchase."""
    first = F.min(F.struct("sequence_number", "id", "user_id", "traffic_source", "created_at")).alias("first")
    sessions = events.groupBy("session_id").agg(first, F.coalesce(F.max(F.col("event_type") == "purchase"), F.lit(False)).alias("bought"))
    return sessions.select("session_id", "first.user_id", "first.traffic_source", "first.created_at", "bought").filter("user_id IS NOT NULL")


def visit_moves(visits: DataFrame) -> DataFrame:
    """How often shoppers move from one source to the next: from_kind, from_source, to_kind, to_source, moves.

    Kinds are 'start', 'bought' and 'lost', which have no source, and 'visit'. A visit with a purchase ends a
    path as bought, the next visit starts another; a path that goes on with no further visit is lost.
    """

    def state(kind: str, source: Column | None = None) -> Column:
        return F.struct(F.lit(kind).alias("kind"), (F.lit(None).cast("string") if source is None else source).alias("source"))

    here, later = state("visit", F.col("traffic_source")), state("visit", F.col("next.traffic_source"))
    followed = with_next(visits, "user_id", "created_at", "session_id", ["traffic_source"])
    onwards = F.when(F.col("bought"), state(BOUGHT)).when(F.col("next").isNotNull(), later).otherwise(state(LOST))
    own = F.array(F.struct(here.alias("a"), onwards.alias("b")))
    starting = F.array(F.struct(state(START).alias("a"), later.alias("b")))
    moves = followed.select(F.inline(F.when(F.col("bought") & F.col("next").isNotNull(), F.concat(own, starting)).otherwise(own)))
    firsts = visits.groupBy("user_id").agg(F.min(F.struct("created_at", "session_id", "traffic_source")).alias("first"))
    begun = firsts.select(state(START).alias("a"), state("visit", F.col("first.traffic_source")).alias("b"))
    counted = moves.unionByName(begun).groupBy("a", "b").agg(F.count("*").alias("moves"))
    return counted.select(F.col("a.kind").alias("from_kind"), F.col("a.source").alias("from_source"), F.col("b.kind").alias("to_kind"), F.col("b.source").alias("to_source"), "moves")


def removal_effects(moves: list[tuple]) -> dict[str | None, float | None]:
    """For each source the share of purchases lost if every move into it led to 'lost' instead.

    ``moves`` are the rows of :func:`visit_moves`. The loss is the probability of ever coming to the
    source, times that of a purchase from there on. Both follow from how often each source is visited
    on average, the solution of one linear system. None for all if nothing was bought.
    """
    sources = sorted({r[3] for r in moves if r[2] == "visit"}, key=lambda s: (s is not None, s))
    place = {("visit", s): i + 1 for i, s in enumerate(sources)} | {(START, None): 0}
    chain, buys = np.zeros((len(place), len(place))), np.zeros(len(place))
    leaving = np.zeros(len(place))
    for from_kind, from_source, to_kind, to_source, n in moves:
        at = place[from_kind, from_source]
        leaving[at] += n
        if to_kind == "visit":
            chain[at, place[to_kind, to_source]] += n
        elif to_kind == BOUGHT:
            buys[at] += n
    leaving = np.maximum(leaving, 1)
    stays = np.linalg.inv(np.eye(len(place)) - chain / leaving[:, None])
    bought = stays @ (buys / leaving)
    reached = stays[0] / np.diag(stays)
    return {s: float(reached[i] * bought[i] / bought[0]) if bought[0] > 0 else None for i, s in enumerate(sources, 1)}


def channel_removal_frame(events: DataFrame) -> DataFrame:
    """Per traffic source: visits, removal_effect and credited_purchases (see :func:`removal_effects`).

    The credits add up to the purchases. The counted moves, one row per pair of sources, are solved
    on the driver; a shop has a few dozen sources at most.
    """
    seen = visits(events)
    moves = [tuple(r) for r in visit_moves(seen).collect()]
    effects = removal_effects(moves)
    purchases, total = sum(r[4] for r in moves if r[2] == BOUGHT), sum(e or 0 for e in effects.values())
    rows = [(s, e, None if e is None else purchases * e / total) for s, e in effects.items()]
    credited = events.sparkSession.createDataFrame(rows, "source string, removal_effect double, credited_purchases double")
    counts = seen.groupBy("traffic_source").agg(F.count("*").alias("visits"))
    return counts.join(F.broadcast(credited), F.col("traffic_source").eqNullSafe(F.col("source"))).select("traffic_source", "visits", "removal_effect", "credited_purchases")


def channel_removal_effect(spark: SparkSession, folder: str) -> DataFrame:
    """Purchases credited to traffic sources by how many would be lost without each."""
    return channel_removal_frame(read_table(spark, folder, "site_events", "id", "session_id", "sequence_number", "user_id", "traffic_source", "created_at", "event_type"))
