"""Joining order lines to their orders and products.

The product catalog is a bounded dimension (it stops growing at about 29,000 rows),
so it is broadcast after a size check; order headers grow with the data and are
joined by a shuffle on order_id. Everything else is left to Catalyst and adaptive
query execution, which turns a join into a broadcast at runtime when its measured
input is small.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


# Largest dimension that is broadcast to every task (rows).
BROADCAST_ROW_LIMIT = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast if it has at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. A larger side is returned unmarked,
    so the join falls back to a shuffle join (or an adaptive broadcast if its
    runtime size turns out small).
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def catalog(products: DataFrame, *columns: str) -> DataFrame:
    """Products keyed by ``product_id`` with the requested attribute columns, bounded and
    broadcastable."""
    cols = [F.col("id").alias("product_id")] + [F.col(c) for c in columns]
    return broadcast_if_small(products.select(*cols).filter(F.col("product_id").isNotNull()))


def sold_lines(
    items: DataFrame,
    orders: DataFrame,
    products: DataFrame,
    item_columns: tuple[str, ...] = ("sale_price",),
    order_columns: tuple[str, ...] = ("created_at",),
    product_columns: tuple[str, ...] = ("category",),
    require_order_time: bool = True,
) -> DataFrame:
    """Order lines, one per line id, that name a placed order and a known product.

    Orders count once per order_id and, with ``require_order_time``, only with an
    order time. Order columns come
    back prefixed with ``order_`` (``order_created_at``); product columns keep their
    names; ``order_id``, ``product_id`` and ``id`` are always present.

    Plan: lines and orders are both hash-partitioned on order_id for the join; the
    per-id de-duplication then runs inside that partitioning (a repeated line id
    always repeats its order_id), and products are broadcast.
    """
    heads = orders.filter(F.col("created_at").isNotNull()) if require_order_time else orders
    heads = heads.select("order_id", *order_columns).dropDuplicates(["order_id"])
    o = heads.select(
        "order_id", *[F.col(c).alias(f"order_{c}") for c in order_columns]
    )
    i = items.select("id", "order_id", "product_id", *item_columns)
    joined = i.join(o, "order_id").dropDuplicates(["order_id", "id"])
    return joined.join(catalog(products, *product_columns), "product_id")


def known_product_lines(items: DataFrame, products: DataFrame, *item_columns: str) -> DataFrame:
    """Order lines (as read) whose product_id names a product; no order needed."""
    ids = catalog(products)
    return items.select("product_id", *item_columns).join(ids, "product_id", "left_semi")
