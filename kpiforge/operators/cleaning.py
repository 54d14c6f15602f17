"""Removing load defects from the raw tables.

The raw tables contain double loads: a repeated key always repeats the whole row, so
keeping one row per key is the same as dropping exact copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The order lifecycle states in their canonical spelling.
ORDER_STATUSES = ("Processing", "Shipped", "Complete", "Cancelled", "Returned")


def one_per_key(df: DataFrame, *keys: str) -> DataFrame:
    """Keep one row per key (rows repeating a key are copies, so any one will do)."""
    return df.dropDuplicates(list(keys))


def placed_orders(orders: DataFrame) -> DataFrame:
    """Order headers with an order time, one row per order_id."""
    return orders.filter(F.col("created_at").isNotNull()).dropDuplicates(["order_id"])


def canonical_status(status: Column | str) -> Column:
    """Status trimmed and matched case-insensitively to its canonical spelling.

    Values that match no known status come back trimmed but otherwise unchanged.
    """
    s = strip_space(status)
    out = s
    for name in reversed(ORDER_STATUSES):
        out = F.when(F.lower(s) == name.lower(), F.lit(name)).otherwise(out)
    return out


def strip_space(c: Column | str) -> Column:
    """Remove leading and trailing white space (Unicode-aware), keep inner text."""
    return F.regexp_replace(F.col(c) if isinstance(c, str) else c, r"(?U)^\s+|\s+$", "")
