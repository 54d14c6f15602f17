"""Calendar keys used to bucket shop activity.

All times are zone-free wall-clock timestamps (``timestamp_ntz``), so none of these
expressions depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def micros_between(earlier: Column | str, later: Column | str) -> Column:
    """Wall-clock microseconds from ``earlier`` to ``later``, whatever the session's time zone."""
    return F.timestamp_diff("MICROSECOND", F.col(earlier) if isinstance(earlier, str) else earlier, F.col(later) if isinstance(later, str) else later)


def month_key(ts: Column | str) -> Column:
    """Four-digit year and month, e.g. ``2023-01``."""
    return F.date_format(ts, "yyyy-MM")


def short_month_key(ts: Column | str) -> Column:
    """Two-digit year and month, e.g. ``23-01``."""
    return F.date_format(ts, "yy-MM")


def year_label(ts: Column | str) -> Column:
    """Four-digit year as text, e.g. ``2023``."""
    return F.date_format(ts, "yyyy")


def month_number(ts: Column | str) -> Column:
    """Months since year 0 (year * 12 + month - 1), a long.

    The difference of two month numbers plus one is the one-based age of an activity
    in calendar months; days inside the month are ignored, so 31 January to
    1 February is age 2.
    """
    c = F.col(ts) if isinstance(ts, str) else ts
    return (F.year(c).cast("long") * 12 + F.month(c).cast("long") - 1).alias("month_number")


def month_from_number(n: Column | str) -> Column:
    """Inverse of :func:`month_number` as a ``yyyy-MM`` key; NULL stays NULL."""
    c = F.col(n) if isinstance(n, str) else n
    year = F.floor(c / 12).cast("long")
    month = (c - year * 12 + 1).cast("long")
    return F.when(c.isNotNull(), F.format_string("%04d-%02d", year, month))


def week_start(ts: Column | str) -> Column:
    """Monday on or before the calendar date of ``ts`` (a date)."""
    c = F.col(ts) if isinstance(ts, str) else ts
    day = F.to_date(c)
    return F.date_sub(day, F.weekday(day))
