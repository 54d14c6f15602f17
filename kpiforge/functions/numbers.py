"""Exact money arithmetic and percentage labels.

Money is summed as decimals, rounded half away from zero and only then turned into a
double, so results never depend on floating-point summation order.

Percentages are computed exactly: numerator and denominator are scaled to whole
numbers and divided as ``decimal(20,0)`` values, which Spark evaluates with 18
fractional digits. Rounding that quotient half away from zero to two places gives the
same result as rounding the true rational number for every denominator below 10^16,
far beyond any sum of shop money.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Money columns carry at most four fractional digits; counts carry none.
_SCALE = 10_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(total: Column | str) -> Column:
    """Round an exact decimal total half away from zero to cents, as a double."""
    return F.round(_col(total), 2).cast("double")


def percent(num: Column | str, den: Column | str) -> Column:
    """``100 * num / den`` rounded half away from zero to 2 places, as ``decimal(38,2)``.

    ``num`` and ``den`` are decimals with at most four fractional digits, or integers.
    Returns NULL when ``den`` is 0 or NULL.
    """
    n = (_col(num) * F.lit(100 * _SCALE)).cast("decimal(20,0)")
    d = (_col(den) * F.lit(_SCALE)).cast("decimal(20,0)")
    return F.round(F.try_divide(n, d), 2).cast("decimal(38,2)")


def ratio_value(num: Column | str, den: Column | str) -> Column:
    """``num / den`` rounded half away from zero to 2 places, as a double; NULL for 0."""
    n = (_col(num) * F.lit(_SCALE)).cast("decimal(20,0)")
    d = (_col(den) * F.lit(_SCALE)).cast("decimal(20,0)")
    return F.round(F.try_divide(n, d), 2).cast("double")


def percent_value(num: Column | str, den: Column | str) -> Column:
    """:func:`percent` as a double."""
    return percent(num, den).cast("double")


def label(value: Column | str) -> Column:
    """Write a ``decimal(38,2)`` without trailing zeros or point and append ``%``.

    ``6.67`` gives ``6.67%``, ``-75.00`` gives ``-75%``, ``0.50`` gives ``0.5%``.
    NULL stays NULL.
    """
    text = _col(value).cast("decimal(38,2)").cast("string")
    return F.concat(F.regexp_replace(text, r"\.?0+$", ""), F.lit("%"))


def percent_label(num: Column | str, den: Column | str) -> Column:
    """Label of ``100 * num / den`` (see :func:`percent` and :func:`label`)."""
    return label(percent(num, den))


def complement_label(num: Column | str, den: Column | str) -> Column:
    """Label of ``100 - round(100 * num / den, 2)``: the ratio is rounded first."""
    return label(F.lit(100).cast("decimal(38,2)") - percent(num, den))


def growth_label(current: Column | str, previous: Column | str) -> Column:
    """Label of the change from ``previous`` to ``current`` in percent.

    ``100 * (current - previous) / previous``, rounded half away from zero to two
    places; NULL when ``previous`` is NULL or 0.
    """
    cur, prev = _col(current), _col(previous)
    return label(percent(cur - prev, prev))


def growth_value(current: Column | str, previous: Column | str) -> Column:
    """:func:`growth_label` as a double instead of a label."""
    cur, prev = _col(current), _col(previous)
    return percent(cur - prev, prev).cast("double")
