"""Exact rounding rules written as DuckDB SQL, for the SQL statements kept beside reports.

Each report that has a SQL statement of what it returns keeps it as a module constant
next to its Spark code; the tests run that SQL on DuckDB over the same Parquet files
and compare. These helpers spell the project's exact rules in SQL: percentages are
rounded half away from zero on whole numbers (HUGEINT), never on doubles.
"""

from __future__ import annotations


def hundredths(num: str, den: str, times: int = 100) -> str:
    """``times * num / den`` in hundredths, rounded half away from zero, as HUGEINT.

    ``num`` and ``den`` may be decimals with up to four fractional digits or integers.
    NULL when ``den`` is 0 or NULL.
    """
    n = f"CAST(({num}) * 10000 AS HUGEINT)"
    d = f"CAST(({den}) * 10000 AS HUGEINT)"
    return (
        f"(CASE WHEN {d} = 0 THEN NULL ELSE sign({n}) * sign({d}) * "
        f"((2 * {100 * times} * abs({n}) + abs({d})) // (2 * abs({d}))) END)"
    )


def as_double(h: str) -> str:
    """Hundredths as a double."""
    return f"(CAST({h} AS DOUBLE) / 100.0)"


def as_label(h: str) -> str:
    """Hundredths written without trailing zeros or point, plus ``%``; NULL stays NULL."""
    return (
        f"(CASE WHEN {h} IS NULL THEN NULL ELSE "
        f"(CASE WHEN {h} < 0 THEN '-' ELSE '' END) || CAST(abs({h}) // 100 AS VARCHAR) || "
        f"(CASE WHEN abs({h}) % 100 = 0 THEN '' ELSE '.' || "
        f"rtrim(lpad(CAST(abs({h}) % 100 AS VARCHAR), 2, '0'), '0') END) || '%' END)"
    )


def pct_label(num: str, den: str) -> str:
    """Label of ``100 * num / den``."""
    return as_label(hundredths(num, den))


def pct_value(num: str, den: str) -> str:
    """``100 * num / den`` rounded to 2 places, as a double."""
    return as_double(hundredths(num, den))


def growth_label(cur: str, prev: str) -> str:
    """Label of ``100 * (cur - prev) / prev``."""
    return as_label(hundredths(f"({cur}) - ({prev})", prev))


def growth_value(cur: str, prev: str) -> str:
    """``100 * (cur - prev) / prev`` rounded to 2 places, as a double."""
    return as_double(hundredths(f"({cur}) - ({prev})", prev))


def ratio_value(num: str, den: str) -> str:
    """``num / den`` rounded to 2 places, as a double."""
    return as_double(hundredths(num, den, times=1))


def complement_label(num: str, den: str) -> str:
    """Label of ``100 - round(100 * num / den, 2)``."""
    h = hundredths(num, den)
    return as_label(f"(10000 - {h})")
