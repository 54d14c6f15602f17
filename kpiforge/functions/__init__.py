"""Column expressions shared by all reports."""

from kpiforge.functions.dates import month_key, month_number, short_month_key, week_start, year_label
from kpiforge.functions.numbers import (
    growth_label,
    money,
    percent,
    percent_label,
    percent_value,
    ratio_value,
)

__all__ = [
    "growth_label",
    "money",
    "month_key",
    "month_number",
    "percent",
    "percent_label",
    "percent_value",
    "ratio_value",
    "short_month_key",
    "week_start",
    "year_label",
]
