"""Column-level helpers: text, time, exact numerics and aggregates."""

from lakemart.functions.aggregates import (
    count_true,
    first_non_null,
    sorted_distinct_list,
    sum_or_zero,
)
from lakemart.functions.numeric import (
    cents_quotient,
    int_div,
    money_to_double,
    percent,
    rounded_quotient,
    safe_ratio,
    to_cents,
)
from lakemart.functions.temporal import (
    calendar_parts,
    day_name,
    elapsed_days,
    elapsed_micros,
    elapsed_hours,
    is_late,
    months_between_calendar,
    parse_timestamp,
    year_month,
)
from lakemart.functions.text import UNICODE_WHITESPACE, fold_accents, normalize_name, trim_unicode

__all__ = [
    "UNICODE_WHITESPACE",
    "calendar_parts",
    "cents_quotient",
    "count_true",
    "day_name",
    "elapsed_days",
    "elapsed_micros",
    "elapsed_hours",
    "first_non_null",
    "fold_accents",
    "int_div",
    "is_late",
    "money_to_double",
    "months_between_calendar",
    "normalize_name",
    "parse_timestamp",
    "percent",
    "rounded_quotient",
    "safe_ratio",
    "sorted_distinct_list",
    "sum_or_zero",
    "to_cents",
    "trim_unicode",
    "year_month",
]
