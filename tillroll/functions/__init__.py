"""Column expressions shared by every job.

All helpers take and return :class:`pyspark.sql.Column` objects built from
Spark's own expressions, so they stay inside whole-stage code generation.
"""

from tillroll.functions.labels import capitalize_first, month_label, stage_order
from tillroll.functions.money import (
    amount_cents,
    cents_to_amount,
    exact_sum,
    format_amount,
    line_total,
    mean_from_cents,
    percent,
    round_amount,
    rounded_ratio,
    sum_cents,
)
from tillroll.functions.parse import decimal_text_to_double, parse_timestamp_text, whole_units
from tillroll.functions.text import is_blank, trim_spaces

__all__ = [
    "amount_cents",
    "capitalize_first",
    "cents_to_amount",
    "decimal_text_to_double",
    "exact_sum",
    "format_amount",
    "is_blank",
    "line_total",
    "mean_from_cents",
    "month_label",
    "parse_timestamp_text",
    "percent",
    "round_amount",
    "rounded_ratio",
    "stage_order",
    "sum_cents",
    "trim_spaces",
    "whole_units",
]
