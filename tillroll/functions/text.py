"""Text clean-up expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions._col import as_col


def trim_spaces(c) -> Column:
    """Strip ASCII spaces (U+0020) from both ends; tabs and no-break spaces stay."""
    return F.trim(as_col(c), F.lit(" "))


def is_blank(c) -> Column:
    """True when a non-null text is empty after stripping ASCII spaces."""
    return trim_spaces(c) == F.lit("")
