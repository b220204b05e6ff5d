"""Lenient parsing of exported text and numbers.

Every parser returns null for input it cannot read instead of raising, and
none depends on the session's ANSI setting.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions._col import as_col
from tillroll.functions.text import trim_spaces

# The three time layouts the shop exports: date only (midnight), a space
# separator, or an ISO 'T' separator.
TIMESTAMP_FORMS = ("yyyy-MM-dd", "yyyy-MM-dd HH:mm:ss", "yyyy-MM-dd'T'HH:mm:ss")
TIMESTAMP_TEXT_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2})?\z"

# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_TEXT_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)\z"


def parse_timestamp_text(c) -> Column:
    """Text in one of the three export layouts to a timestamp, else null.

    The layout is checked first, so partial matches such as ``2024-1-5`` or
    trailing text never parse; impossible dates such as ``2024-02-30`` give
    null. The text is read in the session time zone (the jobs run in UTC).
    """
    c = as_col(c)
    forms = [F.try_to_timestamp(c, F.lit(fmt)) for fmt in TIMESTAMP_FORMS]
    return F.when(c.rlike(TIMESTAMP_TEXT_PATTERN), F.coalesce(*forms))


def decimal_text_to_double(c, trim: bool = False) -> Column:
    """Text holding a decimal number ('4', '4.0', '4.3') to double, else null."""
    c = as_col(c)
    if trim:
        c = trim_spaces(c)
    return F.when(c.rlike(DECIMAL_TEXT_PATTERN), c.try_cast("double"))


def whole_units(c) -> Column:
    """A double quantity to int, truncated toward zero; NaN or overflow give null."""
    return as_col(c).try_cast("int")
