"""Exact money arithmetic.

Line amounts are doubles holding whole cents. Summing doubles would make
totals depend on row order, so totals are summed as whole cents in 64-bit
integers: that keeps the per-row work inside generated code and is exact.
Only the per-group finish (scaling back to an amount, means and ratios)
uses decimals. Rounding is half away from zero, and a mean is computed
by integer division so it is never rounded twice.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions._col import as_col

PRICE = "decimal(20,6)"
QUANTITY = "decimal(10,0)"
MONEY = "decimal(28,2)"
EXACT = "decimal(28,6)"
WHOLE = "decimal(38,0)"


def line_total(quantity, unit_price) -> Column:
    """quantity * unit_price rounded half away from zero to cents, as a double.

    The product is computed in exact decimal arithmetic; null when either
    input is null.
    """
    exact = as_col(unit_price).cast(PRICE) * as_col(quantity).cast(QUANTITY)
    return F.round(exact, 2).cast("double")


def amount_cents(amount) -> Column:
    """A double amount holding whole cents, as a bigint number of cents."""
    return F.rint(as_col(amount) * F.lit(100.0)).cast("long")


def sum_cents(amount) -> Column:
    """Exact total of a cents-valued double column, in cents; null if all null."""
    return F.sum(amount_cents(amount))


def cents_to_amount(cents) -> Column:
    """Whole cents back to an amount, as the correctly rounded double."""
    return (as_col(cents).cast(WHOLE) / F.lit(100).cast(WHOLE)).cast("double")


def exact_sum(amount) -> Column:
    """Exact decimal total of a double column with up to six decimals."""
    return F.sum(as_col(amount).cast(EXACT))


def round_amount(exact) -> Column:
    """An exact decimal rounded half away from zero to cents, as a double."""
    return F.round(as_col(exact), 2).cast("double")


def rounded_ratio(numerator, denominator, scale: int = 2) -> Column:
    """numerator / denominator rounded half away from zero to ``scale`` places.

    Both inputs must hold whole numbers (counts or cents). The quotient is
    found by exact integer division, so it is never rounded twice. Null when
    the denominator is zero or null.
    """
    n = as_col(numerator).cast(WHOLE) * F.lit(10**scale).cast(WHOLE)
    d = as_col(denominator).cast(WHOLE)
    two = F.lit(2).cast(WHOLE)
    magnitude = _floor_div(two * F.abs(n) + F.abs(d), two * F.abs(d))
    signed = F.when((n < 0) != (d < 0), -magnitude).otherwise(magnitude)
    return F.when(d != 0, signed.cast("double") / F.lit(float(10**scale)))


def _floor_div(a: Column, b: Column) -> Column:
    """Exact floor(a / b) for whole a >= 0 and b > 0: a - (a mod b) divides evenly."""
    return ((a - F.pmod(a, b)) / b).cast(WHOLE)


def mean_from_cents(total_cents, count) -> Column:
    """Mean amount from a cents total over ``count`` values, rounded to cents."""
    return rounded_ratio(total_cents, as_col(count) * F.lit(100), 2)


def percent(part, whole, scale: int = 2) -> Column:
    """100 * part / whole, rounded half away from zero; null when whole is 0."""
    return rounded_ratio(as_col(part) * F.lit(100), whole, scale)


def format_amount(amount, places: int, prefix: str = "") -> Column:
    """Display text with thousands separators, e.g. ``$1,234,568``.

    The value is rounded to ``places`` with an exact tie going to the even
    digit.
    """
    value = F.bround(as_col(amount).cast("decimal(38,2)"), places)
    return F.concat(F.lit(prefix), F.format_number(value, places))
