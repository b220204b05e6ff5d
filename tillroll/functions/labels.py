"""Display labels for dashboard tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillroll.functions._col import as_col

# Funnel stages in the order a shopper moves through them; any other event
# type sorts after them as stage 5.
FUNNEL_STAGES = ("view", "cart", "wishlist", "purchase")
OTHER_STAGE = 5


def month_label(year, month) -> Column:
    """'YYYY-MM' from year and month; null when either is null (never 'null-null')."""
    y, m = as_col(year), as_col(month)
    return F.when(y.isNotNull() & m.isNotNull(), F.format_string("%04d-%02d", y, m))


def stage_order(event_type) -> Column:
    """Funnel position of an event type: view 1, cart 2, wishlist 3, purchase 4, else 5."""
    c = as_col(event_type)
    expr = F.when(c == FUNNEL_STAGES[0], 1)
    for position, stage in enumerate(FUNNEL_STAGES[1:], start=2):
        expr = expr.when(c == stage, position)
    return expr.otherwise(OTHER_STAGE).cast("int")


def capitalize_first(c) -> Column:
    """First character upper-cased, the rest lower-cased; '' and null unchanged."""
    c = as_col(c)
    return F.concat(F.upper(F.substring(c, 1, 1)), F.lower(F.substring(c, 2, 1 << 30)))
