"""Which shoppers have been inactive, and the raw rows that stay without them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import parse_timestamp_text

#: Tables that name a shopper in ``user_id``.
PERSONAL = ("shoppers", "shop_orders", "order_lines", "reviews", "user_events")


def inactive_shoppers(raw: dict[str, DataFrame], since: Column) -> DataFrame:
    """``user_id`` of shoppers without an order version, event or review at or after ``since``.

    A review whose date is missing or unreadable counts as recent.
    """
    at = {"shop_orders": F.col("updated_at"), "user_events": F.col("received_at"), "reviews": parse_timestamp_text("review_date")}
    recent = [raw[name].where(F.coalesce(time >= since, F.lit(name == "reviews"))).select("user_id") for name, time in at.items()]
    return raw["shoppers"].select("user_id").distinct().join(reduce(DataFrame.unionAll, recent).distinct(), "user_id", "left_anti")


def without_shoppers(raw: dict[str, DataFrame], shoppers: DataFrame) -> dict[str, DataFrame]:
    """The personal tables without any row that names one of ``shoppers``; rows without a user stay."""
    return {name: raw[name].join(shoppers, "user_id", "left_anti").select(*raw[name].columns) for name in PERSONAL}
