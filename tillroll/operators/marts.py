"""The seven published marts.

Five marts aggregate the sales fact (order_details); order_status reads the
clean order headers and event_funnel the clean events. Every aggregate is a
plain ``groupBy().agg()``, which Spark splits into a map-side partial
aggregate and a final one, so a hot group is combined before the shuffle.

Terms, kept from the shop's reporting:

* revenue: the exact sum of total_item_price, null if every total is null;
* total_orders: the number of order *lines* (not distinct orders);
* avg_order_value: the exact mean of the non-null line totals, rounded
  half away from zero to cents.

Each mart has a display order (``MART_ORDER``) used when it is published.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import cents_to_amount, exact_sum, mean_from_cents, round_amount, sum_cents

_CENTS = "_cents"
_PRICED = "_priced"


def _line_aggs() -> list[Column]:
    return [
        sum_cents("total_item_price").alias(_CENTS),
        F.count(F.lit(1)).alias("total_orders"),
        F.count("total_item_price").alias(_PRICED),
    ]


def _revenue(alias: str = "total_revenue") -> Column:
    return cents_to_amount(F.col(_CENTS)).alias(alias)


def _mean() -> Column:
    return mean_from_cents(F.col(_CENTS), F.col(_PRICED)).alias("avg_order_value")


def monthly_sales(details: DataFrame) -> DataFrame:
    """Revenue, lines and mean line value per (order_year, order_month).

    Lines without an order date form one group with a null year and month.
    """
    agg = details.groupBy("order_year", "order_month").agg(*_line_aggs())
    return agg.select("order_year", "order_month", _revenue(), "total_orders", _mean())


def category_sales(details: DataFrame) -> DataFrame:
    """Revenue, units and lines per category as written in the catalogue."""
    agg = details.groupBy("category").agg(*_line_aggs(), F.sum("quantity").alias("total_units_sold"))
    return agg.select("category", _revenue(), F.col("total_units_sold").cast("long"), "total_orders")


def top_products(details: DataFrame) -> DataFrame:
    """Revenue, units and lines for every product sold; no limit."""
    agg = details.groupBy("product_id").agg(
        F.first("product_name").alias("product_name"),
        F.first("category").alias("category"),
        *_line_aggs(),
        F.sum("quantity").alias("total_units_sold"),
    )
    return agg.select(
        "product_id",
        "product_name",
        "category",
        _revenue(),
        F.col("total_units_sold").cast("long"),
        "total_orders",
    )


def customer_summary(details: DataFrame) -> DataFrame:
    """Spend, lines and mean line value per buyer (the line's user_id)."""
    agg = details.groupBy("user_id").agg(
        F.first("name").alias("name"),
        F.first("email").alias("email"),
        F.first("gender").alias("gender"),
        F.first("city").alias("city"),
        *_line_aggs(),
    )
    return agg.select(
        "user_id", "name", "email", "gender", "city", _revenue("total_spent"), "total_orders", _mean()
    )


def order_status(orders: DataFrame) -> DataFrame:
    """Order count and summed header amount per normalised status.

    Reads clean order headers (one current version per order) and no lines,
    so the amount need not match line revenue.
    """
    agg = orders.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("order_count"), exact_sum("total_amount").alias("_amount")
    )
    return agg.select("order_status", "order_count", round_amount("_amount").alias("total_amount"))


def event_funnel(events: DataFrame) -> DataFrame:
    """Number of clean events per event type; '' and null are types too."""
    return events.groupBy("event_type").agg(F.count(F.lit(1)).alias("event_count"))


def city_sales(details: DataFrame) -> DataFrame:
    """Revenue, lines and mean line value per buyer city."""
    agg = details.groupBy("city").agg(*_line_aggs())
    return agg.select("city", _revenue(), "total_orders", _mean())


# Display order of each published mart as (column, descending) pairs:
# highest value first for rankings, calendar order for months. Ties are
# broken by the group key; nulls always sort last.
MART_ORDER: dict[str, tuple[tuple[str, bool], ...]] = {
    "monthly_sales": (("order_year", False), ("order_month", False)),
    "category_sales": (("total_revenue", True), ("category", False)),
    "top_products": (("total_revenue", True), ("product_id", False)),
    "customer_summary": (("total_spent", True), ("user_id", False)),
    "order_status": (("order_count", True), ("order_status", False)),
    "event_funnel": (("event_count", True), ("event_type", False)),
    "city_sales": (("total_revenue", True), ("city", False)),
}

MART_NAMES: tuple[str, ...] = tuple(MART_ORDER)

# The columns that tell the rows of each mart apart.
MART_KEYS: dict[str, tuple[str, ...]] = {
    "monthly_sales": ("order_year", "order_month"),
    "category_sales": ("category",),
    "top_products": ("product_id",),
    "customer_summary": ("user_id",),
    "order_status": ("order_status",),
    "event_funnel": ("event_type",),
    "city_sales": ("city",),
}

# Column types of each mart, for reading back a mart that is missing.
MART_SCHEMAS: dict[str, str] = {
    "monthly_sales": "order_year int, order_month int, total_revenue double, total_orders bigint, avg_order_value double",
    "category_sales": "category string, total_revenue double, total_units_sold bigint, total_orders bigint",
    "top_products": "product_id bigint, product_name string, category string, total_revenue double, "
    "total_units_sold bigint, total_orders bigint",
    "customer_summary": "user_id bigint, name string, email string, gender string, city string, "
    "total_spent double, total_orders bigint, avg_order_value double",
    "order_status": "order_status string, order_count bigint, total_amount double",
    "event_funnel": "event_type string, event_count bigint",
    "city_sales": "city string, total_revenue double, total_orders bigint, avg_order_value double",
}


def display_order(mart: str) -> list[Column]:
    """Sort columns of a mart's display order."""
    return [F.col(c).desc_nulls_last() if desc else F.col(c).asc_nulls_last() for c, desc in MART_ORDER[mart]]


def in_display_order(df: DataFrame, mart: str) -> DataFrame:
    """A mart globally sorted in its display order."""
    return df.orderBy(*display_order(mart))


def build_marts(details: DataFrame, orders: DataFrame, events: DataFrame) -> dict[str, DataFrame]:
    """All seven marts from the fact table, the clean orders and the clean events."""
    return {
        "monthly_sales": monthly_sales(details),
        "category_sales": category_sales(details),
        "top_products": top_products(details),
        "customer_summary": customer_summary(details),
        "order_status": order_status(orders),
        "event_funnel": event_funnel(events),
        "city_sales": city_sales(details),
    }
