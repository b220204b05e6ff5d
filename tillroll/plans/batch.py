"""Batch jobs over the raw exports in ``source``: clean tables, the sales
fact, the seven marts and the dashboard tables.

Each function takes a session and the folder that holds the six raw
exports, and returns a lazy DataFrame; nothing runs until it is consumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cleaning, marts, model, reports
from tillroll.plans.shop import ShopTables


# Raw-row operators.


def dedup_by_key(spark: SparkSession, source: str) -> DataFrame:
    """One raw shopper row per user_id, the first by raw name, email, gender, city."""
    raw = ShopTables(spark, source).raw("shoppers")
    return cleaning.dedup_by_key(raw, ["user_id"], ["name", "email", "gender", "city"])


def drop_missing(spark: SparkSession, source: str) -> DataFrame:
    """Raw order lines that have both an order and a product reference, unchanged."""
    raw = ShopTables(spark, source).raw("order_lines")
    return cleaning.require_columns(raw, ["order_id", "product_id"])


# Clean tables.


def users_clean(spark: SparkSession, source: str) -> DataFrame:
    """Clean shoppers: one per user_id, trimmed, lower-case e-mail, upper-case gender."""
    return ShopTables(spark, source).users


def products_clean(spark: SparkSession, source: str) -> DataFrame:
    """Clean catalogue: one per product_id with a usable price and a numeric rating."""
    return ShopTables(spark, source).products


def orders_clean(spark: SparkSession, source: str) -> DataFrame:
    """Clean order headers: each order's latest version, parsed time, normalised status."""
    return ShopTables(spark, source).orders


def order_items_clean(spark: SparkSession, source: str) -> DataFrame:
    """Clean order lines: one per line id, whole-unit quantities."""
    return ShopTables(spark, source).items


def reviews_clean(spark: SparkSession, source: str) -> DataFrame:
    """Clean reviews: one per review_id, numeric rating, parsed date."""
    return ShopTables(spark, source).reviews


def events_clean(spark: SparkSession, source: str) -> DataFrame:
    """Clean behaviour log: one per event_id (earliest received), normalised type."""
    return ShopTables(spark, source).events


# Joins.


def duplicate_columns(spark: SparkSession, source: str) -> DataFrame:
    """Position and name of each column of lines joined to orders and products."""
    shop = ShopTables(spark, source)
    joined = model.lines_with_orders_and_products(shop.items, shop.orders, shop.products)
    rows = [(i, name) for i, name in enumerate(joined.columns)]
    return spark.createDataFrame(rows, "position int, column_name string")


def order_details(spark: SparkSession, source: str) -> DataFrame:
    """The line-level sales fact with order, product, buyer and line measures."""
    return ShopTables(spark, source).details


def reviews_with_products(spark: SparkSession, source: str) -> DataFrame:
    """Clean reviews with their catalogue product and both ratings."""
    return ShopTables(spark, source).reviews_with_products


# Marts.


def monthly_sales(spark: SparkSession, source: str) -> DataFrame:
    """Revenue, line count and mean line value per calendar month."""
    return marts.in_display_order(ShopTables(spark, source).monthly_sales, "monthly_sales")


def category_sales(spark: SparkSession, source: str) -> DataFrame:
    """Revenue, units and line count per category."""
    return marts.in_display_order(ShopTables(spark, source).category_sales, "category_sales")


def top_products(spark: SparkSession, source: str) -> DataFrame:
    """Revenue, units and line count for every product sold."""
    return marts.in_display_order(ShopTables(spark, source).top_products, "top_products")


def customer_summary(spark: SparkSession, source: str) -> DataFrame:
    """Spend, line count and mean line value per buyer."""
    return marts.in_display_order(ShopTables(spark, source).customer_summary, "customer_summary")


def order_status(spark: SparkSession, source: str) -> DataFrame:
    """Order count and header amount per order status."""
    return marts.in_display_order(ShopTables(spark, source).order_status, "order_status")


def event_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Clean event count per event type."""
    return marts.in_display_order(ShopTables(spark, source).event_funnel, "event_funnel")


def city_sales(spark: SparkSession, source: str) -> DataFrame:
    """Revenue, line count and mean line value per buyer city."""
    return marts.in_display_order(ShopTables(spark, source).city_sales, "city_sales")


# Dashboard tables.


def kpi_summary(spark: SparkSession, source: str) -> DataFrame:
    """Headline revenue, lines, buyers and mean line value."""
    shop = ShopTables(spark, source)
    return reports.kpi_summary(shop.monthly_sales, shop.customer_summary)


def kpi_cards(spark: SparkSession, source: str) -> DataFrame:
    """The headline figures as display strings."""
    return reports.kpi_cards(kpi_summary(spark, source))


def monthly_trend(spark: SparkSession, source: str) -> DataFrame:
    """Monthly revenue with a YYYY-MM label, oldest first."""
    return reports.monthly_trend(ShopTables(spark, source).monthly_sales)


def category_ranking(spark: SparkSession, source: str) -> DataFrame:
    """All categories ranked by revenue."""
    return reports.category_ranking(ShopTables(spark, source).category_sales)


def order_status_share(spark: SparkSession, source: str) -> DataFrame:
    """Each order status's share of clean orders, in percent."""
    return reports.order_status_share(ShopTables(spark, source).order_status)


def top_10_products(spark: SparkSession, source: str) -> DataFrame:
    """The ten products with the highest revenue."""
    return reports.best_products(ShopTables(spark, source).top_products, 10)


def top_10_cities(spark: SparkSession, source: str) -> DataFrame:
    """The ten buyer cities with the highest revenue."""
    return reports.best_cities(ShopTables(spark, source).city_sales, 10)


def top_20_customers(spark: SparkSession, source: str) -> DataFrame:
    """The twenty biggest spenders under display labels."""
    return reports.best_customers(ShopTables(spark, source).customer_summary, 20)


def funnel_conversion(spark: SparkSession, source: str) -> DataFrame:
    """Event types in funnel order with each count as a share of the first stage."""
    return reports.funnel_conversion(ShopTables(spark, source).event_funnel)


def clean_row_counts(spark: SparkSession, source: str) -> DataFrame:
    """Rows of every raw table and of its clean form."""
    shop = ShopTables(spark, source)
    parts = []
    for raw_name, clean_name in cleaning.CLEAN_NAMES.items():
        parts.append(shop.raw(raw_name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("raw").alias("stage"), F.lit(raw_name).alias("dataset"), "row_count"))
        parts.append(shop.clean(clean_name).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("clean").alias("stage"), F.lit(clean_name).alias("dataset"), "row_count"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
