"""Lazy access to the shop's raw, clean and joined tables under one folder.

``ShopTables(spark, source)`` reads nothing until a table is asked for, and
builds each derived table once per instance, so a job that needs both the
fact table and the clean orders plans them from the same reads.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import cleaning, marts, model
from tillroll.session import use_utc
from tillroll.sources.tables import read_raw


class ShopTables:
    """The shop's tables under ``source``, each built on first use."""

    def __init__(self, spark: SparkSession, source: str):
        use_utc(spark)
        self.spark = spark
        self.source = source
        self._raw: dict[str, DataFrame] = {}

    def raw(self, name: str) -> DataFrame:
        if name not in self._raw:
            self._raw[name] = read_raw(self.spark, self.source, name)
        return self._raw[name]

    @cached_property
    def users(self) -> DataFrame:
        return cleaning.clean_users(self.raw("shoppers"))

    @cached_property
    def products(self) -> DataFrame:
        return cleaning.clean_products(self.raw("products"))

    @cached_property
    def orders(self) -> DataFrame:
        return cleaning.clean_orders(self.raw("shop_orders"))

    @cached_property
    def items(self) -> DataFrame:
        return cleaning.clean_order_items(self.raw("order_lines"))

    @cached_property
    def reviews(self) -> DataFrame:
        return cleaning.clean_reviews(self.raw("reviews"))

    @cached_property
    def events(self) -> DataFrame:
        return cleaning.clean_events(self.raw("user_events"))

    @cached_property
    def details(self) -> DataFrame:
        return model.order_details(self.items, self.orders, self.products, self.users)

    @cached_property
    def reviews_with_products(self) -> DataFrame:
        return model.reviews_with_products(self.reviews, self.products)

    def clean(self, name: str) -> DataFrame:
        """A clean table by its clean name, such as ``users_clean``."""
        return {
            "users_clean": lambda: self.users,
            "products_clean": lambda: self.products,
            "orders_clean": lambda: self.orders,
            "order_items_clean": lambda: self.items,
            "reviews_clean": lambda: self.reviews,
            "events_clean": lambda: self.events,
        }[name]()

    @cached_property
    def monthly_sales(self) -> DataFrame:
        return marts.monthly_sales(self.details)

    @cached_property
    def category_sales(self) -> DataFrame:
        return marts.category_sales(self.details)

    @cached_property
    def top_products(self) -> DataFrame:
        return marts.top_products(self.details)

    @cached_property
    def customer_summary(self) -> DataFrame:
        return marts.customer_summary(self.details)

    @cached_property
    def order_status(self) -> DataFrame:
        return marts.order_status(self.orders)

    @cached_property
    def event_funnel(self) -> DataFrame:
        return marts.event_funnel(self.events)

    @cached_property
    def city_sales(self) -> DataFrame:
        return marts.city_sales(self.details)

    def mart(self, name: str) -> DataFrame:
        return getattr(self, name)
