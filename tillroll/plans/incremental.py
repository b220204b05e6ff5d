"""Jobs that maintain stored tables from batches of order versions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.plans.shop import ShopTables
from tillroll.session import new_work_dir
from tillroll.streaming.incremental import DailySalesRefresher, refresh_in_batches
from tillroll.streaming.order_state import OrderStateTable, apply_in_batches


def order_current_state(spark: SparkSession, source: str) -> DataFrame:
    """Merge every order version into a fresh current-order table, in
    out-of-order hash batches, then replay the first batch; one row per order."""
    shop = ShopTables(spark, source)
    table = OrderStateTable(spark, new_work_dir(spark, "current-orders"))
    versions = shop.raw("shop_orders")
    apply_in_batches(table, versions, 4)
    apply_in_batches(table, versions, 1)
    table.compact()
    return table.read()


def incremental_daily_sales_refresh(spark: SparkSession, source: str) -> DataFrame:
    """Refresh daily category sales over four updated_at batches of order versions."""
    shop = ShopTables(spark, source)
    refresher = DailySalesRefresher(spark, new_work_dir(spark, "daily-sales"), shop.items, shop.products, shop.users)
    return refresh_in_batches(spark, shop.raw("shop_orders"), refresher, 4)
