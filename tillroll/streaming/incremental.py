"""Incremental refresh of daily category sales as order versions arrive.

Order versions come in batches in updated_at order. For each batch the job
finds the sales dates the batch's orders occupied before and after it,
updates the current-order table, recomputes daily category sales for just
those dates from the clean lines, products and shoppers, and rewrites just
those dates of the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators import cleaning, model, sales
from tillroll.sources import fs
from tillroll.streaming.daily import DailyTable, order_day, touched_days
from tillroll.streaming.order_state import OrderStateTable

DAILY_SCHEMA = (
    "sales_date date, category string, revenue double, units bigint, lines bigint, distinct_orders bigint"
)


class DailySalesRefresher:
    """Keeps ``folder/daily`` equal to daily category sales over the order
    versions seen so far, given the other clean tables."""

    def __init__(self, spark: SparkSession, folder: str, items: DataFrame, products: DataFrame, users: DataFrame):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.items, self.products, self.users = items, products, users
        self.state = OrderStateTable(spark, f"{self.folder}/current_orders")
        self.daily = DailyTable(spark, f"{self.folder}/daily", DAILY_SCHEMA, "sales_date")

    def read(self) -> DataFrame:
        """The stored daily table."""
        return self.daily.read()

    def apply(self, batch: DataFrame, number: int) -> None:
        """Apply batch ``number`` of raw order versions; applying it again changes nothing."""
        valid = cleaning.valid_rows(batch, "shop_orders")
        days = touched_days(self.state, valid, f"{self.folder}/touched/batch={number:08d}")
        self.state.upsert(valid)
        affected = self.state.read().join(days, order_day() == F.col("day"), "left_semi")
        details = model.order_details(self.items, cleaning.clean_orders(affected), self.products, self.users)
        self.daily.replace_days(days, sales.daily_category_sales(details))


def refresh_in_batches(
    spark: SparkSession, shop_orders: DataFrame, refresher: DailySalesRefresher, batches: int = 4
) -> DataFrame:
    """Feed ``shop_orders`` to ``refresher`` in ``batches`` updated_at ranges, oldest first.

    The range bounds are approximate quantiles of updated_at, computed by
    Spark, so batches are of similar size.
    """
    probs = [i / batches for i in range(1, batches)]
    micros = shop_orders.withColumn("_us", F.unix_micros("updated_at"))
    cuts = micros.approxQuantile("_us", probs, 0.001)
    edges = [None, *cuts, None]
    start = len(fs.children(spark, f"{refresher.folder}/touched")) + 1
    for i in range(batches):
        lo, hi = edges[i], edges[i + 1]
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (F.col("_us") > F.lit(int(lo)))
        if hi is not None:
            cond = cond & (F.col("_us") <= F.lit(int(hi)))
        refresher.apply(micros.where(cond).drop("_us"), start + i)
    return refresher.read()
