"""Tables kept by calendar day, of which a batch of order versions rewrites only the days it touches."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.functions import parse_timestamp_text
from tillroll.sources import fs
from tillroll.streaming.order_state import OrderStateTable


def order_day() -> Column:
    """The UTC date of a raw order's time, null if it has none."""
    return F.to_date(parse_timestamp_text("order_date"))


def touched_days(state: OrderStateTable, batch: DataFrame, record: str) -> DataFrame:
    """``day``: the dates that the batch's orders have now or had before it.

    They are recorded at ``record`` before ``state`` changes, so a batch that is
    replayed after a stop still knows where its orders were.
    """
    spark = batch.sparkSession
    days = lambda orders: orders.select(order_day().alias("day")).where("day is not null")
    found = days(state.read().join(batch.select("order_id").distinct(), "order_id", "left_semi")).unionAll(days(batch))
    if fs.has_data_files(spark, record):
        found = found.unionAll(spark.read.parquet(record)).distinct().checkpoint(eager=True)
    found.distinct().write.mode("overwrite").parquet(record)
    return spark.read.parquet(record)


class DailyTable:
    """A Parquet table at ``path`` with one partition per day of the column ``at``.

    A day left without rows keeps one that has nothing but its day, which
    readers skip: a partition can be overwritten but not emptied.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, at: str) -> None:
        self.spark, self.path, self.schema, self.at = spark, path.rstrip("/"), schema, at

    def read(self) -> DataFrame:
        if not fs.has_data_files(self.spark, self.path):
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(f"{self.schema}, day date").parquet(self.path).where(F.col(self.at).isNotNull()).drop("day")

    def replace_days(self, days: DataFrame, rows: DataFrame) -> None:
        """Make ``rows`` all there is of the listed days; other days are neither read nor written."""
        dated = rows.withColumn("day", F.to_date(self.at))
        writer = days.join(dated, "day", "left").hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("day").parquet(self.path)
