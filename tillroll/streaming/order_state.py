"""The current-order table: one row per order_id, its newest exported version.

A batch appends its own newest versions and never touches rows stored
before, so its cost follows the batch, not the table, and a stop part-way
loses nothing. Reading keeps the version with the greatest updated_at per
order; replaying a batch, or applying batches in any order or split, gives
the same table. ``compact`` then leaves one stored row per order; jobs call it
once at their end, as it rewrites the table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.operators.cleaning import keep_first
from tillroll.sources import fs
from tillroll.sources.replacing import current_location, finish_replacement, replace_datasets
from tillroll.sources.tables import RAW_SCHEMAS

ORDER_COLUMNS = [f.name for f in RAW_SCHEMAS["shop_orders"].fields]


def newest_versions(df: DataFrame) -> DataFrame:
    """One row per order_id: the version with the greatest updated_at."""
    return keep_first(df, ["order_id"], ["updated_at"], latest=True)


class OrderStateTable:
    """An append-only Parquet table of order versions at ``path``, read as current orders."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.base, self.name = self.path.rsplit("/", 1)

    def read(self) -> DataFrame:
        """The current orders (none before the first upsert)."""
        location = current_location(self.spark, self.base, self.name)
        if not fs.has_data_files(self.spark, location):
            return self.spark.createDataFrame([], RAW_SCHEMAS["shop_orders"])
        return newest_versions(self.spark.read.schema(RAW_SCHEMAS["shop_orders"]).parquet(location))

    def upsert(self, batch: DataFrame) -> None:
        """Merge ``batch`` (rows shaped like shop_orders) into the table."""
        finish_replacement(self.spark, self.base)
        newest_versions(batch.select(*ORDER_COLUMNS)).write.mode("append").parquet(self.path)

    def compact(self) -> None:
        """Replace the appended versions by one stored row per order; a stop loses none."""
        replace_datasets(self.spark, self.base, {self.name: self.read()})


def apply_in_batches(table: OrderStateTable, versions: DataFrame, batches: int = 4) -> None:
    """Upsert ``versions`` into ``table`` as ``batches`` hash-split batches, in
    descending batch order, so later versions often arrive before earlier ones."""
    split = F.pmod(F.xxhash64(*[F.col(c) for c in ORDER_COLUMNS]), F.lit(batches))
    tagged = versions.select(*ORDER_COLUMNS).withColumn("_part", split)
    for part in reversed(range(batches)):
        table.upsert(tagged.where(F.col("_part") == part).drop("_part"))
