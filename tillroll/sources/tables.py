"""The six raw shop exports: declared schemas and readers.

Raw tables are always read with a declared schema, never inferred, so a
changed export fails loudly instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from tillroll.sources import fs

RAW_SCHEMAS: dict[str, T.StructType] = {
    "shoppers": T.StructType(
        [
            T.StructField("user_id", T.LongType()),
            T.StructField("name", T.StringType()),
            T.StructField("email", T.StringType()),
            T.StructField("gender", T.StringType()),
            T.StructField("city", T.StringType()),
        ]
    ),
    "products": T.StructType(
        [
            T.StructField("product_id", T.LongType()),
            T.StructField("product_name", T.StringType()),
            T.StructField("category", T.StringType()),
            T.StructField("price", T.DoubleType()),
            T.StructField("rating", T.StringType()),
        ]
    ),
    "shop_orders": T.StructType(
        [
            T.StructField("order_id", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("order_date", T.StringType()),
            T.StructField("order_status", T.StringType()),
            T.StructField("total_amount", T.DoubleType()),
            T.StructField("updated_at", T.TimestampType()),
        ]
    ),
    "order_lines": T.StructType(
        [
            T.StructField("order_item_id", T.LongType()),
            T.StructField("order_id", T.LongType()),
            T.StructField("product_id", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("quantity", T.DoubleType()),
            T.StructField("item_price", T.DoubleType()),
        ]
    ),
    "reviews": T.StructType(
        [
            T.StructField("review_id", T.LongType()),
            T.StructField("product_id", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("rating", T.StringType()),
            T.StructField("review_text", T.StringType()),
            T.StructField("review_date", T.StringType()),
        ]
    ),
    "user_events": T.StructType(
        [
            T.StructField("event_id", T.LongType()),
            T.StructField("user_id", T.LongType()),
            T.StructField("product_id", T.LongType()),
            T.StructField("event_type", T.StringType()),
            T.StructField("event_timestamp", T.TimestampType()),
            T.StructField("received_at", T.TimestampType()),
        ]
    ),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)


def raw_location(spark: SparkSession, base: str, name: str) -> str:
    """Where table ``name`` lives under ``base``: ``name.parquet`` or a ``name`` folder."""
    base = base.rstrip("/")
    for candidate in (f"{base}/{name}.parquet", f"{base}/{name}"):
        if fs.exists(spark, candidate):
            return candidate
    raise FileNotFoundError(f"raw table {name!r} not found under {base}")


def check_columns(spark: SparkSession, location: str, name: str, every_part: bool = False) -> None:
    """Fail if the export at ``location`` cannot be read or lacks a declared column.

    One part is opened, or with ``every_part`` all of them, in parallel.
    """
    own = set(spark.read.option("mergeSchema", str(every_part)).parquet(location).columns)
    lacking = [c for c in RAW_SCHEMAS[name].names if c not in own]
    if lacking:
        raise ValueError(f"raw table {name!r} at {location} has no column {', '.join(lacking)}")


def read_raw(spark: SparkSession, base: str, name: str) -> DataFrame:
    """One raw table, read as Parquet with its declared schema."""
    location = raw_location(spark, base, name)
    check_columns(spark, location, name)
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(location)


def check_raw_inputs(spark: SparkSession, base: str, names=RAW_TABLES) -> dict[str, str]:
    """Locate every input and open each of its parts before anything is written.

    Fails if one is missing, unreadable or without a declared column.
    """
    missing, found = [], {}
    for name in names:
        try:
            found[name] = raw_location(spark, base, name)
        except FileNotFoundError:
            missing.append(name)
    if missing:
        raise FileNotFoundError(f"missing raw exports under {base}: {', '.join(missing)}")
    for name, location in found.items():
        check_columns(spark, location, name, every_part=True)
    return found


def read_all_raw(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """All six raw tables, after checking that every one exists."""
    locations = check_raw_inputs(spark, base)
    return {name: spark.read.schema(RAW_SCHEMAS[name]).parquet(loc) for name, loc in locations.items()}
