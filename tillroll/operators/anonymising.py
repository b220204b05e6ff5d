"""The sales fact without personal data: coded buyers, and places and genders shared by many."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LEAST_BUYERS = 10
#: Columns of the sales fact that the export is made from.
USED = ("user_id", "gender", "city", "order_date", "product_id", "category", "quantity", "total_item_price")


def shared_profiles(details: DataFrame, least: int = LEAST_BUYERS) -> DataFrame:
    """What may be told of each (gender, city): ``shown_gender`` and ``shown_city``.

    Gender goes first where fewer than ``least`` buyers share the pair, then
    city. A pair is missing if even those without both are too few.
    """
    pairs = details.groupBy("gender", "city").agg(F.count_distinct("user_id").alias("buyers"))
    pairs = pairs.withColumn("shown_gender", F.when(F.col("buyers") >= least, F.col("gender")))
    # A city has no more rows here than there are genders.
    in_city = F.sum("buyers").over(Window.partitionBy("city", "shown_gender"))
    shown = F.when(F.col("shown_gender").isNotNull() | (in_city >= least), F.col("city"))
    pairs = pairs.withColumn("shown_city", shown)
    bare = F.col("shown_gender").isNull() & F.col("shown_city").isNull()
    enough = pairs.agg(F.coalesce(F.sum(F.when(bare, F.col("buyers"))), F.lit(0)) >= least).first()[0]
    return (pairs if enough else pairs.where(~bare)).drop("buyers")


def anonymised_sales(details: DataFrame, secret: str, least: int = LEAST_BUYERS) -> DataFrame:
    """Sales lines for outside analysts, every gender and city in them shared by ``least`` buyers or more.

    ``buyer_code`` is the same for all lines of a buyer. Without ``secret``, which
    must stay private, nobody can find the id by trying all ids.
    """
    profiles = shared_profiles(details, least).withColumnsRenamed({"gender": "of_gender", "city": "of_city"})
    same = F.col("gender").eqNullSafe(F.col("of_gender")) & F.col("city").eqNullSafe(F.col("of_city"))
    return details.join(profiles, same).select(
        F.sha2(F.concat(F.lit(f"{secret}:"), F.col("user_id").cast("string")), 256).alias("buyer_code"),
        F.col("shown_gender").alias("gender"),
        F.col("shown_city").alias("city"),
        F.trunc("order_date", "month").alias("order_month"),
        "product_id",
        "category",
        "quantity",
        "total_item_price",
    )
