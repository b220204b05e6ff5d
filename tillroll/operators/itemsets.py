"""Frequent product sets with Spark ML's parallel FP-growth."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.sales import order_products

# Smallest share of baskets a frequent set must appear in.
MIN_SHARE = 0.002
MIN_BASKETS = 2


def baskets(details: DataFrame) -> DataFrame:
    """One row per order: the distinct products among its lines."""
    return order_products(details).groupBy("order_id").agg(F.collect_list("product_id").alias("items"))


def min_basket_count(n_baskets: int, share: float = MIN_SHARE, floor: int = MIN_BASKETS) -> int:
    """The larger of ``floor`` and ceil(share * n_baskets)."""
    return max(floor, math.ceil(share * n_baskets - 1e-9))


def frequent_itemsets(details: DataFrame, share: float = MIN_SHARE, floor: int = MIN_BASKETS) -> DataFrame:
    """Every product set contained in at least max(floor, ceil(share * N)) of
    the N baskets, with its size and basket count.

    FP-growth partitions the conditional pattern trees by item, so no basket
    list is gathered on the driver; only the basket count is.
    """
    b = baskets(details)
    n = b.count()
    if n == 0:
        return details.sparkSession.createDataFrame([], "itemset array<bigint>, size int, order_count bigint")
    min_count = min_basket_count(n, share, floor)
    # FP-growth keeps sets with freq >= ceil(minSupport * N); half a basket
    # below min_count keeps floating error from raising that threshold.
    model = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / n, minConfidence=1.0).fit(b)
    sets = model.freqItemsets.where(F.col("freq") >= min_count)
    return sets.select(
        F.array_sort("items").alias("itemset"),
        F.size("items").cast("int").alias("size"),
        F.col("freq").cast("long").alias("order_count"),
    )
