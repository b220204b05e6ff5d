"""Approximate distinct counts, quantiles and heavy hitters.

Distinct counts use Spark's HyperLogLog++ (``approx_count_distinct``) and
quantiles its Greenwald-Khanna summaries (``percentile_approx``); both are
mergeable partial aggregates, so their state per group stays small however
many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.events import timed

# Relative standard deviation of the HyperLogLog++ estimates: one percent,
# so a five-percent error bound is five standard deviations away.
DISTINCT_RSD = 0.01
# A viewer sketch grows to 2**14 registers, a relative standard error of about 0.8 %.
VIEWER_SKETCH_LG_SIZE = 14
# Accuracy of percentile_approx: the rank error is at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def approx_daily_active_users(events: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Exact events and estimated distinct users per event date."""
    return timed(events).groupBy(F.to_date("event_timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.approx_count_distinct("user_id", rsd).cast("double").alias("active_users_estimate"),
    )


def views(events: DataFrame) -> DataFrame:
    """View events that name a product."""
    return events.where((F.col("event_type") == "view") & F.col("product_id").isNotNull())


def approx_distinct_viewers_per_product(events: DataFrame, lg_size: int = VIEWER_SKETCH_LG_SIZE) -> DataFrame:
    """Exact views and estimated distinct viewers per product.

    Most products have few viewers; their sketches stay a few bytes small.
    """
    return views(events).groupBy("product_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_size)).cast("double").alias("viewers_estimate"),
    )


def approx_order_value_quantiles(details: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Lines, approximate median and 90th percentile of line value per category."""
    priced = details.where(F.col("total_item_price").isNotNull())
    agg = priced.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.percentile_approx("total_item_price", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select("category", "lines", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))


def approx_top_viewed_products(events: DataFrame, share: float = 0.01) -> DataFrame:
    """Products with at least ``share`` of all product views, with their view counts.

    Counts per product are a partial aggregate, so they are computed exactly
    at the cost of one small shuffle; the total is a scalar subquery.
    """
    v = views(events)
    total = v.agg(F.count(F.lit(1))).scalar()
    per_product = v.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n"))
    return per_product.where(F.col("_n") >= total * F.lit(share)).select(
        "product_id", F.col("_n").cast("double").alias("views_estimate")
    )
