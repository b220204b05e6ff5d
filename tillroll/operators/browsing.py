"""What shoppers looked at: the touch that preceded an order, and products with the same viewers.

The behaviour log has heavy accounts, a crawler among them, so neither join
ever brings all events or all products of one account together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import exact_sum, round_amount
from tillroll.session import spread, stored

HOUR = 3_600_000_000
#: How long before an order an event still counts as its touch.
TOUCH_LIMIT = 7 * 24 * HOUR
TOUCHES = ("view", "cart", "wishlist")

#: Accounts that viewed more products are not paired product by product.
HEAVY_VIEWER = 500


def last_touches(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Dated ``orders`` with ``touch``: the buyer's last browsing event in the week up to the order, or null.

    ``touch`` has ``at`` (microseconds), ``event_id`` and ``event_type``; of events at the same time the
    greatest id wins. Orders look among the events of their own (user, hour) first.
    Where there are none, the last touch of the latest earlier hour is taken
    from a table with one row per user and hour, however busy the hour was.
    """
    at = F.unix_micros("event_timestamp").alias("at")
    touches = events.where(F.col("event_type").isin(*TOUCHES) & F.col("event_timestamp").isNotNull()).select(
        "user_id", at, F.struct(at, "event_id", "event_type").alias("touch")
    )
    dated = orders.where(F.col("order_date").isNotNull())
    rows = touches.unionByName(
        dated.select("user_id", F.unix_micros("order_date").alias("at"), F.struct(*dated.columns).alias("order")), allowMissingColumns=True
    ).withColumn("hour", F.floor(F.col("at") / HOUR))
    latest = F.last("touch", ignorenulls=True)
    in_hour = Window.partitionBy("user_id", "hour").orderBy("at", F.col("order").isNotNull(), "touch.event_id").rowsBetween(Window.unboundedPreceding, 0)
    before = Window.partitionBy("user_id").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = rows.groupBy("user_id", "hour").agg(F.max("touch").alias("touch")).select("user_id", "hour", latest.over(before).alias("earlier"))
    found = rows.withColumn("touch", latest.over(in_hour)).where(F.col("order").isNotNull()).join(hours, ["user_id", "hour"])
    touch = F.coalesce("touch", "earlier")
    return found.select("order.*", F.when(touch["at"] >= F.col("at") - TOUCH_LIMIT, touch).alias("touch"))


def order_last_touch(orders: DataFrame, events: DataFrame) -> DataFrame:
    """Orders, amount and mean hours since the touch per month and type of the last touch."""
    touched = last_touches(orders, events)
    waited = F.unix_micros("order_date") - F.col("touch.at")
    return (
        touched.groupBy(F.trunc("order_date", "month").alias("order_month"), F.coalesce("touch.event_type", F.lit("none")).alias("touch_type"))
        .agg(
            F.count(F.lit(1)).alias("orders"),
            round_amount(exact_sum("total_amount")).alias("amount"),
            (F.sum(waited) / F.count(waited) / HOUR).alias("avg_hours"),
        )
    )


def _similarity(common: Column, a: Column, b: Column) -> Column:
    return common / (a + b - common)


def also_viewed_products(events: DataFrame, n: int = 5, least_common: int = 2, heavy: int = HEAVY_VIEWER) -> DataFrame:
    """The ``n`` products whose viewers are most like each product's own, by the share of viewers in common.

    Products of ordinary accounts are paired account by account. The few heavy
    accounts would make a pair of nearly any two products; each product carries
    the list of its heavy viewers instead, and what two lists have in common is
    added to the pair's count. Pairs that only heavy accounts make are found
    between groups of products with the same heavy viewers and as many viewers:
    all products of a group are equally similar to it, so its first ids suffice.
    Results do not depend on ``heavy``.
    """
    seen = events.where((F.col("event_type") == "view") & F.col("product_id").isNotNull())
    views = stored(seen.select("user_id", "product_id").distinct(), "product-viewers")
    busy = views.groupBy("user_id").agg(F.count(F.lit(1)).alias("products")).where(F.col("products") > heavy)
    # An account's views multiply into pairs in the task that holds them.
    marked = spread(views, "user_id").join(busy, "user_id", "left")
    products = stored(
        marked.groupBy("product_id").agg(
            F.count(F.lit(1)).alias("viewers"), F.array_sort(F.collect_list(F.when(F.col("products").isNotNull(), F.col("user_id")))).alias("heavy")
        ),
        "viewed-products",
    )

    light = marked.where(F.col("products").isNull()).select("user_id", "product_id")
    pairs = light.join(light.withColumnRenamed("product_id", "other"), "user_id").where("product_id < other")
    pairs = pairs.groupBy("product_id", "other").agg(F.count(F.lit(1)).alias("light"))
    named = lambda prefix: products.select(*(F.col(c).alias(f"{prefix}_{c}") for c in products.columns))
    pairs = pairs.join(named("a"), F.col("product_id") == F.col("a_product_id")).join(named("b"), F.col("other") == F.col("b_product_id"))
    common = F.col("light") + F.size(F.array_intersect("a_heavy", "b_heavy"))
    pairs = pairs.select("product_id", "other", common.alias("common"), _similarity(common, F.col("a_viewers"), F.col("b_viewers")).alias("similarity"))
    pairs = stored(pairs.where(F.col("common") >= least_common), "product-pairs")
    swapped = pairs.select(F.col("other").alias("product_id"), F.col("product_id").alias("other"), "common", "similarity")

    found = pairs.unionByName(swapped).unionByName(_pairs_of_heavy_viewers(products, n, least_common))
    found = found.groupBy("product_id", "other").agg(F.max("common").alias("common"), F.max("similarity").alias("similarity"))
    order = Window.partitionBy("product_id").orderBy(F.desc("similarity"), "other")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= n).select(
        "product_id", "rank", F.col("other").alias("other_product_id"), F.col("common").cast("long").alias("common_viewers"), "similarity"
    )


def _pairs_of_heavy_viewers(products: DataFrame, n: int, least_common: int) -> DataFrame:
    """Each product's best ``n`` partners by its heavy viewers alone."""
    members = products.where(F.size("heavy") >= least_common)
    place = Window.partitionBy("heavy", "viewers").orderBy("product_id")
    first = members.withColumn("place", F.row_number().over(place)).where(F.col("place") <= n + 1)
    # One product more than asked for, as a product is no partner of its own.
    groups = stored(first.groupBy("heavy", "viewers").agg(F.collect_list("product_id").alias("ids")), "viewer-groups")
    side = lambda prefix: groups.select(F.explode("heavy").alias("user_id"), *(F.col(c).alias(f"{prefix}_{c}") for c in groups.columns))
    meeting = side("a").join(side("b"), "user_id").groupBy("a_heavy", "a_viewers", "b_heavy", "b_viewers", "b_ids").agg(F.count(F.lit(1)).alias("common"))
    similarity = _similarity(F.col("common"), F.col("a_viewers"), F.col("b_viewers")).alias("similarity")
    partners = meeting.where(F.col("common") >= least_common).select("a_heavy", "a_viewers", "common", similarity, F.explode("b_ids").alias("other"))
    best = Window.partitionBy("a_heavy", "a_viewers").orderBy(F.desc("similarity"), "other")
    partners = partners.withColumn("place", F.row_number().over(best)).where(F.col("place") <= n + 1)
    same = (F.col("heavy") == F.col("a_heavy")) & (F.col("viewers") == F.col("a_viewers"))
    return members.join(partners, same).where("product_id != other").select("product_id", "other", "common", "similarity")
