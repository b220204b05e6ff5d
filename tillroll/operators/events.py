"""Behaviour-log analyses over clean events (events_clean).

The log has heavy accounts (a crawler makes about a tenth of all events),
so per-user logic avoids holding a user's whole history in one task:
funnels use aggregates joined back to events, sessions are cut in
(user, hour) buckets and stitched across bucket edges, and the cart check
works on (user, day) buckets of cart and purchase events only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import percent
from tillroll.session import spread

MICROS_PER_SECOND = 1_000_000
DAY_MICROS = 24 * 3600 * MICROS_PER_SECOND
# Inactivity that ends a session: strictly more than thirty minutes.
SESSION_GAP_MICROS = 30 * 60 * MICROS_PER_SECOND
# Sessions are first cut inside buckets of this width per user.
SESSION_BUCKET_MICROS = 3600 * MICROS_PER_SECOND


def timed(events: DataFrame) -> DataFrame:
    """Events with a known event time."""
    return events.where(F.col("event_timestamp").isNotNull())


def user_stage_funnel(events: DataFrame) -> DataFrame:
    """Users reaching view, then cart at or after their first view, then
    purchase at or after that first qualifying cart.

    The first view per user is an aggregate joined back to the user's cart
    and purchase events; the second aggregate finds the first qualifying
    cart and the latest purchase, and a purchase qualifies iff the latest
    one is not before that cart.
    """
    ev = timed(events)
    first_view = ev.where(F.col("event_type") == "view").groupBy("user_id").agg(
        F.min("event_timestamp").alias("_fv")
    )
    later = ev.where(F.col("event_type").isin("cart", "purchase")).join(first_view, "user_id")
    per_user = later.groupBy("user_id").agg(
        F.min(F.when((F.col("event_type") == "cart") & (F.col("event_timestamp") >= F.col("_fv")), F.col("event_timestamp"))).alias("_fc"),
        F.max(F.when(F.col("event_type") == "purchase", F.col("event_timestamp"))).alias("_lp"),
    )
    viewers = first_view.agg(F.count(F.lit(1)).alias("v"))
    reached = per_user.agg(
        F.count("_fc").alias("c"),
        F.count(F.when(F.col("_lp") >= F.col("_fc"), 1)).alias("p"),
    )
    parts = viewers.select(F.lit(1).alias("step"), F.lit("view").alias("stage"), F.col("v").alias("users")).unionByName(
        reached.select(F.lit(2).alias("step"), F.lit("cart").alias("stage"), F.col("c").alias("users"))
    ).unionByName(reached.select(F.lit(3).alias("step"), F.lit("purchase").alias("stage"), F.col("p").alias("users")))
    return parts.select(F.col("step").cast("int"), "stage", F.col("users").cast("long"))


def event_sessions(events: DataFrame, bucket_micros: int = SESSION_BUCKET_MICROS) -> DataFrame:
    """Sessions per user: runs of events with no gap above thirty minutes.

    A single account can hold a large share of the log, so sessions are not
    cut over a user's whole event history in one task. They are first cut
    inside (user, hour) buckets, which spreads a heavy account over many
    tasks. A new piece needs more than thirty minutes of quiet, so a bucket
    holds at most a few pieces however many events it has: the per-user
    pass that joins pieces across bucket edges and numbers the sessions sees
    a number of rows bounded by the user's time span, not by event volume.
    """
    ev = timed(events).select(
        "user_id",
        F.unix_micros("event_timestamp").alias("_t"),
        F.when(F.col("event_type") == "view", 1).otherwise(0).alias("_v"),
    ).withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_micros)))
    inside = Window.partitionBy("user_id", "_b").orderBy("_t")
    starts = F.coalesce((F.col("_t") - F.lag("_t").over(inside)) > F.lit(SESSION_GAP_MICROS), F.lit(True))
    flagged = ev.withColumn("_new", starts.cast("int"))
    numbered = flagged.withColumn("_j", F.sum("_new").over(inside.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    pieces = numbered.groupBy("user_id", "_b", "_j").agg(
        F.min("_t").alias("_s"), F.max("_t").alias("_e"), F.count(F.lit(1)).alias("_n"), F.sum("_v").alias("_views")
    )
    pieces = spread(pieces, "user_id")
    along = Window.partitionBy("user_id").orderBy("_s")
    opens = F.coalesce((F.col("_s") - F.lag("_e").over(along)) > F.lit(SESSION_GAP_MICROS), F.lit(True))
    indexed = pieces.withColumn("_open", opens.cast("int")).withColumn(
        "session_index", F.sum("_open").over(along.rowsBetween(Window.unboundedPreceding, Window.currentRow)).cast("int")
    )
    return indexed.groupBy("user_id", "session_index").agg(
        F.timestamp_micros(F.min("_s")).alias("session_start"),
        F.timestamp_micros(F.max("_e")).alias("session_end"),
        F.sum("_n").cast("long").alias("event_count"),
        F.sum("_views").cast("long").alias("views"),
    )


def session_daily_summary(sessions: DataFrame) -> DataFrame:
    """Sessions, users, mean events and mean duration per session start date."""
    duration = (F.unix_micros("session_end") - F.unix_micros("session_start")) / F.lit(float(MICROS_PER_SECOND))
    return sessions.groupBy(F.to_date("session_start").alias("session_date")).agg(
        F.count(F.lit(1)).alias("sessions"),
        F.countDistinct("user_id").alias("users"),
        F.avg("event_count").alias("avg_events"),
        F.avg(duration).alias("avg_duration_seconds"),
    )


def hourly_event_activity(events: DataFrame) -> DataFrame:
    """Events and distinct users per (UTC hour of day, event type)."""
    return timed(events).groupBy(F.hour("event_timestamp").alias("hour_of_day"), "event_type").agg(
        F.count(F.lit(1)).alias("event_count"), F.countDistinct("user_id").alias("users")
    )


def top_event_users(events: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most active users with their share of all events and of views."""
    total = events.agg(F.count(F.lit(1))).scalar()
    per_user = events.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("event_count"), F.count(F.when(F.col("event_type") == "view", 1)).alias("_views")
    )
    order = [F.col("event_count").desc(), F.col("user_id").asc()]
    top = per_user.orderBy(*order).limit(n)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select(
        "rank",
        "user_id",
        "event_count",
        percent("event_count", total).alias("share_pct"),
        percent("_views", "event_count").alias("view_pct"),
    )


def product_view_purchase_rates(events: DataFrame) -> DataFrame:
    """Views, cart adds and purchases per product, with the view-to-purchase rate."""
    agg = events.where(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.when(F.col("event_type") == "view", 1)).alias("views"),
        F.count(F.when(F.col("event_type") == "cart", 1)).alias("carts"),
        F.count(F.when(F.col("event_type") == "purchase", 1)).alias("purchases"),
    )
    return agg.withColumn("view_to_purchase_pct", percent("purchases", "views"))


def late_event_report(events: DataFrame) -> DataFrame:
    """Per event date: events, events received more than an hour late, and
    the longest delay in whole seconds.
    """
    delay = F.unix_micros("received_at") - F.unix_micros("event_timestamp")
    ev = timed(events).withColumn("_d", delay)
    return ev.groupBy(F.to_date("event_timestamp").alias("event_date")).agg(
        F.count(F.lit(1)).alias("events"),
        F.count(F.when(F.col("_d") > 3600 * MICROS_PER_SECOND, 1)).alias("late_events"),
        F.floor(F.max("_d") / F.lit(MICROS_PER_SECOND)).cast("long").alias("max_delay_seconds"),
    )


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Cart events per day, and how many had no purchase by the same user
    from the cart's time to 24 hours later, both ends included.

    Only cart and purchase events take part. Each cart is looked at within
    the bucket of its user and UTC day; every purchase is placed in its own
    day's bucket and in the previous day's, so the bucket holds every
    purchase that can follow a cart of that day within 24 hours, and no
    bucket grows beyond two days of one user's carts and purchases.
    """
    ev = timed(events).where(F.col("event_type").isin("cart", "purchase")).select(
        "user_id", "event_type", F.unix_micros("event_timestamp").alias("_t")
    )
    day = F.floor(F.col("_t") / F.lit(DAY_MICROS))
    carts = ev.where(F.col("event_type") == "cart").select("user_id", "_t", day.alias("_b"), F.lit(1).alias("_cart"))
    buys = ev.where(F.col("event_type") == "purchase").select(
        "user_id", "_t", F.explode(F.array(day, day - 1)).alias("_b"), F.lit(0).alias("_cart")
    )
    both = carts.unionByName(buys)
    ahead = Window.partitionBy("user_id", "_b").orderBy("_t").rangeBetween(0, DAY_MICROS)
    checked = both.withColumn("_buys", F.sum(1 - F.col("_cart")).over(ahead)).where(F.col("_cart") == 1)
    return checked.groupBy(F.to_date(F.timestamp_micros("_t")).alias("cart_date")).agg(
        F.count(F.lit(1)).alias("carts"), F.count(F.when(F.col("_buys") == 0, 1)).alias("abandoned")
    )
