"""Buyers as they were known at each month end, for training models without a look ahead.

An order is exported again when it changes, so what was known of it at a cut-off
is its latest version from before. Each version counts from its own month until
the month of the next one. Versions that are never replaced are added to running
totals; the few that are replaced count only in the months they lasted.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import exact_sum, round_amount
from tillroll.operators.cleaning import normalised_orders, valid_rows

DAY = 86_400_000_000
EVENT_DAYS = 30
TOTALS = ("orders", "returned", "amount")


def _month(at: str) -> Column:
    return F.trunc(at, "month")


def _cut_off(month: str) -> Column:
    return F.add_months(month, 1).cast("timestamp")


def _months(first: Column, last: Column) -> Column:
    """All months from ``first`` to ``last``, none if they are the wrong way round."""
    return F.when(first <= last, F.sequence(first, last, F.expr("interval 1 month")))


def _versions_by_month(shop_orders: DataFrame) -> DataFrame:
    """The version of each order that stood at the end of a month, with the months it counts ``since`` and ``until``."""
    valid = valid_rows(shop_orders, "shop_orders")
    content = F.struct(*(c for c in shop_orders.columns if c != "order_id"))
    standing = valid.groupBy("order_id", _month("updated_at").alias("month")).agg(F.max_by(content, "updated_at").alias("version"))
    following = F.lead("month").over(Window.partitionBy("order_id").orderBy("month"))
    dated = normalised_orders(standing.select("order_id", "version.*")).withColumn("month", _month("updated_at"))
    return dated.withColumn("until", F.add_months(following, -1)).withColumn("since", F.greatest("month", _month("order_date"))).where(
        F.col("order_date").isNotNull()
    )


def _recent_events(events: DataFrame) -> DataFrame:
    """Events per user in the days before each month's end, if received by then."""
    own = _month("event_timestamp")
    # Thirty days can reach back over the whole of February.
    near = events.where(F.col("event_timestamp").isNotNull()).select(
        "user_id", "event_timestamp", "received_at", F.explode(F.array(own, F.add_months(own, 1))).alias("month")
    )
    end = _cut_off("month")
    within = (F.col("event_timestamp") >= end - F.expr(f"interval {EVENT_DAYS} days")) & (F.col("received_at") < end)
    return near.where(within).groupBy("month", "user_id").agg(F.count(F.lit(1)).alias("events_30d"))


def monthly_buyer_features(shop_orders: DataFrame, events: DataFrame) -> DataFrame:
    """One row per month and buyer with an order by then: their orders and recent events as known at its end.

    Takes the raw order versions and the clean events. Months run from the
    earliest export time of an order to the latest. Rows exported or received
    later never change a month. The work follows the number of result rows.
    """
    first, last = shop_orders.agg(F.min(_month("updated_at")), F.max(_month("updated_at"))).first()
    versions = _versions_by_month(shop_orders)
    measures = [
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col("order_status") == "RETURNED").alias("returned"),
        exact_sum(F.when(~F.isnan("total_amount"), F.col("total_amount"))).alias("amount"),
        F.max("order_date").alias("latest"),
    ]
    lasting = F.col("until").isNull()
    months = F.when(lasting, F.array("since")).otherwise(_months(F.col("since"), F.col("until")))
    changes = versions.select("*", lasting.alias("lasting"), F.explode(months).alias("at")).groupBy("user_id", "at", "lasting").agg(*measures)

    # One row per buyer and month of change: what is added for good, and what counts in this month alone.
    kept = lambda name, is_lasting: F.max(F.when(F.col("lasting") == is_lasting, F.col(name)))
    names = [*TOTALS, "latest"]
    by_month = changes.groupBy("user_id", "at").agg(
        *(kept(name, True).alias(f"{name}_added") for name in names), *(kept(name, False).alias(f"{name}_now") for name in names)
    )
    order = Window.partitionBy("user_id").orderBy("at")
    running = by_month.select(
        "user_id",
        "at",
        F.coalesce(F.add_months(F.lead("at").over(order), -1), F.lit(last)).alias("to"),
        *(F.sum(f"{name}_added").over(order).alias(name) for name in TOTALS),
        F.max("latest_added").over(order).alias("latest"),
        *(f"{name}_now" for name in names),
    )
    filled = running.withColumn("month", F.explode(_months(F.col("at"), F.col("to"))))
    now = lambda name: F.when(F.col("month") == F.col("at"), F.col(f"{name}_now"))
    total = lambda name: F.coalesce(F.col(name) + now(name), F.col(name), now(name))
    known = filled.select(
        "month",
        "user_id",
        total("orders").alias("orders"),
        total("returned").alias("returned_orders"),
        round_amount(total("amount")).alias("amount"),
        F.floor((F.unix_micros(_cut_off("month")) - F.unix_micros(F.greatest("latest", now("latest")))) / DAY).cast("int").alias("days_since_order"),
    ).where((F.col("orders") > 0) & F.col("month").between(F.lit(first), F.lit(last)))
    return known.join(_recent_events(events), ["month", "user_id"], "left").select(*known.columns, F.coalesce("events_30d", F.lit(0)).alias("events_30d"))
