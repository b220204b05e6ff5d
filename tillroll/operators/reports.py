"""Dashboard tables derived from the published marts.

Every report reads marts only. Marts are already aggregated, so the window
functions here run over a handful of rows (statuses, funnel stages,
categories, or the at most ``n`` rows that survive a top-``n``). Top-``n``
reports sort with a limit first, which Spark plans as a distributed
``TakeOrderedAndProject``, and only then number the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import (
    amount_cents,
    capitalize_first,
    cents_to_amount,
    format_amount,
    month_label,
    percent,
    rounded_ratio,
    stage_order,
)


def _ranked(df: DataFrame, order: list[Column], n: int | None = None) -> DataFrame:
    """``df`` ordered by ``order`` (at most ``n`` rows) with rank 1, 2, 3..."""
    if n is not None:
        df = df.orderBy(*order).limit(n)
    return df.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def kpi_summary(monthly: DataFrame, customers: DataFrame) -> DataFrame:
    """One row: total revenue, total lines, buyers and mean value per line.

    Revenue and lines add up every month, including the month-less group.
    The mean divides by all lines, also those whose total is null, and is 0
    when there are no lines. The two marts are combined with one union and
    one aggregate, so no join is needed.
    """
    parts = monthly.select(
        amount_cents("total_revenue").alias("c"),
        F.col("total_orders").alias("n"),
        F.lit(0).cast("long").alias("k"),
    ).unionByName(customers.select(F.lit(None).cast("long").alias("c"), F.lit(0).cast("long").alias("n"), F.lit(1).cast("long").alias("k")))
    agg = parts.agg(
        F.coalesce(F.sum("c"), F.lit(0).cast("long")).alias("c"),
        F.coalesce(F.sum("n"), F.lit(0).cast("long")).alias("n"),
        F.coalesce(F.sum("k"), F.lit(0).cast("long")).alias("k"),
    )
    return agg.select(
        cents_to_amount("c").alias("total_revenue"),
        F.col("n").alias("total_orders"),
        F.col("k").alias("total_customers"),
        F.when(F.col("n") > 0, rounded_ratio("c", F.col("n") * F.lit(100), 2)).otherwise(F.lit(0.0)).alias(
            "avg_order_value"
        ),
    )


def kpi_cards(summary: DataFrame) -> DataFrame:
    """The four headline figures as display strings with thousands separators."""
    return summary.select(
        format_amount("total_revenue", 0, "$").alias("total_revenue"),
        format_amount("total_orders", 0).alias("total_orders"),
        format_amount("total_customers", 0).alias("total_customers"),
        format_amount("avg_order_value", 2, "$").alias("avg_order_value"),
    )


def monthly_trend(monthly: DataFrame) -> DataFrame:
    """Revenue per month with a 'YYYY-MM' label, oldest first, month-less group last."""
    return monthly.select(
        "order_year",
        "order_month",
        month_label("order_year", "order_month").alias("month_label"),
        "total_revenue",
    ).orderBy(F.col("order_year").asc_nulls_last(), F.col("order_month").asc_nulls_last())


def category_ranking(categories: DataFrame) -> DataFrame:
    """Every category ranked by revenue, rank 1 the highest; no limit."""
    order = [F.col("total_revenue").desc_nulls_last(), F.col("category").asc_nulls_last()]
    return _ranked(categories, order).select("rank", "category", "total_revenue").orderBy("rank")


def order_status_share(status: DataFrame) -> DataFrame:
    """Each status's share of all clean orders, in percent, rounded to 2 places."""
    total = F.sum("order_count").over(Window.partitionBy())
    return status.select("order_status", "order_count", percent("order_count", total).alias("pct_of_orders"))


def best_products(products: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products with the highest revenue, ties by product_id."""
    order = [F.col("total_revenue").desc_nulls_last(), F.col("product_id").asc_nulls_last()]
    return _ranked(products, order, n).select("rank", "product_id", "product_name", "category", "total_revenue")


def best_cities(cities: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` buyer cities with the highest revenue, ties by city, null city last."""
    order = [F.col("total_revenue").desc_nulls_last(), F.col("city").asc_nulls_last()]
    return _ranked(cities, order, n).select("rank", "city", "total_revenue")


# Display labels of the top-customer table.
CUSTOMER_LABELS = {
    "name": "Name",
    "email": "Email",
    "gender": "Gender",
    "city": "City",
    "total_spent": "Total Spent ($)",
    "total_orders": "Orders",
    "avg_order_value": "Avg Order ($)",
}


def customer_display(customers: DataFrame) -> DataFrame:
    """The seven customer columns under their display labels."""
    return customers.select(*[F.col(c).alias(label) for c, label in CUSTOMER_LABELS.items()])


def best_customers(customers: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` biggest spenders, ranked, under display labels."""
    order = [F.col("total_spent").desc_nulls_last(), F.col("user_id").asc_nulls_last()]
    ranked = _ranked(customers, order, n)
    return ranked.select("rank", *[F.col(c).alias(label) for c, label in CUSTOMER_LABELS.items()])


def funnel_conversion(funnel: DataFrame) -> DataFrame:
    """Event types in funnel order, each count as a percentage of the first stage.

    The first stage is the row with the lowest stage number, ties broken by
    type with null last; percentages may exceed 100.
    """
    order = [F.col("sort_order").asc(), F.col("event_type").asc_nulls_last()]
    staged = funnel.select(
        stage_order("event_type").alias("sort_order"),
        "event_type",
        capitalize_first("event_type").alias("stage_label"),
        "event_count",
    )
    whole = Window.orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    first = F.first("event_count").over(whole)
    return staged.withColumn("pct_of_initial", percent("event_count", first)).orderBy(*order)


def dataset_status(marts: dict[str, DataFrame]) -> DataFrame:
    """Row count and non-empty flag per mart, and whether every mart is empty."""
    counts = None
    for name, df in marts.items():
        one = df.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(name).alias("dataset"), "row_count")
        counts = one if counts is None else counts.unionByName(one)
    flagged = counts.withColumn("has_rows", F.col("row_count") > 0)
    return flagged.withColumn("all_empty", ~F.max("has_rows").over(Window.partitionBy()))
