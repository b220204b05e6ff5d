"""Sales analyses over the line-level fact table (order_details) and the
clean tables.

All revenue figures are exact sums of whole cents (see
``tillroll.functions.money``). Rankings inside groups use ``row_number() <=
k``, which Spark plans with a map-side ``WindowGroupLimit``: each task keeps
only its local top ``k`` per group before the shuffle, so a category that
holds most of the products never arrives whole at one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.functions import amount_cents, cents_to_amount, line_total, percent, round_amount, rounded_ratio, sum_cents, trim_spaces
from tillroll.operators.ranking import global_row_number, ntile_of_rank
from tillroll.session import ensure_checkpoint_dir


def _revenue(alias: str = "revenue") -> Column:
    return cents_to_amount(sum_cents("total_item_price")).alias(alias)


def running_monthly_revenue(monthly: DataFrame) -> DataFrame:
    """Monthly revenue with its running total and growth over the previous
    calendar month (null when that month is absent or had no revenue).

    The running total runs over the dated months only, a few dozen rows per
    year of history, so one ordered window is enough.
    """
    dated = monthly.where(F.col("order_year").isNotNull() & F.col("order_month").isNotNull()).select(
        "order_year",
        "order_month",
        "total_revenue",
        (F.col("order_year") * 12 + F.col("order_month") - 1).alias("_m"),
        amount_cents("total_revenue").alias("_c"),
    )
    previous = dated.select((F.col("_m") + 1).alias("_m"), F.col("_c").alias("_p"))
    running = Window.orderBy("_m").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    out = dated.join(previous, "_m", "left")
    growth = F.when(F.col("_p") != 0, rounded_ratio((F.col("_c") - F.col("_p")) * 100, F.col("_p")))
    return out.select(
        "order_year",
        "order_month",
        "total_revenue",
        cents_to_amount(F.sum(F.coalesce("_c", F.lit(0))).over(running)).alias("cumulative_revenue"),
        growth.alias("mom_growth_pct"),
    )


def daily_revenue_moving_average(details: DataFrame) -> DataFrame:
    """Revenue per calendar day from the first to the last sales date, days
    without sales included as 0, with the trailing seven-day mean.

    The calendar is generated from the data's own first and last date.
    """
    dated = details.where(F.col("order_date").isNotNull()).select(
        F.to_date("order_date").alias("sales_date"), "total_item_price"
    )
    daily = dated.groupBy("sales_date").agg(sum_cents("total_item_price").alias("_c"))
    bounds = daily.agg(F.min("sales_date").alias("lo"), F.max("sales_date").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("sales_date"))
    filled = calendar.join(daily, "sales_date", "left").select(
        "sales_date", F.coalesce("_c", F.lit(0)).alias("_c")
    )
    week = Window.orderBy("sales_date").rowsBetween(-6, Window.currentRow)
    return filled.select(
        "sales_date",
        cents_to_amount("_c").alias("revenue"),
        (F.avg(F.col("_c").cast("double")).over(week) / F.lit(100.0)).alias("avg_7d"),
    )


def top_products_per_category(products: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` products with the highest revenue in each category."""
    rows = products.where(F.col("category").isNotNull() & F.col("total_revenue").isNotNull())
    w = Window.partitionBy("category").orderBy(F.col("total_revenue").desc(), F.col("product_id").asc())
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("category", F.col("rank").cast("int"), "product_id", "product_name", "total_revenue")


def basket_size_distribution(details: DataFrame) -> DataFrame:
    """Number of orders per count of lines in the sales fact."""
    sizes = details.groupBy("order_id").agg(F.count(F.lit(1)).alias("lines_per_order"))
    return sizes.groupBy("lines_per_order").agg(F.count(F.lit(1)).alias("order_count"))


def order_products(details: DataFrame) -> DataFrame:
    """Distinct (order_id, product_id) pairs of the sales fact."""
    return details.select("order_id", "product_id").distinct()


def product_pair_copurchase(details: DataFrame, min_orders: int = 2) -> DataFrame:
    """Unordered pairs of different products bought in the same order, with
    the number of orders containing both; pairs below ``min_orders`` dropped.

    A pair can only reach ``min_orders`` if each product is in that many
    orders, so products below it are pruned before the products of an order
    are paired. The pairing is an equi-join on order_id; an order that holds
    many lines is split across tasks by adaptive skew-join handling, and the
    pair counts are combined map-side before their shuffle.
    """
    # The distinct (order, product) pairs are read four times below; they are
    # checkpointed once so the cleaning and joins behind them run once.
    ensure_checkpoint_dir(details.sparkSession)
    baskets = order_products(details).checkpoint(eager=True)
    frequent = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_orders)
    kept = baskets.join(frequent.select("product_id"), "product_id", "left_semi")
    # Orders left with one product make no pair; dropping them first leaves
    # the rows partitioned by order_id, so the pairing join adds no shuffle.
    paired_orders = kept.groupBy("order_id").agg(F.count(F.lit(1)).alias("_k")).where(F.col("_k") >= 2)
    kept = kept.join(paired_orders.select("order_id"), "order_id", "left_semi")
    a = kept.select("order_id", F.col("product_id").alias("product_a"))
    b = kept.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    counted = pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders_together"))
    return counted.where(F.col("orders_together") >= min_orders)


def sales_rollup(details: DataFrame) -> DataFrame:
    """Revenue and lines by (year, category), by year, and overall.

    One ``rollup`` computes all three levels in a single aggregation; the
    grouping id tells a subtotal row from a group whose key is null.
    """
    agg = details.rollup("order_year", "category").agg(
        sum_cents("total_item_price").alias("_c"),
        F.count(F.lit(1)).alias("lines"),
        F.grouping_id().alias("_g"),
    )
    level = F.when(F.col("_g") == 0, "year_category").when(F.col("_g") == 1, "year").otherwise("all")
    return agg.select(
        level.alias("level"), "order_year", "category", cents_to_amount("_c").alias("revenue"), "lines"
    )


def gender_category_mix(details: DataFrame) -> DataFrame:
    """Revenue per (gender, category) and its share of the gender's revenue.

    Shares are computed over the aggregated rows, partitioned by gender, so
    each window holds one gender's categories.
    """
    agg = details.groupBy("gender", "category").agg(sum_cents("total_item_price").alias("_c"))
    gender_total = F.sum(F.coalesce("_c", F.lit(0))).over(Window.partitionBy("gender"))
    return agg.select(
        "gender",
        "category",
        cents_to_amount("_c").alias("revenue"),
        percent(F.coalesce("_c", F.lit(0)), gender_total).alias("pct_of_gender"),
    )


# Unit-price bands: (label, lower bound inclusive); each band ends where the
# next begins, and prices below the first bound are 'negative'.
PRICE_BANDS = (("0-10", 0), ("10-25", 10), ("25-50", 25), ("50-100", 50), ("100-250", 100), ("250+", 250))


def price_band(price) -> Column:
    """Band label of a unit price; null for a null price."""
    p = F.col(price) if isinstance(price, str) else price
    expr = F.when(p < PRICE_BANDS[0][1], "negative")
    for (label, _lo), (_next, hi) in zip(PRICE_BANDS, PRICE_BANDS[1:]):
        expr = expr.when(p < hi, label)
    return expr.when(p >= PRICE_BANDS[-1][1], PRICE_BANDS[-1][0])


def price_band_sales(details: DataFrame) -> DataFrame:
    """Lines, units and revenue per unit-price band."""
    banded = details.withColumn("price_band", price_band("item_price"))
    agg = banded.groupBy("price_band").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("quantity").cast("long").alias("units"),
        sum_cents("total_item_price").alias("_c"),
    )
    return agg.select("price_band", "lines", "units", cents_to_amount("_c").alias("revenue"))


def daily_category_sales(details: DataFrame) -> DataFrame:
    """Revenue, units, lines and distinct orders per calendar day and category."""
    dated = details.where(F.col("order_date").isNotNull()).withColumn("sales_date", F.to_date("order_date"))
    agg = dated.groupBy("sales_date", "category").agg(
        sum_cents("total_item_price").alias("_c"),
        F.sum("quantity").cast("long").alias("units"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_id").alias("distinct_orders"),
    )
    return agg.select("sales_date", "category", cents_to_amount("_c").alias("revenue"), "units", "lines", "distinct_orders")


def revenue_by_status_month(details: DataFrame) -> DataFrame:
    """Revenue, lines and distinct orders per month and order status."""
    agg = details.groupBy("order_year", "order_month", "order_status").agg(
        sum_cents("total_item_price").alias("_c"),
        F.count(F.lit(1)).alias("lines"),
        F.countDistinct("order_id").alias("distinct_orders"),
    )
    return agg.select(
        "order_year", "order_month", "order_status", cents_to_amount("_c").alias("revenue"), "lines", "distinct_orders"
    )


def return_rate_by_category(details: DataFrame) -> DataFrame:
    """Share of sold lines per category whose order was returned or cancelled."""
    agg = details.groupBy("category").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("order_status") == "RETURNED", 1)).alias("returned_lines"),
        F.count(F.when(F.col("order_status") == "CANCELLED", 1)).alias("cancelled_lines"),
    )
    return agg.select(
        "category",
        "lines",
        "returned_lines",
        "cancelled_lines",
        (F.col("returned_lines") / F.col("lines")).alias("return_rate"),
        (F.col("cancelled_lines") / F.col("lines")).alias("cancel_rate"),
    )


def order_total_reconciliation(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Orders whose header amount differs from the sum of their line totals by
    at least half a cent. Lines count whatever their product or buyer.
    """
    lines = items.groupBy("order_id").agg(
        F.sum(amount_cents(line_total("quantity", "item_price"))).alias("_c")
    )
    joined = orders.select("order_id", "total_amount").join(lines, "order_id", "inner")
    header = F.col("total_amount").cast("decimal(28,6)")
    lines_total = (F.col("_c").cast("decimal(38,0)") / F.lit(100)).cast("decimal(28,2)")
    difference = header - lines_total
    return joined.where(
        F.col("total_amount").isNotNull() & F.col("_c").isNotNull() & (F.abs(difference) >= F.lit(0.005))
    ).select(
        "order_id",
        F.col("total_amount").alias("header_amount"),
        cents_to_amount("_c").alias("lines_total"),
        F.round(difference, 2).cast("double").alias("difference"),
    )


def orphan_lines_report(items: DataFrame, orders: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """Clean lines lost in the sales joins, by the first reason each fails:
    unknown order, then unknown product, then unknown or missing buyer.
    """
    def marker(df: DataFrame, key: str, flag: str) -> DataFrame:
        return df.select(key).distinct().withColumn(flag, F.lit(True))

    flagged = (
        items.join(marker(orders, "order_id", "_o"), "order_id", "left")
        .join(marker(products, "product_id", "_p"), "product_id", "left")
        .join(marker(users, "user_id", "_u"), "user_id", "left")
    )
    reason = (
        F.when(F.col("_o").isNull(), "unknown_order")
        .when(F.col("_p").isNull(), "unknown_product")
        .when(F.col("_u").isNull(), "unknown_user")
    )
    lost = flagged.withColumn("reason", reason).where(F.col("reason").isNotNull())
    agg = lost.groupBy("reason").agg(
        F.count(F.lit(1)).alias("line_count"),
        F.sum(amount_cents(line_total("quantity", "item_price"))).alias("_c"),
    )
    return agg.select("reason", "line_count", cents_to_amount("_c").alias("lost_revenue"))


def products_never_sold(products: DataFrame, details: DataFrame) -> DataFrame:
    """Catalogue products with no line in the sales fact."""
    sold = details.select("product_id")
    return products.join(sold, "product_id", "left_anti").select("product_id", "product_name", "category", "price")


def shoppers_without_orders(users: DataFrame, orders: DataFrame) -> DataFrame:
    """Clean shoppers who are the buyer of no clean order header."""
    return users.join(orders.select("user_id"), "user_id", "left_anti").select("user_id", "name", "email", "city")


def customer_order_history(details: DataFrame) -> DataFrame:
    """Per buyer: first and last order time, distinct orders, lines and spend."""
    agg = details.groupBy("user_id").agg(
        F.min("order_date").alias("first_order_at"),
        F.max("order_date").alias("last_order_at"),
        F.countDistinct("order_id").alias("distinct_orders"),
        F.count(F.lit(1)).alias("lines"),
        sum_cents("total_item_price").alias("_c"),
    )
    return agg.select(
        "user_id", "first_order_at", "last_order_at", "distinct_orders", "lines", cents_to_amount("_c").alias("total_spent")
    )


def cohort_retention(orders: DataFrame) -> DataFrame:
    """Buyers per first-order month, and how many of them order in each later month."""
    dated = orders.where(F.col("order_date").isNotNull()).select(
        "user_id", F.trunc(F.to_date("order_date"), "month").alias("order_month")
    ).distinct()
    cohorts = dated.groupBy("user_id").agg(F.min("order_month").alias("cohort_month"))
    active = dated.join(cohorts, "user_id")
    months_since = (
        (F.year("order_month") - F.year("cohort_month")) * 12 + F.month("order_month") - F.month("cohort_month")
    ).cast("int")
    counts = active.groupBy("cohort_month", months_since.alias("months_since")).agg(
        F.countDistinct("user_id").alias("active_buyers")
    )
    sizes = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("cohort_size"))
    return counts.join(sizes, "cohort_month").select("cohort_month", "months_since", "active_buyers", "cohort_size")


# Reference date for recency: the day after the last day of trading.
RFM_AS_OF = "2025-01-01"


def rfm_scores(history: DataFrame, as_of: str = RFM_AS_OF, groups: int = 5) -> DataFrame:
    """Recency, frequency and monetary scores 1..``groups`` per buyer.

    For each measure, buyers are ranked best first (ties by user_id) and cut
    into ``groups`` groups whose sizes differ by at most one, larger groups
    first; the best group scores ``groups``. Ranks are computed with a
    distributed global row number rather than one unpartitioned window.
    The per-buyer measures are checkpointed once, so the count and the three
    rankings read them instead of recomputing the order history four times.
    """
    ensure_checkpoint_dir(history.sparkSession)
    base = history.where(F.col("last_order_at").isNotNull() & F.col("total_spent").isNotNull()).select(
        "user_id",
        F.datediff(F.lit(as_of).cast("date"), F.to_date("last_order_at")).cast("int").alias("recency_days"),
        F.col("distinct_orders").alias("frequency"),
        F.col("total_spent").alias("monetary"),
    ).checkpoint(eager=True)
    total = base.agg(F.count(F.lit(1))).scalar()
    orders = {
        "r_score": [F.col("recency_days").asc(), F.col("user_id").asc()],
        "f_score": [F.col("frequency").desc(), F.col("user_id").asc()],
        "m_score": [F.col("monetary").desc(), F.col("user_id").asc()],
    }
    out = base
    for score, order in orders.items():
        ranked = global_row_number(base, order, "_r")
        scored = ranked.select("user_id", (F.lit(groups + 1) - ntile_of_rank("_r", total, groups)).cast("int").alias(score))
        out = out.join(scored, "user_id")
    return out.select("user_id", "recency_days", "frequency", "monetary", "r_score", "f_score", "m_score")


# Order versions are paired inside buckets of this width per order first.
VERSION_BUCKET_MICROS = 24 * 3600 * 1_000_000


def order_status_transitions(shop_orders: DataFrame, bucket_micros: int = VERSION_BUCKET_MICROS) -> DataFrame:
    """Moves between statuses across each order's exported versions.

    Exact repeats count once; consecutive versions (by updated_at) whose
    normalised statuses differ make one transition, timed in hours.

    One order may be exported very many times, so its versions are not
    sorted in one task: consecutive versions are paired inside (order, day)
    buckets, and the pair across each bucket edge joins the last version of
    one bucket to the first of the next, found from one summary row per
    bucket with a partial aggregate.
    """
    versions = shop_orders.where(F.col("order_id").isNotNull()).select(
        "order_id",
        F.unix_micros("updated_at").alias("_t"),
        F.upper(F.trim(F.col("order_status"), F.lit(" "))).alias("status"),
    ).distinct().withColumn("_b", F.floor(F.col("_t") / F.lit(bucket_micros)))
    inside = Window.partitionBy("order_id", "_b").orderBy("_t")
    within = versions.select(
        F.lag("status").over(inside).alias("from_status"),
        F.col("status").alias("to_status"),
        F.lag("_t").over(inside).alias("_prev"),
        "_t",
    ).where(F.col("_prev").isNotNull())
    edges = versions.groupBy("order_id", "_b").agg(
        F.min("_t").alias("_first_t"),
        F.min_by("status", "_t").alias("_first_status"),
        F.max("_t").alias("_last_t"),
        F.max_by("status", "_t").alias("_last_status"),
    )
    along = Window.partitionBy("order_id").orderBy("_b")
    across = edges.select(
        F.lag("_last_status").over(along).alias("from_status"),
        F.col("_first_status").alias("to_status"),
        F.lag("_last_t").over(along).alias("_prev"),
        F.col("_first_t").alias("_t"),
    ).where(F.col("_prev").isNotNull())
    paired = within.unionByName(across).where(~F.col("from_status").eqNullSafe(F.col("to_status")))
    hours = (F.col("_t") - F.col("_prev")) / F.lit(3600.0 * 1_000_000)
    return paired.groupBy("from_status", "to_status").agg(
        F.count(F.lit(1)).alias("transitions"), F.avg(hours).alias("avg_hours")
    )


# Relative distance from the catalogue price beyond which a line is flagged.
PRICE_DEVIATION = 0.6


def price_anomaly_lines(details: DataFrame, threshold: float = PRICE_DEVIATION) -> DataFrame:
    """Sold lines whose unit price deviates from the catalogue price by more
    than ``threshold`` of it."""
    deviation = F.try_divide(F.col("item_price") - F.col("price"), F.col("price"))
    rows = details.where(F.col("item_price").isNotNull() & (F.col("price") > 0)).withColumn("deviation", deviation)
    return rows.where(F.abs("deviation") > threshold).select(
        "order_item_id", "order_id", "product_id", "item_price", "price", "deviation"
    )


def repeat_purchase_intervals(details: DataFrame) -> DataFrame:
    """Days between a buyer's consecutive orders, per category of the later one.

    Only the first order of a day can follow one of an earlier day, all others
    have an interval of 0. So the window runs over a buyer's days, whose number
    is bounded by the calendar however many lines the buyer has.
    """
    lines = details.where(F.col("order_date").isNotNull()).select(
        "user_id", F.to_date("order_date").alias("day"), F.struct("order_date", "order_id").alias("placed"), "category"
    )
    by_day = Window.partitionBy("user_id").orderBy("day")
    days = lines.groupBy("user_id", "day").agg(F.min("placed").alias("first")).withColumn("previous", F.lag("day").over(by_day))
    gap = F.when(F.col("placed") == F.col("first"), F.datediff("day", "previous")).otherwise(0)
    counted = (
        lines.distinct().join(days, ["user_id", "day"]).select("category", gap.alias("days"))
        .where(F.col("days").isNotNull()).groupBy("category", "days").agg(F.count(F.lit(1)).alias("n"))
    )
    return counted.groupBy("category").agg(
        F.sum("n").alias("intervals"),
        (F.sum(F.col("days") * F.col("n")) / F.sum("n")).alias("avg_days"),
        F.percentile("days", F.lit(0.5), F.col("n")).alias("median_days"),
    )


def category_affinity_lift(details: DataFrame) -> DataFrame:
    """Support, confidence and lift of every two categories bought in one order.

    Orders with the same set of categories are counted together first, so
    pairs are made per distinct set and never per order.
    """
    ensure_checkpoint_dir(details.sparkSession)
    baskets = details.groupBy("order_id").agg(F.array_sort(F.collect_set("category")).alias("categories"))
    baskets = baskets.groupBy("categories").agg(F.count(F.lit(1)).alias("n")).checkpoint(eager=True)
    total = baskets.agg(F.sum("n")).scalar()
    pairs = baskets.select("n", "categories", F.explode("categories").alias("category_a")).select(
        "n", "category_a", F.explode("categories").alias("category_b")
    )
    together = pairs.groupBy("category_a", "category_b").agg(F.sum("n").alias("orders_together"))
    single = together.where(F.col("category_a") == F.col("category_b"))
    with_a = single.select("category_a", F.col("orders_together").alias("n_a"))
    with_b = single.select("category_b", F.col("orders_together").alias("n_b"))
    confidence = F.col("orders_together") / F.col("n_a")
    return together.where(F.col("category_a") != F.col("category_b")).join(with_a, "category_a").join(with_b, "category_b").select(
        "category_a",
        "category_b",
        "orders_together",
        (F.col("orders_together") / total).alias("support"),
        confidence.alias("confidence"),
        # The same for either order of the two, to the last bit.
        (F.col("orders_together").cast("double") * total / (F.col("n_a").cast("double") * F.col("n_b"))).alias("lift"),
    )


def order_backlog_by_month(shop_orders: DataFrame) -> DataFrame:
    """Orders and their amount per status as they stood at the end of each month.

    Each order's last version of a month enters its status then and leaves it
    with the order's next one. Summing these moves over the months gives the
    standing orders without repeating an order for every month it stood.
    """
    versions = shop_orders.where("order_id IS NOT NULL AND user_id IS NOT NULL").select(
        "order_id", "updated_at", F.trunc("updated_at", "month").alias("month"),
        F.struct(F.upper(trim_spaces("order_status")).alias("order_status"), F.col("total_amount").cast("decimal(28,6)").alias("amount")).alias("state"),
    )
    last_month = versions.agg(F.max("month")).scalar()
    standing = versions.groupBy("order_id", "month").agg(F.max_by("state", "updated_at").alias("state"))
    until = F.lead("month").over(Window.partitionBy("order_id").orderBy("month"))
    entered = F.struct(F.col("month"), F.lit(1).alias("move"))
    left = F.struct(F.col("until").alias("month"), F.lit(-1).alias("move"))
    moves = standing.withColumn("until", until).select("state.*", F.inline(F.array(entered, left))).where(F.col("month").isNotNull())
    changes = moves.groupBy("order_status", "month").agg(
        F.sum("move").alias("orders"),
        F.sum(F.when(F.col("amount").isNotNull(), F.col("move")).otherwise(0)).alias("priced"),
        F.sum(F.coalesce(F.col("amount") * F.col("move"), F.lit(0))).alias("amount"),
    )
    by_month = Window.partitionBy("order_status").orderBy("month")
    so_far = by_month.rowsBetween(Window.unboundedPreceding, 0)
    next_change = F.coalesce(F.lead("month").over(by_month), F.add_months(last_month, 1))
    totals = changes.select(
        "order_status", "month", next_change.alias("next"), *(F.sum(c).over(so_far).alias(c) for c in ("orders", "priced", "amount"))
    )
    return totals.where(F.col("orders") > 0).select(
        F.explode(F.sequence("month", F.add_months("next", -1), F.expr("INTERVAL 1 MONTH"))).alias("month"),
        "order_status",
        "orders",
        F.when(F.col("priced") > 0, round_amount("amount")).alias("amount"),
    )
