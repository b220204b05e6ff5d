"""Analysis jobs over the raw exports in ``source``: sales, behaviour,
reviews, approximate counts, frequent sets and identities.

Each function takes a session and the folder holding the six raw exports
and returns a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillroll.operators import approx, browsing, buyer_history, events, identity, itemsets, learning, reviews, sales
from tillroll.plans.shop import ShopTables


# Sales.


def running_monthly_revenue(spark: SparkSession, source: str) -> DataFrame:
    """Monthly revenue with running total and month-over-month growth."""
    return sales.running_monthly_revenue(ShopTables(spark, source).monthly_sales)


def daily_revenue_moving_average(spark: SparkSession, source: str) -> DataFrame:
    """Daily revenue over a continuous calendar with a trailing 7-day mean."""
    return sales.daily_revenue_moving_average(ShopTables(spark, source).details)


def top_products_per_category(spark: SparkSession, source: str) -> DataFrame:
    """The three best-selling products of each category."""
    return sales.top_products_per_category(ShopTables(spark, source).top_products, 3)


def basket_size_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Orders per number of lines."""
    return sales.basket_size_distribution(ShopTables(spark, source).details)


def product_pair_copurchase(spark: SparkSession, source: str) -> DataFrame:
    """Product pairs bought together in at least two orders."""
    return sales.product_pair_copurchase(ShopTables(spark, source).details, 2)


def sales_rollup(spark: SparkSession, source: str) -> DataFrame:
    """Revenue by year and category with year subtotals and a grand total."""
    return sales.sales_rollup(ShopTables(spark, source).details)


def gender_category_mix(spark: SparkSession, source: str) -> DataFrame:
    """Revenue by buyer gender and category with the category share per gender."""
    return sales.gender_category_mix(ShopTables(spark, source).details)


def price_band_sales(spark: SparkSession, source: str) -> DataFrame:
    """Lines, units and revenue per unit-price band."""
    return sales.price_band_sales(ShopTables(spark, source).details)


def daily_category_sales(spark: SparkSession, source: str) -> DataFrame:
    """Revenue, units, lines and distinct orders per day and category."""
    return sales.daily_category_sales(ShopTables(spark, source).details)


def revenue_by_status_month(spark: SparkSession, source: str) -> DataFrame:
    """Revenue, lines and distinct orders per month and order status."""
    return sales.revenue_by_status_month(ShopTables(spark, source).details)


def return_rate_by_category(spark: SparkSession, source: str) -> DataFrame:
    """Share of sold lines per category in returned or cancelled orders."""
    return sales.return_rate_by_category(ShopTables(spark, source).details)


def order_total_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Orders whose header amount disagrees with their line totals."""
    shop = ShopTables(spark, source)
    return sales.order_total_reconciliation(shop.orders, shop.items)


def orphan_lines_report(spark: SparkSession, source: str) -> DataFrame:
    """Clean lines lost in the sales joins, by first failing reason."""
    shop = ShopTables(spark, source)
    return sales.orphan_lines_report(shop.items, shop.orders, shop.products, shop.users)


def products_never_sold(spark: SparkSession, source: str) -> DataFrame:
    """Catalogue products without a line in the sales fact."""
    shop = ShopTables(spark, source)
    return sales.products_never_sold(shop.products, shop.details)


def shoppers_without_orders(spark: SparkSession, source: str) -> DataFrame:
    """Clean shoppers who never placed an order header."""
    shop = ShopTables(spark, source)
    return sales.shoppers_without_orders(shop.users, shop.orders)


def customer_order_history(spark: SparkSession, source: str) -> DataFrame:
    """Per buyer: first and last order, distinct orders, lines and spend."""
    return sales.customer_order_history(ShopTables(spark, source).details)


def repeat_purchase_intervals(spark: SparkSession, source: str) -> DataFrame:
    """Days between buyers' consecutive orders, per category of the later order."""
    return sales.repeat_purchase_intervals(ShopTables(spark, source).details)


def category_affinity_lift(spark: SparkSession, source: str) -> DataFrame:
    """How much likelier two categories are bought in one order than by chance."""
    return sales.category_affinity_lift(ShopTables(spark, source).details)


def order_backlog_by_month(spark: SparkSession, source: str) -> DataFrame:
    """Orders in each status at the end of every month, as known then."""
    return sales.order_backlog_by_month(ShopTables(spark, source).raw("shop_orders"))


def cohort_retention(spark: SparkSession, source: str) -> DataFrame:
    """Buyers per first-order month and their activity in later months."""
    return sales.cohort_retention(ShopTables(spark, source).orders)


def rfm_scores(spark: SparkSession, source: str) -> DataFrame:
    """Recency, frequency and monetary scores 1 to 5 per buyer."""
    return sales.rfm_scores(sales.customer_order_history(ShopTables(spark, source).details))


# Behaviour log.


def user_stage_funnel(spark: SparkSession, source: str) -> DataFrame:
    """Users reaching view, cart and purchase in time order."""
    return events.user_stage_funnel(ShopTables(spark, source).events)


def event_sessions(spark: SparkSession, source: str) -> DataFrame:
    """Per-user sessions split by more than thirty minutes of inactivity."""
    return events.event_sessions(ShopTables(spark, source).events)


def session_daily_summary(spark: SparkSession, source: str) -> DataFrame:
    """Sessions, users, mean events and mean duration per day."""
    return events.session_daily_summary(events.event_sessions(ShopTables(spark, source).events))


def hourly_event_activity(spark: SparkSession, source: str) -> DataFrame:
    """Events and users per hour of day and event type."""
    return events.hourly_event_activity(ShopTables(spark, source).events)


def top_event_users(spark: SparkSession, source: str) -> DataFrame:
    """The twenty most active users of the behaviour log."""
    return events.top_event_users(ShopTables(spark, source).events, 20)


def product_view_purchase_rates(spark: SparkSession, source: str) -> DataFrame:
    """Views, carts and purchases per product with the view-to-purchase rate."""
    return events.product_view_purchase_rates(ShopTables(spark, source).events)


def late_event_report(spark: SparkSession, source: str) -> DataFrame:
    """Late arrivals and the longest delay per event date."""
    return events.late_event_report(ShopTables(spark, source).events)


def abandoned_carts(spark: SparkSession, source: str) -> DataFrame:
    """Cart additions per day and how many saw no purchase within a day."""
    return events.abandoned_carts(ShopTables(spark, source).events)


# Approximate answers.


def approx_daily_active_users(spark: SparkSession, source: str) -> DataFrame:
    """Estimated distinct users per day."""
    return approx.approx_daily_active_users(ShopTables(spark, source).events)


def approx_distinct_viewers_per_product(spark: SparkSession, source: str) -> DataFrame:
    """Estimated distinct viewers per product."""
    return approx.approx_distinct_viewers_per_product(ShopTables(spark, source).events)


def approx_order_value_quantiles(spark: SparkSession, source: str) -> DataFrame:
    """Approximate median and 90th percentile of line value per category."""
    return approx.approx_order_value_quantiles(ShopTables(spark, source).details)


def approx_top_viewed_products(spark: SparkSession, source: str) -> DataFrame:
    """Products with at least one percent of all product views."""
    return approx.approx_top_viewed_products(ShopTables(spark, source).events)


# Reviews.


def product_review_summary(spark: SparkSession, source: str) -> DataFrame:
    """Review counts, mean rating and low-rating share per product."""
    return reviews.product_review_summary(ShopTables(spark, source).reviews_with_products)


def rating_gap_products(spark: SparkSession, source: str) -> DataFrame:
    """Products whose catalogue and review ratings differ by a star or more."""
    return reviews.rating_gap_products(reviews.product_review_summary(ShopTables(spark, source).reviews_with_products))


def review_word_counts(spark: SparkSession, source: str) -> DataFrame:
    """The twenty most common words per star rating."""
    return reviews.review_word_counts(ShopTables(spark, source).reviews)


# Sets and identities.


def frequent_itemsets(spark: SparkSession, source: str) -> DataFrame:
    """Product sets bought together in at least 0.2 percent of orders."""
    return itemsets.frequent_itemsets(ShopTables(spark, source).details)


def shopper_identity_resolution(spark: SparkSession, source: str) -> DataFrame:
    """Shopper ids grouped into identities by shared e-mail or name and city."""
    return identity.shopper_identities(ShopTables(spark, source).users)


def order_status_transitions(spark: SparkSession, source: str) -> DataFrame:
    """Status changes between consecutive exported order versions."""
    raw = ShopTables(spark, source).raw("shop_orders")
    return sales.order_status_transitions(raw)


def price_anomaly_lines(spark: SparkSession, source: str) -> DataFrame:
    """Sold lines whose unit price is far from the catalogue price."""
    return sales.price_anomaly_lines(ShopTables(spark, source).details)


def order_last_touch(spark: SparkSession, source: str) -> DataFrame:
    """Orders per month by the buyer's last browsing event in the week before."""
    shop = ShopTables(spark, source)
    return browsing.order_last_touch(shop.orders, shop.events)


def also_viewed_products(spark: SparkSession, source: str) -> DataFrame:
    """The five products whose viewers overlap most with each product's own."""
    return browsing.also_viewed_products(ShopTables(spark, source).events)


def verified_reviews(spark: SparkSession, source: str) -> DataFrame:
    """Clean reviews, marked if their author had bought the product by then."""
    shop = ShopTables(spark, source)
    return reviews.verified_reviews(shop.reviews, shop.details)


def monthly_buyer_features(spark: SparkSession, source: str) -> DataFrame:
    """Every buyer at each month end by what was known then."""
    shop = ShopTables(spark, source)
    return buyer_history.monthly_buyer_features(shop.raw("shop_orders"), shop.events)


# Models and forecasts.


def customer_segments_kmeans(spark: SparkSession, source: str) -> DataFrame:
    """Buyer segments by recency, frequency, spend and category mix."""
    return learning.customer_segments(ShopTables(spark, source).details)


def review_rating_model(spark: SparkSession, source: str) -> DataFrame:
    """Train and evaluate a star-rating classifier on review text."""
    return learning.review_rating_model(ShopTables(spark, source).reviews)


def product_recommendations(spark: SparkSession, source: str) -> DataFrame:
    """Ten recommended products per shopper."""
    shop = ShopTables(spark, source)
    known = shop.events.join(shop.users, "user_id", "left_semi").join(shop.products, "product_id", "left_semi")
    return learning.product_recommendations(shop.details, known, 10)


def churn_propensity(spark: SparkSession, source: str) -> DataFrame:
    """Per buyer, the chance of no order in the next ninety days."""
    shop = ShopTables(spark, source)
    return learning.churn_propensity(shop.details, shop.events)


def monthly_revenue_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Revenue forecast for the next three months per category."""
    return learning.monthly_revenue_forecast(learning.monthly_category_revenue(ShopTables(spark, source).details), 3)
