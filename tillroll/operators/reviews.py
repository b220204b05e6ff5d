"""Review analyses over reviews_with_products, clean reviews and the sales fact."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# A word: a maximal run of Unicode letters (general category L).
WORD_PATTERN = r"\p{L}+"
LOW_RATING = 2.0
MIN_RATED = 5
GAP_STARS = 1.0


def product_review_summary(reviewed: DataFrame) -> DataFrame:
    """Per reviewed product: reviews, rated reviews, mean rating and the share
    of rated reviews at or below two stars (null without any), beside the catalogue rating."""
    return reviewed.groupBy("product_id").agg(
        F.first("product_name").alias("product_name"),
        F.first("category").alias("category"),
        F.first("product_rating").alias("product_rating"),
        F.count(F.lit(1)).alias("review_count"),
        F.count("review_rating").alias("rated_count"),
        F.avg("review_rating").alias("avg_review_rating"),
        F.try_divide(F.count(F.when(F.col("review_rating") <= LOW_RATING, 1)), F.count("review_rating")).alias("low_share"),
    )


def rating_gap_products(summary: DataFrame, min_rated: int = MIN_RATED, gap: float = GAP_STARS) -> DataFrame:
    """Products with enough rated reviews whose mean review rating is at
    least ``gap`` stars from the catalogue rating."""
    rows = summary.where((F.col("rated_count") >= min_rated) & F.col("product_rating").isNotNull())
    rows = rows.withColumn("gap", F.col("avg_review_rating") - F.col("product_rating"))
    return rows.where(F.abs("gap") >= gap).select(
        "product_id", "product_name", "rated_count", "avg_review_rating", "product_rating", "gap"
    )


def review_words(reviews: DataFrame) -> DataFrame:
    """(review_id, stars, word): each distinct lower-cased word of a review
    whose rating is a whole number of stars from 1 to 5."""
    rated = reviews.where(
        F.col("review_text").isNotNull() & F.col("rating").isin(1.0, 2.0, 3.0, 4.0, 5.0)
    )
    words = F.array_distinct(F.transform(F.regexp_extract_all("review_text", F.lit(WORD_PATTERN), 0), F.lower))
    return rated.select("review_id", F.col("rating").cast("int").alias("stars"), F.explode(words).alias("word"))


def review_word_counts(reviews: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` words found in the most reviews for each star rating."""
    counts = review_words(reviews).groupBy("stars", "word").agg(F.count(F.lit(1)).alias("review_count"))
    w = Window.partitionBy("stars").orderBy(F.col("review_count").desc(), F.col("word").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("stars", F.col("rank").cast("int"), "word", "review_count")


def verified_reviews(reviews: DataFrame, details: DataFrame) -> DataFrame:
    """Each clean review with the latest purchase of the product by its author up to that day.

    Cancelled orders verify nothing, returned ones do. Purchases are first cut to
    one per buyer, product and day, so a review meets no more of them than there
    are days, however often the product was bought.
    """
    bought = details.where(F.col("order_date").isNotNull() & ~F.col("order_status").eqNullSafe("CANCELLED"))
    days = bought.groupBy("user_id", "product_id", F.to_date("order_date").alias("bought_on")).agg(
        F.max(F.struct("order_date", "order_id")).alias("purchase")
    )
    written = reviews.select("review_id", "product_id", "user_id", "rating", F.to_date("review_date").alias("written_on"))
    same = [written[c] == days[c] for c in ("user_id", "product_id")]
    matched = written.join(days, [*same, F.col("bought_on") <= F.col("written_on")], "left")
    return (
        matched.groupBy("review_id", written["product_id"], written["user_id"], "rating", "written_on")
        .agg(F.max("purchase").alias("purchase"))
        .select(
            "review_id",
            "product_id",
            "user_id",
            "rating",
            F.col("purchase").isNotNull().alias("verified"),
            "purchase.order_id",
            F.date_diff("written_on", F.to_date("purchase.order_date")).alias("days_after_purchase"),
        )
    )
