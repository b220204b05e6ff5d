"""The sales fact and the review table: joins of the clean tables.

All joins are single-key inner equi-joins without hints. Catalyst and
adaptive execution pick the strategy at run time: a side that turns out
small after cleaning is broadcast under ``spark.sql.autoBroadcastJoinThreshold``,
and a product that holds a large share of the lines is split by the
adaptive skew-join handling instead of landing on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.functions import line_total


def disambiguate(names: Sequence[str]) -> list[str]:
    """Column names where a repeated name takes ``_<position>`` (zero-based).

    The first use of a name keeps it; ``[a, b, a]`` gives ``[a, b, a_2]``.
    """
    seen: set[str] = set()
    out = []
    for position, name in enumerate(names):
        out.append(name if name not in seen else f"{name}_{position}")
        seen.add(name)
    return out


def disambiguate_columns(df: DataFrame) -> DataFrame:
    """``df`` with repeated column names made unique by position suffixes."""
    return df.toDF(*disambiguate(df.columns))


def lines_with_orders_and_products(items: DataFrame, orders: DataFrame, products: DataFrame) -> DataFrame:
    """Clean lines joined to their order header, then to their product.

    Each join puts its key first, then the left side's other columns, then
    the right side's. The order header's user_id is renamed by position
    (``user_id_6``), so the line's own user_id keeps its name.
    """
    joined = items.join(orders, "order_id", "inner").join(products, "product_id", "inner")
    return disambiguate_columns(joined)


def with_line_measures(df: DataFrame) -> DataFrame:
    """Adds total_item_price and the UTC calendar parts of order_date.

    total_item_price is quantity times item_price, rounded half away from
    zero to cents in exact decimal arithmetic; null if either is null.
    """
    return df.withColumns(
        {
            "total_item_price": line_total("quantity", "item_price").cast("double"),
            "order_year": F.year("order_date"),
            "order_month": F.month("order_date"),
            "order_day": F.dayofmonth("order_date"),
        }
    )


def order_details(items: DataFrame, orders: DataFrame, products: DataFrame, users: DataFrame) -> DataFrame:
    """The line-level sales fact: one row per clean line that has a known
    order, product and buyer (the line's own user_id).

    Lines of every order status count, including cancelled and returned ones.
    """
    joined = lines_with_orders_and_products(items, orders, products).join(users, "user_id", "inner")
    return with_line_measures(joined)


def reviews_with_products(reviews: DataFrame, products: DataFrame) -> DataFrame:
    """Each clean review with its clean catalogue product; both ratings kept."""
    r = reviews.withColumnRenamed("rating", "review_rating")
    p = products.withColumnRenamed("rating", "product_rating")
    return r.join(p, "product_id", "inner").select(
        "product_id",
        "review_id",
        "user_id",
        "review_rating",
        "review_text",
        "review_date",
        "product_name",
        "category",
        "price",
        "product_rating",
    )
