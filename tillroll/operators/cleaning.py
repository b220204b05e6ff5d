"""Cleaning of the six raw exports.

Each cleaner drops rows that lack a required column, keeps one survivor per
key by a fixed rule, and normalises text and types. Survivors are chosen
with a ``min``/``max`` aggregate over a struct of the ordering columns: the
aggregate combines map-side before its single shuffle, so a key that holds
a large share of the rows (such as every line without a line id) never
lands whole on one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions import decimal_text_to_double, parse_timestamp_text, trim_spaces, whole_units

_SURVIVOR = "_survivor"


def _order_key(df: DataFrame, order_by: Sequence[str]) -> list[Column]:
    """Struct fields that sort ``order_by`` ascending with nulls last."""
    fields: list[Column] = []
    for i, name in enumerate(order_by):
        fields.append(F.col(name).isNull().alias(f"_n{i}"))
        fields.append(F.col(name).alias(f"_v{i}"))
    return fields


def keep_first(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    latest: bool = False,
) -> DataFrame:
    """One row per ``keys``: the first by ``order_by`` ascending, nulls last.

    With ``latest=True`` the row with the greatest ``order_by`` values is kept
    instead (nulls then count as smallest). Every column of ``df`` not in
    ``keys`` or ``order_by`` breaks remaining ties ascending, so the result
    never depends on row order. A null key is a group of its own. Columns
    keep their order and types.
    """
    keys = list(keys)
    order_by = list(order_by)
    rest = [c for c in df.columns if c not in keys and c not in order_by]
    if latest:
        head = [F.col(c).alias(f"_v{i}") for i, c in enumerate(order_by)]
        tail = [F.col(c).alias(f"_r{i}") for i, c in enumerate(rest)]
        tie_break = F.struct(*head, *tail)
        picked = F.max(tie_break)
        payload = [F.col(f"{_SURVIVOR}._v{i}").alias(c) for i, c in enumerate(order_by)]
        payload += [F.col(f"{_SURVIVOR}._r{i}").alias(c) for i, c in enumerate(rest)]
    else:
        fields = _order_key(df, order_by + rest)
        picked = F.min(F.struct(*fields))
        payload = [F.col(f"{_SURVIVOR}._v{i}").alias(c) for i, c in enumerate(order_by + rest)]
    out = df.groupBy(*keys).agg(picked.alias(_SURVIVOR)).select(*keys, *payload)
    return out.select(*df.columns)


def keep_version(df: DataFrame, key: str, at: str, latest: bool = False, whole: bool = False) -> DataFrame:
    """One row per ``key``: its earliest by ``at``, or its latest.

    For tables whose rows with equal ``key`` and ``at`` are copies. Each column
    is picked by itself, so columns that a query does not use are neither read
    nor shuffled. With ``whole`` rows are picked in one piece, which shuffles
    less where every column is used.
    """
    if whole:
        rest = [c for c in df.columns if c not in (key, at)]
        # A row without a time is the last choice either way.
        row = F.struct(F.col(at).isNull() != F.lit(latest), at, *rest)
        picked = (F.max if latest else F.min)(row).alias(_SURVIVOR)
        return df.groupBy(key).agg(picked).select(key, *(F.col(f"{_SURVIVOR}.{c}") for c in (at, *rest))).select(*df.columns)
    pick, bound = (F.max_by, F.max) if latest else (F.min_by, F.min)
    columns = [(bound(at) if c == at else pick(c, at)).alias(c) for c in df.columns if c != key]
    return df.groupBy(key).agg(*columns).select(*df.columns)


def require_columns(df: DataFrame, cols: Sequence[str], not_nan: Sequence[str] = ()) -> DataFrame:
    """Drop rows where any of ``cols`` is null, or any of ``not_nan`` is null or NaN.

    Empty strings are values and are kept.
    """
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    for c in not_nan:
        cond = cond & F.col(c).isNotNull() & ~F.isnan(F.col(c))
    return df.where(cond)


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str] | None = None) -> DataFrame:
    """One raw row per key, the first by ``order_by`` (default: all other columns).

    Values are returned as they are; exact repeats collapse into one row.
    """
    if order_by is None:
        order_by = [c for c in df.columns if c not in keys]
    return keep_first(df, keys, order_by)


# Required columns of each raw table: a null drops the row.
REQUIRED = {
    "shoppers": ("user_id", "email"),
    "products": ("product_id", "price"),
    "shop_orders": ("order_id", "user_id"),
    "order_lines": ("order_id", "product_id"),
    "reviews": ("review_id", "product_id"),
    "user_events": ("event_id", "user_id"),
}

# Key of each clean table.
KEYS = {
    "shoppers": ("user_id",),
    "products": ("product_id",),
    "shop_orders": ("order_id",),
    "order_lines": ("order_item_id",),
    "reviews": ("review_id",),
    "user_events": ("event_id",),
}

# Columns that must also not be NaN.
NOT_NAN = {"products": ("price",)}


def valid_rows(df: DataFrame, table: str) -> DataFrame:
    """Rows of raw ``table`` that carry every required column."""
    return require_columns(df, REQUIRED[table], NOT_NAN.get(table, ()))


def survivors(df: DataFrame, table: str, whole: bool = False) -> DataFrame:
    """The surviving raw row per key among valid rows, before normalising.

    ``whole`` says that every column will be used, see :func:`keep_version`.
    """
    valid = valid_rows(df, table)
    if table == "shoppers":
        return keep_first(valid, ["user_id"], ["name", "email", "gender", "city"])
    if table == "products":
        return keep_first(valid, ["product_id"], ["product_name", "category", "price", "rating"])
    if table == "shop_orders":
        return keep_version(valid, "order_id", "updated_at", latest=True, whole=whole)
    if table == "order_lines":
        return keep_first(valid, ["order_item_id"], ["order_id", "product_id", "user_id", "quantity", "item_price"])
    if table == "reviews":
        return keep_first(valid, ["review_id"], ["product_id", "user_id", "rating", "review_text", "review_date"])
    if table == "user_events":
        return keep_version(valid, "event_id", "received_at", whole=whole)
    raise KeyError(table)


def normalised_users(shoppers: DataFrame) -> DataFrame:
    """Shoppers with trimmed text, lower-case e-mail and upper-case gender."""
    return shoppers.select(
        "user_id",
        trim_spaces("name").alias("name"),
        F.lower(trim_spaces("email")).alias("email"),
        F.upper(trim_spaces("gender")).alias("gender"),
        trim_spaces("city").alias("city"),
    )


def clean_users(shoppers: DataFrame) -> DataFrame:
    """Shoppers with id and e-mail, one per user_id, trimmed and case-normalised.

    Name and city are trimmed of ASCII spaces; e-mail is trimmed and
    lower-cased; gender is trimmed and upper-cased. City keeps its case.
    """
    return normalised_users(survivors(shoppers, "shoppers"))


def normalised_products(products: DataFrame) -> DataFrame:
    """Products with trimmed text and a numeric rating."""
    return products.select(
        "product_id",
        trim_spaces("product_name").alias("product_name"),
        trim_spaces("category").alias("category"),
        F.col("price").cast("double").alias("price"),
        decimal_text_to_double("rating", trim=True).alias("rating"),
    )


def clean_products(products: DataFrame) -> DataFrame:
    """Products with id and a usable price, one per product_id.

    Names and categories are trimmed of ASCII spaces, keeping case, and the
    rating text becomes a double when it is a decimal number, else null.
    Negative prices are kept.
    """
    return normalised_products(survivors(products, "products"))


def normalised_orders(shop_orders: DataFrame) -> DataFrame:
    """Order versions with their time parsed and their status trimmed and upper-cased."""
    return shop_orders.select(
        "order_id",
        "user_id",
        parse_timestamp_text("order_date").alias("order_date"),
        F.upper(trim_spaces("order_status")).alias("order_status"),
        F.col("total_amount").cast("double").alias("total_amount"),
        "updated_at",
    )


def clean_orders(shop_orders: DataFrame) -> DataFrame:
    """Order headers with order and buyer, each order at its latest version.

    order_date text becomes a timestamp (null when not a valid time in one of
    the export layouts); order_status is trimmed and upper-cased.
    """
    return normalised_orders(survivors(shop_orders, "shop_orders"))


def normalised_order_items(order_lines: DataFrame) -> DataFrame:
    """Order lines with whole-unit quantities."""
    return order_lines.select(
        "order_item_id",
        "order_id",
        "product_id",
        "user_id",
        whole_units("quantity").alias("quantity"),
        F.col("item_price").cast("double").alias("item_price"),
    )


def clean_order_items(order_lines: DataFrame) -> DataFrame:
    """Order lines with order and product, one per order_item_id.

    All lines without an id form one group and collapse to one row. The
    quantity is truncated toward zero to an int.
    """
    return normalised_order_items(survivors(order_lines, "order_lines"))


def normalised_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with a numeric rating and a parsed date."""
    return reviews.select(
        "review_id",
        "product_id",
        "user_id",
        decimal_text_to_double("rating").alias("rating"),
        "review_text",
        parse_timestamp_text("review_date").alias("review_date"),
    )


def clean_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with review and product, one per review_id.

    The rating text becomes a double when it is a decimal number and the
    review date is parsed like order dates. The text is kept as written.
    """
    return normalised_reviews(survivors(reviews, "reviews"))


def normalised_events(user_events: DataFrame) -> DataFrame:
    """Events with a trimmed, lower-case type."""
    return user_events.select(
        "event_id",
        "user_id",
        "product_id",
        F.lower(trim_spaces("event_type")).alias("event_type"),
        "event_timestamp",
        "received_at",
    )


def clean_events(user_events: DataFrame) -> DataFrame:
    """Events with event and user, one per event_id: the earliest-received copy.

    event_type is trimmed of ASCII spaces and lower-cased; unknown types,
    '' and null are kept as they are.
    """
    return normalised_events(survivors(user_events, "user_events"))


CLEANERS = {
    "shoppers": clean_users,
    "products": clean_products,
    "shop_orders": clean_orders,
    "order_lines": clean_order_items,
    "reviews": clean_reviews,
    "user_events": clean_events,
}

# The part of each cleaner that converts single rows.
NORMALISERS = {
    "shoppers": normalised_users,
    "products": normalised_products,
    "shop_orders": normalised_orders,
    "order_lines": normalised_order_items,
    "reviews": normalised_reviews,
    "user_events": normalised_events,
}

# Name of each table's clean form.
CLEAN_NAMES = {
    "shoppers": "users_clean",
    "products": "products_clean",
    "shop_orders": "orders_clean",
    "order_lines": "order_items_clean",
    "reviews": "reviews_clean",
    "user_events": "events_clean",
}


def clean_all(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Every raw table cleaned, keyed by its clean name, for use with all columns."""
    return {CLEAN_NAMES[name]: NORMALISERS[name](survivors(df, name, whole=True)) for name, df in raw.items()}
