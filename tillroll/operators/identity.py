"""Shopper identity resolution: connected components over shared keys.

Two shoppers are linked when their clean e-mails are equal and non-empty,
or when both name and city are present, non-empty and equal after Unicode
lower-casing. The members of a key are never paired with each other: each is
linked to the key's smallest member, which a partial aggregate finds, so a
key shared by a third of all shoppers costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.components import connected_components
from tillroll.session import stored

KEY = ["_kind", "_k1", "_k2"]


def link_keys(users: DataFrame) -> DataFrame:
    """(user_id, key) memberships: one e-mail key and one name-and-city key at most."""
    email = users.where(F.col("email").isNotNull() & (F.col("email") != "")).select(
        "user_id", F.lit(0).alias("_kind"), F.col("email").alias("_k1"), F.lit("").alias("_k2")
    )
    name, city = F.lower("name"), F.lower("city")
    person = users.where(
        F.col("name").isNotNull() & F.col("city").isNotNull() & (F.col("name") != "") & (F.col("city") != "")
    ).select("user_id", F.lit(1).alias("_kind"), name.alias("_k1"), city.alias("_k2"))
    return email.unionByName(person)


def shopper_identities(users: DataFrame) -> DataFrame:
    """user_id, identity_id (smallest id of its identity) and identity_size."""
    members = stored(link_keys(users), "identity-keys")
    shared = members.groupBy(*KEY).agg(F.min("user_id").alias("_first"), F.count(F.lit(1)).alias("_n")).where("_n > 1")
    found = connected_components(members.join(shared, KEY).select("user_id", "_first"))
    labels = users.select("user_id").join(found, F.col("user_id") == F.col("node"), "left").select(
        "user_id", F.coalesce("component", "user_id").alias("identity_id")
    )
    sizes = labels.groupBy("identity_id").agg(F.count(F.lit(1)).alias("identity_size"))
    return labels.join(sizes, "identity_id").select("user_id", "identity_id", "identity_size")
