"""Comparing two versions of a keyed table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_tables(earlier: DataFrame, new: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row counting the keys ``added``, ``removed``, ``changed`` and ``unchanged`` in ``new``.

    Both tables hold a key once. They are grouped together rather than joined,
    so a null key meets a null key. Null equals null in the other columns, which
    are matched by name.
    """
    rest = F.struct(*(c for c in earlier.columns if c not in keys))
    side = lambda df, name: df.select(*keys, rest.alias(name))
    both = side(earlier, "earlier").unionByName(side(new, "new"), allowMissingColumns=True)
    met = both.groupBy(*keys).agg(F.first("earlier", ignorenulls=True).alias("earlier"), F.first("new", ignorenulls=True).alias("new"))
    old, now = F.col("earlier"), F.col("new")
    same = old.eqNullSafe(now)
    return met.agg(
        F.count_if(old.isNull()).alias("added"),
        F.count_if(now.isNull()).alias("removed"),
        F.count_if(old.isNotNull() & now.isNotNull() & ~same).alias("changed"),
        F.count_if(old.isNotNull() & same).alias("unchanged"),
    )
