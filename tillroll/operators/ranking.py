"""Global ranking without an unpartitioned window.

``Window.orderBy`` with no partition moves every row to one task. For
tables that grow with the data (buyers, products) the row number is
computed in a distributed way instead: a range-partitioned sort, a reliable
checkpoint so that every later read sees the same partitions, a count per
partition, and each row's position within its partition plus the rows of
all earlier partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import ensure_checkpoint_dir

_LOCAL_BITS = 33


def global_row_number(df: DataFrame, order: list[Column], alias: str = "row_number") -> DataFrame:
    """``df`` with ``alias`` = 1, 2, 3... in ``order``, which must be a total order."""
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.orderBy(*order).checkpoint(eager=True)
    positioned = ordered.select(
        "*",
        F.spark_partition_id().alias("_pid"),
        (F.monotonically_increasing_id() - (F.spark_partition_id().cast("long") * (1 << _LOCAL_BITS))).alias("_pos"),
    )
    sizes = positioned.groupBy("_pid").agg(F.count(F.lit(1)).alias("_size"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_pid", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_offset"))
    # One row per partition of the sort, so the broadcast side is bounded by
    # the partition count, not by the data.
    numbered = positioned.join(F.broadcast(offsets), "_pid")
    return numbered.select(*df.columns, (F.col("_offset") + F.col("_pos") + 1).alias(alias))


def ntile_of_rank(rank, total, groups: int) -> Column:
    """Group 1..``groups`` of a 1-based rank among ``total`` rows, as ``ntile``:
    sizes differ by at most one and the larger groups come first.
    """
    r = F.col(rank) if isinstance(rank, str) else rank
    n = total if isinstance(total, Column) else F.lit(total)
    q = F.floor(n / groups)
    rem = n - q * groups
    big = rem * (q + 1)
    first = F.floor((r + q) / (q + 1))
    later = rem + F.floor((r - big + q - 1) / q)
    return F.when(r <= big, first).otherwise(later).cast("int")
