"""Embedding tables as the vector searches need them."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.session import let_workers_import


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of the rows that a search can compare.

    Rows without an id take no part, nor do vectors that are null, empty, hold
    a null or a non-finite component, or differ in length from the most common
    length of the table. Of rows that share an id, the smallest vector counts.
    Other columns are ignored.
    """
    let_workers_import(vectors.sparkSession)
    finite = F.forall("embedding", lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)))
    whole = (
        vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & finite)
        .groupBy(F.col("vec_id").cast("long").alias("vec_id"))
        .agg(F.min("embedding").alias("embedding"))
    )
    length = whole.agg(F.mode(F.size("embedding"), True)).first()[0]
    return whole.where(F.size("embedding") == F.lit(length))


def as_matrix(column: pa.ChunkedArray | pa.Array) -> np.ndarray:
    """Rows of equally long lists as a (rows, components) array of doubles."""
    flat = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    values = flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return values.reshape(len(flat), -1)
