"""Exact top-k inner products by the threshold algorithm over per-dimension lists.

Rows are hashed into blocks of bounded size. Each block sorts its rows once
per dimension; a group of queries then reads all lists from both ends in
growing steps, scores every row on first sight, and drops out as soon as the
bound on unread rows (the best product that values between the two read
fronts still allow) cannot reach its kth score. The best k of every block
meet in one ranking per query, so no task holds more than a block and the
result is exact for any data.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.vectors import as_matrix, usable_vectors

ROWS_PER_BLOCK = 16_384
QUERIES_PER_BLOCK = 4_096
QUERIES_AT_ONCE = 256
FIRST_DEPTH = 32
#: Stands for no score yet; its negative is a whole number too.
NONE = -np.iinfo(np.int64).max
#: Sums of doubles that hold whole numbers are exact up to here.
EXACT = 2.0**53


def _largest(scores: np.ndarray, places: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest scores of every row, best first, with their places; equal scores go by place."""
    kth = np.partition(scores, scores.shape[1] - k, axis=1)[:, -k]
    row, column = np.nonzero(scores >= kth[:, None])
    order = np.lexsort((places[row, column], -scores[row, column], row))
    row, column = row[order], column[order]
    taken = np.arange(len(row)) - np.searchsorted(row, row) < k
    chosen = column[taken].reshape(-1, k)
    return np.take_along_axis(scores, chosen, 1), np.take_along_axis(places, chosen, 1)


def block_top_k(queries: np.ndarray, own: np.ndarray, rows: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and row positions, (queries, k), of the largest integer inner products.

    ``own`` is each query's own position among the rows, or -1; it is never
    returned. Of equal scores the earlier row is first. Missing entries have
    position -1. Raises OverflowError if a product might not fit into 64 bits.
    """
    count = len(rows)
    largest = float(np.abs(queries).max(initial=0) * np.abs(rows).max(initial=0) * rows.shape[1])
    if largest >= -float(NONE):
        raise OverflowError("inner products of these vectors do not fit into 64 bits")
    number, slack = (float, 0.0) if largest < EXACT else (np.int64, largest / EXACT * rows.shape[1])
    exact_queries, exact_rows = queries.astype(number, copy=False), rows.astype(number, copy=False)
    order = np.argsort(rows, axis=0, kind="stable")
    lists = np.take_along_axis(rows, order, 0)
    best, places = np.full((len(queries), k), NONE), np.full((len(queries), k), -1)
    seen = np.zeros(count, bool)
    active, depth = np.arange(len(queries)), 0
    while active.size and not seen.all():
        reach = min(count, depth * 2 or FIRST_DEPTH)
        read = np.zeros(count, bool)
        read[order[depth:reach]] = True
        read[order[count - reach : count - depth]] = True
        new = np.flatnonzero(read & ~seen)
        seen |= read
        scores = (exact_queries[active] @ exact_rows[new].T).astype(np.int64, copy=False)
        scores[own[active][:, None] == new] = NONE
        at = np.where(scores == NONE, -1, new)
        best[active], places[active] = _largest(np.hstack([best[active], scores]), np.hstack([places[active], at]), k)
        bound = np.maximum(queries[active] * lists[count - reach], queries[active] * lists[reach - 1]).sum(axis=1)
        kth = best[active, -1]
        active = active[(kth == NONE) | (kth <= bound + slack)]
        depth = reach
    return np.where(places < 0, 0, best), places


def _search(k: int):
    def search(queries: pa.Table, rows: pa.Table) -> pa.Table:
        if not len(queries) or not len(rows):
            return pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()), "score": pa.array([], pa.int64())})
        rows = rows.sort_by("vec_id")
        ids, wanted = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
        place = np.minimum(np.searchsorted(ids, wanted), len(ids) - 1)
        own = np.where(ids[place] == wanted, place, -1)
        matrix, points = as_matrix(rows["embedding"]), as_matrix(queries["embedding"])
        out = []
        for start in range(0, len(wanted), QUERIES_AT_ONCE):
            part = slice(start, start + QUERIES_AT_ONCE)
            scores, at = block_top_k(points[part], own[part], matrix, k)
            real = at >= 0
            out.append((np.repeat(wanted[part], real.sum(axis=1)), ids[at[real]], scores[real]))
        columns = [np.concatenate(x) for x in zip(*out, strict=True)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    return search


def exact_top_products(vectors: DataFrame, is_query: Column, k: int, scale: int = 64) -> DataFrame:
    """``query_id, rank, vec_id, score``: each query's k largest inner products.

    Components are first turned into whole numbers, floor(scale * x). Queries
    are the rows for which ``is_query`` holds; a query is compared with every
    row but its own, and equal scores go to the smaller ``vec_id``. A query
    with fewer than k other rows returns all of them. Products are exact up to 64
    bits; vectors that might exceed them raise an error. Which rows take part is
    told at :func:`usable_vectors`; an empty table gives an empty result.
    """
    whole = usable_vectors(vectors).withColumn(
        "embedding", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    )
    total, asked = whole.agg(F.count(F.lit(1)), F.count_if(is_query)).first()
    row_blocks, query_blocks = math.ceil(total / ROWS_PER_BLOCK) or 1, math.ceil(asked / QUERIES_PER_BLOCK) or 1
    block = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    rows = whole.withColumn("row_block", block(row_blocks)).withColumn("query_block", every(query_blocks))
    queries = whole.where(is_query).withColumn("query_block", block(query_blocks)).withColumn("row_block", every(row_blocks))
    found = (
        queries.groupBy("query_block", "row_block")
        .cogroup(rows.groupBy("query_block", "row_block"))
        .applyInArrow(_search(k), "query_id long, vec_id long, score long")
    )
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
