"""Approximate nearest neighbours by cosine from shifted Hilbert orderings.

Every ordering projects the unit vectors to a few random directions, shifts
the grid and sorts by Hilbert key. Each ordering is cut into ranges holding
about equally many distinct vectors, never one key in two, and a query is
compared with all rows of its own range and of the ranges beside it. Near vectors that one curve separates
are neighbours on another, so the merged and reranked windows find nearly
all of them. Windows are a share of the table, so recall does not fall as
the table grows; ranges with many rows are split by hash over several tasks.
A query whose windows hold too few rows is compared with the whole table.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.hilbert import hilbert_keys, to_cells
from tillroll.llm.vectors import as_matrix, usable_vectors
from tillroll.session import ensure_checkpoint_dir

ORDERINGS = 12
DIMENSIONS = 4
BITS = 12
RANGES = 40
#: Ranges compared on each side of a query's own.
REACH = 2
ROWS_PER_TASK = 16_384
QUERIES_AT_ONCE = 256
QUANTILE_ERROR = 0.001


def _ordering_keys(orderings: int):
    def keys(batches):
        for batch in batches:
            points = as_matrix(batch["embedding"])
            points /= np.sqrt(np.einsum("nd,nd->n", points, points))[:, None]
            length, out = points.shape[1], []
            spread = 3 / math.sqrt(length)
            for ordering in range(orderings):
                draw = np.random.default_rng(ordering)
                axes = np.linalg.qr(draw.normal(size=(length, length)))[0][:, :DIMENSIONS]
                shift = draw.uniform(-spread / 4, spread / 4, axes.shape[1])
                out.append(hilbert_keys(to_cells(points @ axes + shift, BITS, -spread, spread), BITS))
            flat = pa.array(np.stack(out, axis=1).ravel())
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(batch) + 1, dtype=np.int32) * orderings), flat)
            yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["embedding"], lists], ["vec_id", "embedding", "keys"])

    return keys


def _rerank(k: int):
    def rerank(queries: pa.Table, rows: pa.Table) -> pa.Table:
        out = [(np.array([], np.int64), np.array([], np.int64), np.array([], np.float64))]
        if len(queries) and len(rows):
            rows = rows.sort_by("vec_id")
            ids, wanted = rows["vec_id"].to_numpy(), queries["vec_id"].to_numpy()
            matrix, points = as_matrix(rows["embedding"]), as_matrix(queries["embedding"])
            norms = np.sqrt(np.einsum("nd,nd->n", matrix, matrix))
            for start in range(0, len(wanted), QUERIES_AT_ONCE):
                part = slice(start, start + QUERIES_AT_ONCE)
                own = np.sqrt(np.einsum("nd,nd->n", points[part], points[part]))
                # einsum adds every pair in the same order, so equal vectors score exactly equal.
                scores = np.einsum("qd,nd->qn", points[part], matrix) / (own[:, None] * norms)
                scores[wanted[part][:, None] == ids] = -np.inf
                kth = -np.partition(-scores, min(k, len(ids)) - 1, axis=1)[:, min(k, len(ids)) - 1]
                query, row = np.nonzero((scores >= kth[:, None]) & (scores > -np.inf))
                # Rows are in id order, so of many rows equal to the kth score only the first k can count.
                ranked = np.lexsort((row, -scores[query, row], query))
                query, row = query[ranked], row[ranked]
                first = np.arange(len(query)) - np.searchsorted(query, query) < k
                query, row = query[first], row[first]
                out.append((wanted[part][query], ids[row], scores[query, row]))
        columns = [np.concatenate(x) for x in zip(*out, strict=True)]
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    return rerank


def nearest_by_cosine(vectors: DataFrame, is_query: Column, k: int, orderings: int = ORDERINGS) -> DataFrame:
    """``query_id, rank, vec_id, score``: the k nearest rows found for each query.

    Queries are the rows for which ``is_query`` holds, compared by cosine in
    double precision with every other row of their windows; ties go to the
    smaller ``vec_id``. Zero vectors take no part, nor do the rows left out by
    :func:`usable_vectors`. A query has fewer than k rows only if the table has
    no more. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    whole = usable_vectors(vectors).where(F.exists("embedding", lambda x: x != 0))
    keyed = whole.mapInArrow(
        _ordering_keys(orderings), whole.select("vec_id", "embedding", F.array(F.lit(0).cast("long")).alias("keys")).schema
    ).checkpoint()
    # Repeats of a vector would fill whole ranges, so ranges are cut by distinct vectors.
    distinct = keyed.groupBy(F.xxhash64("embedding")).agg(F.min("keys").alias("keys"), F.count(F.lit(1)).alias("rows"))
    total, n_distinct = distinct.agg(F.coalesce(F.sum("rows"), F.lit(0)), F.count(F.lit(1))).first()
    # In a small table, ranges of fewer than k vectors would hide most of it from a query.
    ranges = min(RANGES, max(2, n_distinct // k))
    shares = [i / ranges for i in range(1, ranges)]
    cuts = distinct.select(*(F.col("keys")[i].alias(f"k{i}") for i in range(orderings))).approxQuantile(
        [f"k{i}" for i in range(orderings)], shares, QUANTILE_ERROR
    )
    # Equal cuts would leave empty ranges between a query and its neighbours.
    edges = F.array(*(F.array(*(F.lit(int(x)) for x in sorted(set(cut)))).cast("array<long>") for cut in cuts))
    splits = math.ceil(total / ranges / ROWS_PER_TASK) or 1
    # A key's range is the number of cuts below it.
    placed = keyed.select(
        "vec_id", "embedding", F.posexplode(F.zip_with("keys", edges, lambda key, cut: F.size(F.filter(cut, lambda x: x < key)))).alias("ordering", "range")
    )
    rows = placed.withColumn("split", F.pmod(F.xxhash64("vec_id"), F.lit(splits)).cast("int"))
    queries = placed.where(is_query).withColumn(
        "range", F.explode(F.sequence(F.col("range") - REACH, F.col("range") + REACH))
    ).withColumn("split", F.explode(F.sequence(F.lit(0), F.lit(splits - 1))))
    group = ["ordering", "range", "split"]
    schema = "query_id long, vec_id long, score double"
    found = queries.groupBy(*group).cogroup(rows.groupBy(*group)).applyInArrow(_rerank(k), schema)
    merged = found.groupBy("query_id", "vec_id").agg(F.max("score").alias("score")).checkpoint()
    enough = merged.groupBy("query_id").count().where(F.col("count") >= min(k, total - 1)).select(F.col("query_id").alias("vec_id"))
    short = keyed.where(is_query).select("vec_id", "embedding").join(enough, "vec_id", "left_anti").checkpoint()
    if not short.isEmpty():
        splits = math.ceil(total / ROWS_PER_TASK)
        everywhere = short.withColumn("split", F.explode(F.sequence(F.lit(0), F.lit(splits - 1))))
        whole_table = keyed.select("vec_id", "embedding", F.pmod(F.xxhash64("vec_id"), F.lit(splits)).cast("int").alias("split"))
        compared = everywhere.groupBy("split").cogroup(whole_table.groupBy("split")).applyInArrow(_rerank(k), schema)
        merged = merged.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").unionByName(compared)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return merged.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
