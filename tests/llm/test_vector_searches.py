"""Vector searches against brute force, on vectors built here with odd rows among them."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tillroll.llm.curve_neighbours import nearest_by_cosine
from tillroll.llm.hilbert import hilbert_keys
from tillroll.llm.threshold_search import exact_top_products

SCHEMA = "vec_id long, embedding array<float>, score string"


@pytest.fixture(scope="module")
def vectors() -> dict[int, list[float]]:
    draw = np.random.default_rng(2)
    made = {i: draw.normal(size=16).astype(np.float32).tolist() for i in range(600)}
    return made | {i: made[0] for i in range(600, 640)}


@pytest.fixture(scope="module")
def table(spark, vectors):
    odd = [(900, None), (901, []), (902, [1.0, None] * 8), (903, [float("nan")] * 16), (904, [float("inf")] * 16), (905, [1.0]), (None, vectors[1]), (3, vectors[3])]
    return spark.createDataFrame([(i, v, "clash") for i, v in [*vectors.items(), *odd]], SCHEMA).repartition(3)


def best(scores: dict[int, float], k: int) -> list[tuple[int, float]]:
    return sorted(scores.items(), key=lambda x: (-x[1], x[0]))[:k]


def test_exact_products_with_ties(spark, table, vectors):
    whole = {i: np.floor(np.array(v, float) * 64) for i, v in vectors.items()}
    want = {
        (q, rank, i, int(score))
        for q in whole if q % 20 == 0
        for rank, (i, score) in enumerate(best({i: whole[q] @ v for i, v in whole.items() if i != q}, 20), 1)
    }
    assert {tuple(r) for r in exact_top_products(table, F.col("vec_id") % 20 == 0, 20).collect()} == want
    few = table.where("vec_id in (1, 20)")
    assert [(r.query_id, r.vec_id) for r in exact_top_products(few, F.col("vec_id") == 20, 20).collect()] == [(20, 1)]
    assert exact_top_products(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0, 20).count() == 0


@pytest.mark.parametrize("size", [3e6, 2e8])
def test_large_products_stay_exact(spark, size):
    draw = np.random.default_rng(6)
    made = {i: (draw.normal(size=8) * size / 64).tolist() for i in range(300)} | {300: [size / 64] * 8, 301: [size / 64] * 8}
    whole = {i: [int(np.floor(x * 64)) for x in v] for i, v in made.items()}
    frame = spark.createDataFrame(list(made.items()), "vec_id long, embedding array<double>")
    want = {
        (q, rank, i, score)
        for q in range(0, 302, 20)
        for rank, (i, score) in enumerate(best({i: sum(a * b for a, b in zip(whole[q], v, strict=True)) for i, v in whole.items() if i != q}, 20), 1)
    }
    assert {tuple(r) for r in exact_top_products(frame, F.col("vec_id") % 20 == 0, 20).collect()} == want


def test_neighbours_reach_recall(spark, table, vectors):
    unit = {i: np.array(v, float) / np.linalg.norm(v) for i, v in vectors.items()}
    want = {(q, i) for q in unit if q % 50 == 0 for i, _ in best({i: round(float(unit[q] @ v), 12) for i, v in unit.items() if i != q}, 5)}
    rows = nearest_by_cosine(table, F.col("vec_id") % 50 == 0, 5).collect()
    assert len({(r.query_id, r.vec_id) for r in rows} & want) >= 0.9 * len(want)
    assert all(abs(r.score - unit[r.query_id] @ unit[r.vec_id]) < 1e-9 for r in rows)
    assert [r.vec_id for r in sorted(rows, key=lambda r: r["rank"]) if r.query_id == 0] == [600, 601, 602, 603, 604]
    assert nearest_by_cosine(spark.createDataFrame([], SCHEMA), F.col("vec_id") == 0, 5).count() == 0


def test_small_and_crowded_tables_give_every_query_its_neighbours(spark, vectors):
    schema = "vec_id long, embedding array<float>"
    for size in (2, 4, 13, 20):
        unit = {i: np.array(vectors[i], float) / np.linalg.norm(vectors[i]) for i in range(1, size + 1)}
        few = spark.createDataFrame([(i, vectors[i]) for i in unit], schema)
        want = {(q, i) for q in unit for i, _ in best({i: float(unit[q] @ v) for i, v in unit.items() if i != q}, 5)}
        rows = nearest_by_cosine(few, F.lit(True), 5).collect()
        assert len(rows) == len(want) and len({(r.query_id, r.vec_id) for r in rows} & want) >= 0.9 * len(want)
    # A third of the distinct vectors lie in one cell of every curve, and the query is near them.
    draw = np.random.default_rng(8)
    centre = np.array(vectors[1])
    crowd = {i: (centre + draw.normal(size=16) * 1e-5).tolist() for i in range(1000, 1300)}
    beside = {i: (centre + draw.normal(size=16) * 0.05).tolist() for i in range(2000, 2020)}
    rows = nearest_by_cosine(spark.createDataFrame([*vectors.items(), *crowd.items(), *beside.items()], schema), F.col("vec_id") >= 2000, 5).collect()
    made = {**vectors, **crowd, **beside}
    unit = {i: np.array(v, np.float32).astype(float) / np.linalg.norm(np.array(v, np.float32).astype(float)) for i, v in made.items()}
    want = {(q, i) for q in beside for i, _ in best({i: float(unit[q] @ v) for i, v in unit.items() if i != q}, 5)}
    assert len({(r.query_id, r.vec_id) for r in rows} & want) >= 0.9 * len(want)


def test_curve_steps_to_a_neighbour():
    grid = np.stack(np.meshgrid(*[np.arange(8)] * 3, indexing="ij"), -1).reshape(-1, 3)
    path = grid[np.argsort(hilbert_keys(grid, 3))]
    assert (np.abs(np.diff(path, axis=0)).sum(axis=1) == 1).all()
