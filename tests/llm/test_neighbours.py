"""Tests for the block matrix nearest-neighbour join against brute-force search."""

import numpy as np
import pytest

from ratewright.definitions import build_report_sql
from ratewright.llm import neighbours
from ratewright.llm.queries import inner_product_neighbours
from tests.comparing import assert_same_rows, run_sql

SCHEMA = "vec_id long, embedding array<float>"


def test_quantization_error_bounds_are_valid_and_tight():
    rng = np.random.default_rng(0)
    queries, candidates = (
        rng.normal(size=(200, 64)) * 10.0 ** rng.integers(-30, 30, (200, 1))
        for _ in range(2)
    )
    lower, upper = neighbours.product_bounds(
        neighbours.quantize(queries), neighbours.quantize(candidates)
    )
    inner_products = queries @ candidates.T
    norm_products = np.outer(*np.linalg.norm([queries, candidates], axis=2))
    assert np.all(
        (lower <= inner_products)
        & (inner_products <= upper)
        & (upper - lower < 0.05 * norm_products)
    )


def test_tiled_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LISTS_PER_MERGE", 3)
    rng = np.random.default_rng(1)
    vectors = (
        (rng.normal(size=(300, 8)) * rng.uniform(0.5, 3, (300, 1)))
        .astype(np.float32)
        .astype(float)
    )
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    edge_cases = [
        None,
        [],
        [0.0] * 8,
        [None, *[9.0] * 7],
        [float("nan")] * 8,
        [float("inf")] * 8,
        [5.0, 5.0],
    ]
    df = spark.createDataFrame(
        [*rows, rows[10], (None, [9.0] * 8), *zip(range(1000, 2000, 10), edge_cases)],
        SCHEMA,
    )
    df = df.selectExpr("*", "0 AS vector", "0 AS score")
    actual = sorted(
        neighbours.nearest_neighbours(
            df.filter("vec_id % 10 = 0"), df, 7, block_rows=25
        ).collect()
    )

    expected = []
    for query_id in range(0, 300, 10):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        top_k = sorted(
            set(range(300)) - {query_id}, key=lambda vec_id: (-scores[vec_id], vec_id)
        )[:7]
        expected += [
            (query_id, rank, vec_id, pytest.approx(scores[vec_id], rel=1e-12))
            for rank, vec_id in enumerate(top_k, 1)
        ]
    assert list(map(tuple, actual)) == expected


def test_handles_fewer_than_k_candidates(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0]), (2, [-3.0, 0.5])], SCHEMA)
    actual = sorted(map(tuple, neighbours.nearest_neighbours(df, df).collect()))
    assert actual == [(1, 1, 2, -2.0), (2, 1, 1, -2.0)]
    assert neighbours.nearest_neighbours(df, df.limit(0)).isEmpty()
    assert neighbours.nearest_neighbours(df.limit(0), df).isEmpty()


def test_report_matches_reference_sql(spark, small_folder):
    expected = run_sql(build_report_sql("inner_product_neighbours"), small_folder)
    assert_same_rows(inner_product_neighbours(spark, small_folder), expected)
