"""Tests for pruned top-k inner product search against a brute-force reference."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import col

from groundtime.llm import jobs, jobs_sql, topk
from groundtime.llm.topk import quantise, summarise_segments, top_inner_products
from groundtime.session import create_small_dataframe
from tests.helpers import assert_matches_sql, assert_rows

VECTORS_SCHEMA = "vec_id long, embedding array<long>"


def reference_top_k(queries, candidates, k):
    for query_id, query in queries:
        scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], start=1)
        )


def test_shorter_segments_give_tighter_distance_bounds():
    a, b = np.random.default_rng(0).integers(-99, 99, (2, 500, 30))
    bounds = [
        np.square(summarise_segments(a, length) - summarise_segments(b, length)).sum(
            axis=1
        )
        for length in (32, 16, 4, 2, 1)
    ]
    assert (np.diff(bounds, axis=0) > -1e-6).all()
    assert bounds[-1] == pytest.approx(np.square(a - b).sum(axis=1))


def test_clustered_vectors_need_fewer_multiplications_than_brute_force(monkeypatch):
    rng = np.random.default_rng(1)
    pair_counts = Counter()
    original_products = topk._products
    vectors = rng.integers(-99, 99, (20, 64))[rng.integers(0, 20, 5000)] + rng.integers(
        -9, 9, (5000, 64)
    )

    def spy_products(matrix, indices, queries):
        result = original_products(matrix, indices, queries)
        pair_counts[matrix.shape[1]] += result.size
        return result

    monkeypatch.setattr(topk, "_products", spy_products)
    candidates = topk._TileVectors.of(vectors, (16, 4))
    scores = [
        score
        for *_, score in topk._find_top_k(
            candidates.part(slice(50)), candidates, [np.arange(5000)] * 50, 5
        )
    ]
    assert (
        np.reshape(scores, (50, 5)) == -np.sort(-vectors[:50] @ vectors.T)[:, :5]
    ).all()
    coarse, fine, exact = (
        pair_counts[width] / (50 * 5000) for width in sorted(pair_counts)
    )
    assert coarse == 1 and fine < 0.6 and exact < 0.1
    assert (
        sum(width * n_pairs for width, n_pairs in pair_counts.items())
        < 0.6 * 64 * 50 * 5000
    )


def test_pruned_and_unpruned_queries_in_same_tile_are_exact():
    """Segment statistics prune most candidates for the constant vectors and almost none for the random ones."""
    rng = np.random.default_rng(3)
    vectors = rng.integers(-99, 99, (900, 64))
    vectors[::4] = rng.integers(-50, 50, (225, 1))
    table = pa.table({"id": range(900), "vector": vectors.tolist()})
    result = topk._search_tile(table[:70], table, 5, (16, 4), True)
    rows = list(enumerate(vectors.tolist()))
    expected = [
        (query_id, vec_id, score, 0)
        for query_id, _, vec_id, score in reference_top_k(rows[:70], rows, 5)
    ]
    assert list(zip(*result.to_pydict().values(), strict=True)) == expected


@pytest.mark.parametrize(
    "blocks",
    [{}, {"query_block": 7, "candidate_block": 50}],
    ids=["few tiles", "many tiles"],
)
def test_search_is_exact_with_many_ties_and_duplicates(spark, blocks):
    vectors = np.random.default_rng(2).integers(-2, 3, (300, 7))
    vectors[::3] = vectors[0]
    rows = list(enumerate(vectors.tolist()))
    df = create_small_dataframe(spark, rows, VECTORS_SCHEMA)
    assert_rows(
        top_inner_products(df.filter("vec_id % 20 = 0"), df, 5, **blocks),
        reference_top_k(rows[::20], rows, 5),
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [2**30 + 1, 2**30]),
        (2, [2**30, 2**30 + 1]),
        (3, []),
        (4, [-5]),
        (5, [0, 0, 7]),
        (6, [2**30, 2**30]),
    ]
    invalid_rows = [(4, [-5]), (4, [9]), (None, [1]), (7, None), (8, [1, None])]
    valid_rows.append((9, [2**31]))
    df = create_small_dataframe(
        spark, valid_rows + invalid_rows, VECTORS_SCHEMA
    ).selectExpr("*", "1 AS score", "2 AS row")
    assert_rows(
        top_inner_products(df, df, 9), reference_top_k(valid_rows, valid_rows, 9)
    )
    assert_rows(top_inner_products(df, df.limit(0), 2), [])
    assert_rows(top_inner_products(df.limit(0), df, 2), [])


def test_large_vectors_raise_only_when_returned_score_overflows(spark):
    vectors = [[1.0, 1.0], [1e7, 0.0], [2.0, 2.0], [1e30, -1e30], [-1e30, 0.0]]
    df = create_small_dataframe(
        spark, enumerate(vectors), "vec_id long, v array<float>"
    )
    df = df.select("vec_id", quantise(col("v"), 256).alias("embedding"))
    result = top_inner_products(df.filter("vec_id = 0"), df, 3)
    assert_rows(
        result, [(0, 1, 1, 10**7 * 256**2), (0, 2, 2, 4 * 256**2), (0, 3, 3, 0)]
    )
    with pytest.raises(PySparkException, match="0 and 4 exceeds a long"):
        top_inner_products(df.filter("vec_id = 0"), df, 4).collect()


def test_quantise_rounds_down_and_maps_non_finite_values_to_null(spark):
    df = create_small_dataframe(
        spark,
        [([0.5, -0.001, float("nan"), float("-inf"), None, 2.0**99],)],
        "v array<float>",
    )
    assert df.select(quantise(col("v"), 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
        2**107,
    ]


def test_job_matches_sql(spark, tiny_tables):
    assert_matches_sql(
        jobs.nearest_embeddings(spark, tiny_tables),
        jobs_sql.NEAREST_EMBEDDINGS,
        tiny_tables,
    )
