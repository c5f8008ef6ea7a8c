"""Exact top-k inner product search, pruned using segment means and standard deviations at several resolutions.

Split two vectors into segments of length ``n`` with means ``m`` and standard deviations ``s``. Their squared
distance is at least the sum of ``n * ((m - m')² + (s - s')²)`` over the segments, and finer segments give
a tighter bound (Hwang, Han and Ahn, "A Fast Nearest Neighbor Search Algorithm by Nonlinear Embedding",
2012). These summaries preserve each vector's norm, so the inner product of two summaries is an upper
bound on the inner product of the vectors.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    floor,
    forall,
    format_string,
    isnotnull,
    lit,
    pmod,
    raise_error,
    row_number,
    sequence,
    transform,
    when,
    xxhash64,
)

from groundtime.functions.values import named
from groundtime.llm.frames import materialise
from groundtime.session import get_parallelism

_INT64_INFO = np.iinfo(np.int64)
# Upper bounds are increased by this fraction of the product of the norms, which far exceeds any rounding error.
_ROUNDING_TOLERANCE = 1e-9
_QUERIES_AT_ONCE, _NEARLY_ALL = 32, 0.8
_TILE_RESULT_SCHEMA = "query_id long, vec_id long, score long, overflow long"


def quantise(vector: Column, scale: int) -> Column:
    """Return ``floor(scale * x)`` for each component, as a double since it may overflow a long. Null if not finite."""
    scaled = transform(vector, lambda x: x.cast("double") * scale)
    return transform(
        scaled,
        lambda x: when(F.abs(x) < 2.0**53, floor(x)).when(F.abs(x) < math.inf, x),
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    *,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    skip_own_id: bool = True,
    segment_lengths: Sequence[int] = (16, 4),
    query_block: int = 8192,
    candidate_block: int = 32_768,
) -> DataFrame:
    """Return the top ``k`` candidates per query as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

    Ids are integers and vectors are integer-valued arrays of any magnitude, so scores are exact; ties are broken by
    ascending id. The inputs are partitioned into blocks of about ``query_block`` and ``candidate_block`` rows, and
    each task searches one tile: a query block paired with a candidate block. Nothing is broadcast.

    Rows are dropped if the id, the vector or any component is null or not finite. An error is raised if a
    returned score would overflow a long. Shorter vectors are zero-padded. Rows are deduplicated by id, keeping
    the smallest vector. Other columns are ignored. A query with fewer than ``k`` candidates returns all of
    them, and a query with none returns no rows.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, candidates = (
        materialise(_select_valid_vectors(df, id_col, vector_col))
        for df in (queries, candidates)
    )
    grid_rows = math.ceil(queries.count() / query_block) or 1
    grid_cols = max(
        math.ceil(candidates.count() / candidate_block),
        math.ceil(get_parallelism(queries.sparkSession) / grid_rows),
    )

    def group_by_tile(
        vectors: DataFrame,
        block_col: str,
        n_blocks: int,
        replica_col: str,
        n_replicas: int,
    ) -> DataFrame:
        block = pmod(xxhash64(lit(block_col), "id"), lit(n_blocks)).cast("int")
        replicated = vectors.select(
            "*",
            block.alias(block_col),
            explode(sequence(lit(0), lit(n_replicas - 1))).alias(replica_col),
        )
        return replicated.repartition(grid_rows * grid_cols, "row", "column").groupBy(
            "row", "column"
        )

    def search(tile_queries: pa.Table, tile_candidates: pa.Table) -> pa.Table:
        return _search_tile(
            tile_queries, tile_candidates.sort_by("id"), k, segment_lengths, skip_own_id
        )

    tiles = group_by_tile(queries, "row", grid_rows, "column", grid_cols)
    tiles = tiles.cogroup(
        group_by_tile(candidates, "column", grid_cols, "row", grid_rows)
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(
            desc("overflow"), desc("score"), "vec_id"
        )
    )
    top_k = (
        tiles.applyInArrow(search, _TILE_RESULT_SCHEMA)
        .withColumn("rank", rank)
        .filter(col("rank") <= k)
    )
    overflow_error = raise_error(
        format_string(
            "The score of vectors %d and %d exceeds a long", "query_id", "vec_id"
        )
    )
    score = when(col("overflow") == 0, col("score")).otherwise(overflow_error)
    return top_k.select("query_id", "rank", "vec_id", score.alias("score"))


def summarise_segments(vectors: np.ndarray, segment_length: int) -> np.ndarray:
    """Return the means and standard deviations of each vector's segments, scaled to preserve the vector's norm."""
    padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % segment_length)))
    segments = padded.reshape(
        len(padded), padded.shape[1] // segment_length, segment_length
    )
    return math.sqrt(segment_length) * np.hstack(
        [segments.mean(axis=2), segments.std(axis=2)]
    )


def _select_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        named(id_col).cast("long").alias("id"), named(vector_col).alias("vector")
    )
    non_integer_error = raise_error(
        "Components must be whole numbers; quantise the vectors first"
    )
    is_integral = forall(
        "vector",
        lambda x: when(x % 1 == 0, True).when(F.abs(x) < math.inf, non_integer_error),
    )
    return (
        vectors.filter(isnotnull("id") & is_integral)
        .groupBy("id")
        .agg(F.min("vector").alias("vector"))
    )


class _TileVectors(NamedTuple):
    """A tile's vectors as original values and as doubles, with their norms and coarse-to-fine segment summaries."""

    whole: np.ndarray
    doubles: np.ndarray
    norms: np.ndarray
    levels: Sequence[np.ndarray]

    @classmethod
    def of(cls, vectors: np.ndarray, segment_lengths: Sequence[int]) -> _TileVectors:
        doubles = vectors.astype(float, copy=False)
        norms = np.linalg.norm(vectors, axis=1)
        tolerance = math.sqrt(_ROUNDING_TOLERANCE) * norms
        return cls(
            vectors,
            doubles,
            norms,
            [
                np.column_stack([summarise_segments(vectors, n), tolerance])
                for n in segment_lengths
            ],
        )

    def part(self, places: int | slice) -> _TileVectors:
        return _TileVectors(
            *(field[places] for field in self[:-1]),
            [level[places] for level in self.levels],
        )


def _search_tile(
    queries: pa.Table,
    candidates: pa.Table,
    k: int,
    segment_lengths: Sequence[int],
    skip_own_id: bool,
) -> pa.Table:
    candidate_ids = candidates["id"].to_numpy()
    results = []
    width = max(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 0
        for table in (queries, candidates)
    )
    query_vecs, candidate_vecs = (
        _TileVectors.of(_to_matrix(table, width), segment_lengths)
        for table in (queries, candidates)
    )
    for batch in (
        slice(start, start + _QUERIES_AT_ONCE)
        for start in range(0, len(queries), _QUERIES_AT_ONCE)
    ):
        query_ids = queries["id"][batch].to_pylist()
        eligible = [
            np.flatnonzero((candidate_ids != query_id) | (not skip_own_id))
            for query_id in query_ids
        ]
        for query_idx, candidate_idx, score in _find_top_k(
            query_vecs.part(batch), candidate_vecs, eligible, k
        ):
            clipped = min(max(score, _INT64_INFO.min), _INT64_INFO.max)
            results.append(
                (
                    query_ids[query_idx],
                    candidate_ids[candidate_idx],
                    clipped,
                    (score > clipped) - (score < clipped),
                )
            )
    return pa.table(
        list(np.array(results, np.int64).reshape(-1, 4).T),
        ["query_id", "vec_id", "score", "overflow"],
    )


def _find_top_k(
    queries: _TileVectors, candidates: _TileVectors, places: list[np.ndarray], k: int
) -> Iterator[tuple[int, int, int]]:
    """Yield ``(query index, candidate index, score)`` for each query's top ``k`` candidates.

    ``places`` holds each query's eligible candidate indices in ascending order. At each level, the few
    candidates with the highest upper bounds are scored exactly to set a pruning threshold. Candidates whose
    bound is below it are pruned, and those remaining after the last level are scored exactly.
    """
    places, thresholds, n_probes = list(places), [-math.inf] * len(places), 4 * k
    for query_summaries, candidate_summaries in zip(
        queries.levels, candidates.levels, strict=True
    ):
        for i, bounds in enumerate(
            _compute_group_products(candidate_summaries, places, query_summaries)
        ):
            if len(bounds) > n_probes:
                query = queries.part(i)
                probes = places[i][np.argpartition(bounds, -n_probes)[-n_probes:]]
                probe_scores = _ensure_exact_scores(
                    _products(candidates.doubles, probes, query.doubles),
                    query,
                    candidates,
                    probes,
                )
                thresholds[i] = max(thresholds[i], float(np.sort(probe_scores)[-k]))
                places[i] = places[i][bounds >= thresholds[i]]
    for i, products in enumerate(
        _compute_group_products(candidates.doubles, places, queries.doubles)
    ):
        scores = _ensure_exact_scores(products, queries.part(i), candidates, places[i])
        top_indices = (
            np.flatnonzero(scores >= np.partition(scores, -k)[-k])
            if len(scores) > k
            else np.arange(len(scores))
        )
        for j in top_indices[np.argsort(-scores[top_indices], kind="stable")[:k]]:
            yield i, places[i][j], int(scores[j])


def _ensure_exact_scores(
    scores: np.ndarray,
    query: _TileVectors,
    candidates: _TileVectors,
    places: np.ndarray,
) -> np.ndarray:
    """Recompute scores with Python integers where a sum could exceed 2**53, above which doubles lose precision."""
    if len(
        large := np.flatnonzero(candidates.norms.take(places) * query.norms >= 2.0**52)
    ):
        scores = scores.astype(object)
        scores[large] = [
            math.sumprod(map(int, candidates.whole[i]), map(int, query.whole))
            for i in places[large]
        ]
    return scores


def _compute_group_products(
    matrix: np.ndarray, places: Sequence[np.ndarray], vectors: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield each vector's inner products with the rows of ``matrix`` indexed by its entry in ``places``.

    Vectors that still need nearly all rows share one matrix multiplication, which is much faster than
    gathering rows for each vector.
    """
    unpruned = [
        i
        for i, indices in enumerate(places)
        if len(indices) >= _NEARLY_ALL * len(matrix)
    ]
    full_products = dict(
        zip(unpruned, _products(matrix, slice(None), vectors[unpruned]), strict=True)
    )
    for i, indices in enumerate(places):
        yield (
            full_products[i].take(indices)
            if i in full_products
            else _products(matrix, indices, vectors[i])
        )


def _products(
    matrix: np.ndarray, places: np.ndarray | slice, vectors: np.ndarray
) -> np.ndarray:
    return vectors @ matrix[places].T


def _to_matrix(table: pa.Table, width: int) -> np.ndarray:
    lengths = pc.list_value_length(table["vector"]).to_numpy()
    values = pc.list_flatten(table["vector"]).to_numpy()
    matrix = np.zeros((len(table), width), np.promote_types(values.dtype, np.int64))
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix
