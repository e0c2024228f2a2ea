"""Nearest neighbour search by inner product, implemented as a block matrix join.

Queries and candidates are hash-partitioned into blocks, and each pair of blocks is one tile of the score
matrix. A tile is multiplied in int8, with a bound on each product's quantisation error. Only pairs
that could be in the top k within that bound are rescored in double precision, so the result
matches a brute-force search. Per-tile top-k lists are combined by heap merges with bounded fan-in.
"""

from __future__ import annotations

import heapq
import itertools
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewright.llm.batches import to_list_array, counts_to_offsets
from ratewright.sources.scratch import materialize

LISTS_PER_MERGE = 64
MAX_PRODUCTS_PER_CHUNK = 1 << 19
RANKING_SCHEMA = pa.schema(
    [
        ("query_id", pa.int64()),
        ("ids", pa.list_(pa.int64())),
        ("scores", pa.list_(pa.float64())),
    ]
)
RANKING_DDL = "query_id long, ids array<long>, scores array<double>"


class QuantizedVectors(NamedTuple):
    """Vectors approximated as `codes * scales`, with the L2 norms of the approximations and of their errors."""

    codes: np.ndarray
    scales: np.ndarray
    lengths: np.ndarray
    errors: np.ndarray


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, k: int = 20, block_rows: int = 8192
) -> DataFrame:
    """Return `query_id`, `rank` (1-based), `vec_id` and `score` for each query's top k candidates by inner product.

    Both inputs have `vec_id` and `embedding`. A query never matches its own id, and ties go to the
    smaller id. Null ids are excluded, as are vectors that are null, empty, zero, or have a null or
    non-finite component. Only vectors of equal dimension are compared. Vectors that share an id are
    deduplicated by keeping the lexicographically greatest.

    Args:
        block_rows: approximate number of rows per query or candidate block. Larger blocks shuffle less data.
    """
    if k < 1:
        raise ValueError("k must be positive")
    queries, candidates = _filter_valid_vectors(queries), _filter_valid_vectors(
        candidates
    )
    n_tile_rows, n_tile_columns = (
        max(1, -(-df.count() // block_rows)) for df in (queries, candidates)
    )

    def assign_tiles(
        df: DataFrame,
        block_column: str,
        n_blocks: int,
        replica_column: str,
        n_replicas: int,
    ) -> DataFrame:
        bucketed = df.withColumn(
            block_column, F.pmod(F.xxhash64("vec_id"), F.lit(n_blocks)).cast("int")
        )
        return bucketed.withColumn(
            replica_column, F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return pa.Table.from_batches(
            _search_tile(query_block, candidate_block, k), RANKING_SCHEMA
        )

    rankings = (
        assign_tiles(queries, "tile_row", n_tile_rows, "tile_column", n_tile_columns)
        .groupBy("tile_row", "tile_column")
        .cogroup(
            assign_tiles(
                candidates, "tile_column", n_tile_columns, "tile_row", n_tile_rows
            ).groupBy("tile_row", "tile_column")
        )
        .applyInArrow(search, RANKING_DDL)
    )
    while n_tile_columns > 1:
        n_tile_columns = -(-n_tile_columns // LISTS_PER_MERGE)
        merge_groups = rankings.groupBy(
            "query_id", F.pmod(F.xxhash64("ids"), F.lit(n_tile_columns)).alias("heap")
        )
        partial_rankings = merge_groups.agg(
            F.collect_list(F.struct("ids", "scores")).alias("lists")
        )
        rankings = partial_rankings.mapInArrow(partial(_merge_batches, k), RANKING_DDL)
    hits = rankings.select(
        "query_id", F.posexplode(F.arrays_zip("ids", "scores")).alias("place", "hit")
    )
    return hits.selectExpr(
        "query_id", "place + 1 AS rank", "hit.ids AS vec_id", "hit.scores AS score"
    )


def quantize(vectors: np.ndarray) -> QuantizedVectors:
    scales = np.maximum(np.abs(vectors).max(axis=1) / 127, np.finfo(float).tiny)
    scaled = vectors / scales[:, None]
    codes = np.rint(scaled)
    norms = np.linalg.norm(codes, axis=1) * scales
    # Add a small margin for floating-point rounding error.
    errors = np.linalg.norm(scaled - codes, axis=1) * scales + 1e-9 * norms
    return QuantizedVectors(codes.astype(np.int8), scales, norms, errors)


def product_bounds(
    queries: QuantizedVectors, candidates: QuantizedVectors
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on all inner products, using the Cauchy-Schwarz inequality."""
    # BLAS has no int8 kernel, but multiplying the codes as floats is exact as long as the sums fit in the mantissa.
    exact_dtype = np.float32 if queries.codes.shape[1] * 127**2 < 2**24 else np.float64
    estimates = (
        queries.codes.astype(exact_dtype) @ candidates.codes.astype(exact_dtype).T
    ) * candidates.scales
    estimates *= queries.scales[:, None]
    candidate_norm_bounds = np.stack(
        [candidates.lengths + candidates.errors, candidates.errors]
    )
    margins = np.column_stack([queries.errors, queries.lengths]) @ candidate_norm_bounds
    return estimates - margins, estimates + margins


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    all_finite = "forall(vector, x -> coalesce(abs(x) < double('inf'), false))"
    valid_vectors = (
        vectors.selectExpr("cast(vec_id AS long) AS vec_id", "embedding AS vector")
        .filter(f"vec_id IS NOT NULL AND {all_finite} AND exists(vector, x -> x != 0)")
        .groupBy("vec_id")
        .agg(F.max("vector").alias("vector"))
    )
    return materialize(valid_vectors, "vectors")


def _group_by_dimension(block: pa.Table) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each vector dimension in the block to its ids and vector matrix."""
    dimensions = pc.list_value_length(block["vector"])
    tables = {
        dim: block.filter(pc.equal(dimensions, dim))
        for dim in dimensions.unique().to_pylist()
    }
    return {
        dim: (
            table["vec_id"].to_numpy(),
            pc.list_flatten(table["vector"]).to_numpy().astype(float).reshape(-1, dim),
        )
        for dim, table in tables.items()
    }


def _search_tile(
    query_block: pa.Table, candidate_block: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    queries = _group_by_dimension(query_block)
    candidates = _group_by_dimension(candidate_block)
    for dimension in queries.keys() & candidates.keys():
        candidate_ids, candidate_vectors = candidates[dimension]
        quantized_candidates = quantize(candidate_vectors)
        candidate_components = np.ascontiguousarray(candidate_vectors.T)
        chunk_size = max(1, MAX_PRODUCTS_PER_CHUNK // len(candidate_ids))
        for start in range(0, len(queries[dimension][0]), chunk_size):
            query_ids, query_vectors = (
                array[start : start + chunk_size] for array in queries[dimension]
            )
            lower, upper = product_bounds(quantize(query_vectors), quantized_candidates)
            # Prune against the top k + 1, since one of them may be the query itself.
            threshold_index = max(len(candidate_ids) - k - 1, 0)
            thresholds = np.partition(lower, threshold_index, axis=1)[
                :, threshold_index, None
            ]
            rows, columns = np.nonzero(
                ~(upper < thresholds) & (candidate_ids != query_ids[:, None])
            )

            # Sum in component order so that identical vectors get identical scores in every tile.
            scores = np.zeros(len(rows))
            for query_component, candidate_component in zip(
                query_vectors.T, candidate_components
            ):
                scores += query_component[rows] * candidate_component[columns]

            order = np.lexsort((candidate_ids[columns], -scores, rows))
            candidate_counts = np.bincount(rows, minlength=len(query_ids))
            top_k = order[
                np.arange(len(rows)) - counts_to_offsets(candidate_counts)[rows] < k
            ]
            offsets = counts_to_offsets(np.minimum(candidate_counts, k))
            list_arrays = [
                to_list_array(values, offsets)
                for values in (candidate_ids[columns[top_k]], scores[top_k])
            ]
            yield pa.record_batch([query_ids, *list_arrays], RANKING_SCHEMA)


def _merge_batches(
    k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, scores = [], []
        for partial_rankings in batch["lists"]:
            rankings = (
                zip(ranking["ids"], ranking["scores"])
                for ranking in partial_rankings.as_py()
            )
            top_k = list(
                itertools.islice(
                    heapq.merge(*rankings, key=lambda hit: (-hit[1], hit[0])), k
                )
            )
            ids.append([vec_id for vec_id, _ in top_k])
            scores.append([score for _, score in top_k])
        yield pa.record_batch([batch["query_id"], ids, scores], RANKING_SCHEMA)
