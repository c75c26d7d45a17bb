"""Exact top-k inner product search using Fagin's threshold algorithm.

Queries and candidates are partitioned into blocks, and each pair of blocks is processed by one task. The task sorts
its candidates once per dimension and scans each list from the top for non-negative query weights and from the bottom
for negative ones. The values at the current depth give an upper bound on the score of any unseen candidate, so a query
terminates once its kth result exceeds that bound. The per-block results are then merged.

The search terminates early when a few dimensions dominate the score. On evenly distributed high-dimensional vectors,
an exact result requires scoring nearly every candidate.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.workers import (
    flatten_list_array,
    offsets_to_segment_ids,
    distribute_package,
)
from reelmart.scratch import materialize

# Number of queries that scan the sorted lists together. Batching turns their random accesses into one matrix product.
QUERY_BATCH_SIZE = 128
RESULT_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.int64()}
)


def quantize(embedding: Column | str, scale: int) -> Column:
    """Map each component to ``floor(scale * x)``, or to null if it is null, NaN or infinite."""
    return F.transform(
        embedding,
        lambda x: F.when(F.abs(x) < math.inf, F.floor(x.cast("double") * scale)),
    )


def top_k_inner_product(
    queries: DataFrame, candidates: DataFrame, k: int, block_rows: int = 8192
) -> DataFrame:
    """Return up to ``k`` top-scoring candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need ``vec_id`` and ``vector``, an integer array; other columns are ignored. Ties go to the smaller
    ``vec_id``, and a candidate with the same id as the query is excluded. Rows with a null id, vector or component are
    dropped, duplicates are removed, and shorter vectors are zero-padded. If either input is empty, so is the result.
    A score that overflows 64 bits raises an error.
    """
    if k < 1:
        raise ValueError("k must be positive")
    distribute_package(queries.sparkSession)
    queries, candidates = _prepare_vectors(queries), _prepare_vectors(candidates)
    query_blocks, candidate_blocks = (
        max(1, math.ceil(df.count() / block_rows)) for df in (queries, candidates)
    )
    queries = queries.select(
        "*",
        _block_id(query_blocks).alias("row"),
        _explode_block_ids(candidate_blocks).alias("column"),
    )
    candidates = candidates.select(
        "*",
        _explode_block_ids(query_blocks).alias("row"),
        _block_id(candidate_blocks).alias("column"),
    )

    def search(query_block: pa.Table, candidate_block: pa.Table) -> pa.Table:
        return _search_block(query_block, candidate_block, k)

    block_pairs = queries.groupBy("row", "column").cogroup(
        candidates.groupBy("row", "column")
    )
    block_results = block_pairs.applyInArrow(
        search, "query_id long, vec_id long, score long"
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return block_results.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


class SortedLists:
    """Per-dimension sorted index over one block of candidates. The input must be sorted by id."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        self.ids, self.vectors = ids, vectors
        self.order = np.argsort(vectors, axis=0)
        self.values = np.take_along_axis(vectors, self.order, axis=0)
        self.scored = 0

    def best(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the query ids, candidate ids and scores of each query's top ``k`` candidates."""
        count = len(self.ids)
        # A rank key is score * count plus a tie-breaker that favours the smaller id, so a query's keys are unique.
        rank_keys = np.full((len(queries), k), -math.inf, self.vectors.dtype)
        unseen = np.ones(count, bool)
        active = np.arange(len(queries))
        depth = 0
        while len(active) and unseen.any():
            next_depth = min(count, 2 * depth + 1)
            weights = queries[active]
            from_top = self.order[
                count - next_depth : count - depth, (weights >= 0).any(axis=0)
            ]
            from_bottom = self.order[depth:next_depth, (weights < 0).any(axis=0)]
            to_score = np.union1d(from_top, from_bottom)
            to_score = to_score[unseen[to_score]]
            unseen[to_score] = False

            new_keys = weights @ self.vectors[to_score].T * count + (
                count - 1 - to_score
            ).astype(self.vectors.dtype)
            new_keys[query_ids[active, None] == self.ids[to_score]] = -math.inf
            rank_keys[active] = np.partition(
                np.hstack([rank_keys[active], new_keys]), -k, axis=1
            )[:, -k:]
            self.scored += new_keys.size

            highest = self.values[count - next_depth]
            lowest = self.values[next_depth - 1]
            upper_bound = (
                np.maximum(weights, 0) @ highest + np.minimum(weights, 0) @ lowest
            )
            active = active[rank_keys[active].min(axis=1) < (upper_bound + 1) * count]
            depth = next_depth
        rows, cols = np.nonzero(rank_keys > -math.inf)
        scores = rank_keys[rows, cols] // count
        tie_breakers = rank_keys[rows, cols] % count
        return (
            query_ids[rows],
            self.ids[count - 1 - tie_breakers.astype(np.int64)],
            scores.astype(np.int64),
        )


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    if not len(queries) or not len(candidates):
        return RESULT_SCHEMA.empty_table()
    candidates = candidates.sort_by("vec_id")
    vectors = _to_matrix(
        pa.chunked_array(queries["vector"].chunks + candidates["vector"].chunks)
    )
    # Doubles are fast, and exact while all rank keys stay below 2^53. Beyond that, fall back to Python integers.
    max_rank_key = (
        np.square(vectors, dtype=np.float64).sum(axis=1).max() * vectors.shape[1] + 2
    ) * len(candidates)
    vectors = vectors.astype(np.float64 if max_rank_key < 2**53 else object)
    index = SortedLists(candidates["vec_id"].to_numpy(), vectors[len(queries) :])
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = vectors[: len(queries)]
    batches = (
        slice(start, start + QUERY_BATCH_SIZE)
        for start in range(0, len(queries), QUERY_BATCH_SIZE)
    )
    results = [
        index.best(query_ids[batch], query_vectors[batch], k) for batch in batches
    ]
    return pa.table(
        [np.concatenate(column) for column in zip(*results, strict=True)],
        schema=RESULT_SCHEMA,
    )


def _to_matrix(vectors: pa.ChunkedArray) -> np.ndarray:
    values, offsets = flatten_list_array(vectors)
    rows = offsets_to_segment_ids(offsets)
    matrix = np.zeros((len(vectors), max(np.diff(offsets).max(), 1)), np.int64)
    matrix[rows, np.arange(len(values)) - offsets[rows]] = values
    return matrix


def _prepare_vectors(df: DataFrame) -> DataFrame:
    typed = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return materialize(
        typed.filter(
            F.col("vec_id").isNotNull() & ~F.exists("vector", F.isnull)
        ).distinct()
    )


def _block_id(num_blocks: int) -> Column:
    return F.pmod(F.xxhash64("vec_id"), F.lit(num_blocks)).cast("int")


def _explode_block_ids(num_blocks: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(num_blocks - 1)))
