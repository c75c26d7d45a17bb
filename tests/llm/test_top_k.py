import math

import numpy as np
import pytest

from reelmart.llm import queries
from reelmart.llm.queries_sql import NEAREST_EMBEDDINGS
from reelmart.llm.top_k import SortedLists, quantize, top_k_inner_product
from tests.llm.corpus import fetch_sql_rows, table, with_conflicting_columns
from tests.support import assert_same_rows

VECTORS_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(query_rows, candidate_rows, k):
    for query_id, query in query_rows:
        scores = [
            (-sum(map(int.__mul__, query, vector)), vec_id)
            for vec_id, vector in candidate_rows
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(sorted(scores)[:k], 1)
        )


def test_nearest_embeddings_match_sql_reference(spark, sample_tables):
    neighbors_df = queries.nearest_embeddings(spark, sample_tables)
    assert neighbors_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "bigint"),
    ]
    assert_same_rows(
        neighbors_df.collect(), fetch_sql_rows(sample_tables, NEAREST_EMBEDDINGS)
    )


@pytest.mark.parametrize("limit", [2, 10**9], ids=["many ties", "beyond doubles"])
def test_multi_block_search_matches_brute_force(spark, limit):
    rows = list(
        enumerate(
            np.random.default_rng(0).integers(-limit, limit + 1, (400, 3)).tolist()
        )
    )
    neighbors_df = top_k_inner_product(
        table(spark, rows[:150], VECTORS_SCHEMA),
        table(spark, rows, VECTORS_SCHEMA),
        4,
        block_rows=64,
    )
    assert_same_rows(neighbors_df.collect(), brute_force_top_k(rows[:150], rows, 4))


def test_score_bound_terminates_search_early():
    vectors = np.random.default_rng(0).normal(0, 1000, (20_000, 3)).round()
    index = SortedLists(np.arange(len(vectors)), vectors)
    query = np.array([[5.0, -2, 1]])
    _, ids, _ = index.best(np.array([-1]), query, 5)
    assert set(ids) == set(np.argsort(-vectors @ query[0])[:5])
    assert index.scored < len(vectors) / 10


def test_handles_edge_case_rows(spark):
    invalid_rows = [
        (None, [1.0]),
        (4, None),
        (5, [1.0, None]),
        (6, [math.nan]),
        (7, [-math.inf]),
    ]
    rows = [
        (0, [1.0, -0.001]),
        (0, [1.0, -0.001]),
        (1, [0.5]),
        (1, [0.5]),
        (2, []),
        (3, [0.0, 0.0]),
        *invalid_rows,
    ]
    embeddings_df = with_conflicting_columns(
        table(spark, rows, "vec_id long, embedding array<float>")
    )
    vectors_df = embeddings_df.withColumn("vector", quantize("embedding", 256))
    neighbors_df = top_k_inner_product(
        vectors_df.filter("vec_id NOT IN (1, 2)"), vectors_df, 5
    )
    assert_same_rows(
        neighbors_df.collect(),
        [
            (0, 1, 1, 256 * 128),
            (0, 2, 2, 0),
            (0, 3, 3, 0),
            (3, 1, 0, 0),
            (3, 2, 1, 0),
            (3, 3, 2, 0),
        ],
    )


def test_returns_empty_without_queries_or_candidates(spark):
    empty_df = table(spark, [], VECTORS_SCHEMA)
    single_df = table(spark, [(1, [1])], VECTORS_SCHEMA)
    assert all(
        top_k_inner_product(*inputs, 5).isEmpty()
        for inputs in (
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        )
    )
