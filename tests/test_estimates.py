"""Test that sketch estimates match the exact results within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter
from itertools import product

import pytest

from reelmart.analytics.estimates import find_most_rated_movies
from reelmart.queries import analytics, analytics_sql
from tests.support import collect_sorted_rows, fetch_sql_rows


@pytest.fixture(params=["large_tables", "awkward_tables"])
def sketched_tables(request) -> str:
    """Return the large or edge-case dataset path. The sample tables are too small to fill a sketch."""
    return request.getfixturevalue(request.param)


def assert_heavy_hitters(
    actual: list[tuple], counts: dict[int, int], min_share: float
) -> None:
    total = sum(counts.values())
    assert {movie for movie, count in counts.items() if count >= min_share * total} <= {
        movie for movie, *_ in actual
    }
    for movie, estimate, total_votes in actual:
        assert total_votes == total
        assert counts[movie] >= min_share / 2 * total >= abs(estimate - counts[movie])


def test_approx_genre_audience_is_within_five_percent(spark, sketched_tables):
    exact = sorted(fetch_sql_rows(sketched_tables, analytics_sql.EXACT_GENRE_AUDIENCE))
    estimated = collect_sorted_rows(
        analytics.approx_genre_audience(spark, sketched_tables)
    )
    assert [row[:2] for row in estimated] == [row[:2] for row in exact]
    assert [row[2] for row in estimated] == pytest.approx(
        [row[2] for row in exact], rel=0.05, abs=2
    )


def test_approx_quantiles_are_observed_values_within_half_percent_rank_error(
    spark, sketched_tables
):
    revenues = dict(fetch_sql_rows(sketched_tables, analytics_sql.GENRE_REVENUE_VALUES))
    estimated = collect_sorted_rows(
        analytics.approx_revenue_quantiles(spark, sketched_tables)
    )
    assert [row[:2] for row in estimated] == sorted(
        product(revenues, (25, 50, 75, 90, 99))
    )
    assert estimated == sorted(estimated, key=lambda row: (row[0], row[3]))
    for genre, pct, count, value in estimated:
        assert count == len(revenues[genre]) and value in revenues[genre]
        assert bisect_left(revenues[genre], value) <= (pct / 100 + 0.005) * count + 1
        assert bisect_right(revenues[genre], value) >= (pct / 100 - 0.005) * count - 1


def test_approx_most_rated_finds_heavy_hitters(spark, sketched_tables):
    counts = dict(fetch_sql_rows(sketched_tables, analytics_sql.EXACT_VOTE_COUNTS))
    assert_heavy_hitters(
        collect_sorted_rows(analytics.approx_most_rated(spark, sketched_tables)),
        counts,
        0.001,
    )


@pytest.mark.parametrize(
    "heavy",
    ["id < 12000", "id >= 88000", "id % 25 < 3"],
    ids=["first", "last", "mixed"],
)
def test_finds_heavy_hitters_when_cardinality_far_exceeds_sketch_capacity(spark, heavy):
    votes_df = spark.range(100_000, numPartitions=5).selectExpr(
        f"if({heavy}, -floor(sqrt(id % 121)), id) AS movie_id"
    )
    counts = Counter(votes_df.toPandas().movie_id)
    assert_heavy_hitters(
        collect_sorted_rows(find_most_rated_movies(votes_df, share=0.01)), counts, 0.01
    )
