"""Tests for physical plan properties that determine performance at scale."""

import re
from contextlib import redirect_stdout
from io import StringIO

import pytest
from pyspark.sql import DataFrame

from reelmart.queries import analytics, extract, quality, transform

SINGLE_PLAN_QUERIES = [
    extract.parse_cpi_payloads,
    extract.fallback_ratings,
    transform.movie_measures,
    transform.movie_genres,
    transform.latest_vote_ratings,
    analytics.genre_revenue,
    analytics.top_rated_clusters,
    analytics.cpi_vs_boxoffice,
    analytics.latest_validation_report,
    analytics.genre_revenue_trend,
    analytics.genre_revenue_fractional,
    analytics.cpi_boxoffice_correlation,
    analytics.boxoffice_calendar_totals,
    analytics.top_movies_per_genre,
    analytics.cluster_profile,
    analytics.cluster_migration,
    quality.custom_checks,
    quality.constraint_report,
    quality.failing_rows,
    quality.transform_audit,
    quality.reconcile_delivery,
]


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_plan_operators(df: DataFrame) -> list[str]:
    """Return the physical plan's operator names in bottom-up order, starting from the scans."""
    return re.findall(r"^\(\d+\) (\w+)", get_query_plan(df), re.MULTILINE)


@pytest.mark.usefixtures("like_a_large_cluster")
@pytest.mark.parametrize("query", SINGLE_PLAN_QUERIES)
def test_plan_has_no_forced_broadcast_cartesian_product_or_python_udf(
    spark, small_tables, query
):
    operators = " ".join(get_plan_operators(query(spark, small_tables)))
    assert "Scan" in operators and not re.search(
        "Broadcast|Cartesian|Python|Pandas|Arrow", operators
    )


def test_aggregate_ratings_prunes_columns_and_partially_aggregates_before_single_shuffle(
    spark, small_tables
):
    aggregated_df = transform.aggregate_ratings(spark, small_tables)
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in get_query_plan(
        aggregated_df
    )
    operators = [
        name
        for name in get_plan_operators(aggregated_df)
        if name in ("HashAggregate", "Exchange")
    ]
    assert operators == ["HashAggregate", "Exchange", "HashAggregate"]


@pytest.mark.parametrize(
    "query", [transform.clean_movies, analytics.top_movies_per_genre]
)
def test_ranking_windows_apply_group_limit_before_shuffle(spark, small_tables, query):
    assert "WindowGroupLimit Exchange" in " ".join(
        get_plan_operators(query(spark, small_tables))
    )


@pytest.mark.usefixtures("like_a_large_cluster")
def test_measures_shuffle_movies_and_votes_once_each(spark, small_tables):
    assert (
        get_plan_operators(transform.movie_measures(spark, small_tables)).count(
            "Exchange"
        )
        == 2
    )


def test_genre_revenue_uses_predicate_pushdown_and_column_pruning(spark, small_tables):
    plan = get_query_plan(analytics.genre_revenue(spark, small_tables))
    assert re.search(r"PushedFilters: .*IsNotNull\(revenue_usd\)", plan)
    assert (
        "struct<movie_key:bigint,avg_rating:decimal(4,3),revenue_usd:decimal(14,2)>"
        in plan
    )
