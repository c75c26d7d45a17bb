"""Verify k-means invariants with NumPy, using features computed in DuckDB."""

import numpy as np
import pandas as pd
import pytest

from reelmart.models import tiers
from reelmart.queries import models, models_sql, transform_sql
from reelmart.queries.workspace import get_movie_measures
from reelmart.schemas import MOVIE_FACTS
from reelmart.scratch import materialize
from tests.support import make_df, collect_sorted_rows, fetch_sql_df

TIER_FUNCTIONS = [
    tiers.with_tiers,
    tiers.repeatable_tiers,
    tiers.extended_tiers,
    tiers.sweep,
]


class ClusteredMovies:
    """Ratings and standardized features of the clustered movies, sorted by movie_id."""

    def __init__(self, tables_dir: str):
        self.tables_dir = tables_dir
        scored_pdf = (
            fetch_sql_df(tables_dir, models_sql.SCORED_MOVIES)
            .set_index("movie_id")
            .sort_index()
        )
        self.ratings = scored_pdf.avg_rating
        self.features = scored_pdf.drop(columns="avg_rating")

    def add_budget_decade_and_genres(self) -> None:
        select_list = "movie_id, len(budget::VARCHAR)::DOUBLE AS digits, (year(release_date) // 10 * 10)::DOUBLE AS decade"
        extra_pdf = fetch_sql_df(
            self.tables_dir, f"SELECT {select_list} FROM ({transform_sql.CLEAN_MOVIES})"
        )
        extra_pdf = extra_pdf.set_index("movie_id").reindex(self.features.index)
        genres_pdf = fetch_sql_df(self.tables_dir, transform_sql.MOVIE_GENRES)
        genre_flags = pd.crosstab(genres_pdf.movie_id, genres_pdf.genre_name).clip(
            upper=1
        )
        self.features = (
            self.features.join((extra_pdf - extra_pdf.mean()) / extra_pdf.std())
            .join(genre_flags)
            .fillna(0)
        )

    def labels_in(self, result_pdf: pd.DataFrame) -> pd.Series:
        assert sorted(result_pdf.movie_id) == list(self.features.index)
        return result_pdf.set_index("movie_id").rating_cluster.sort_index()

    def distances(self, labels: pd.Series) -> np.ndarray:
        centroids = self.features.groupby(labels).mean().to_numpy()
        return ((self.features.to_numpy()[:, np.newaxis] - centroids) ** 2).sum(axis=2)

    def own_distances(self, labels: pd.Series) -> np.ndarray:
        return self.distances(labels)[np.arange(len(labels)), labels]

    def settled_share(self, labels: pd.Series) -> float:
        return np.mean(
            self.own_distances(labels) <= self.distances(labels).min(axis=1) + 1e-9
        )

    def cost_against_thirds(self, labels: pd.Series) -> float:
        tertile_labels = (
            (self.ratings.rank(method="first") - 1) * 3 // len(labels)
        ).astype(int)
        return (
            self.own_distances(labels).sum() / self.own_distances(tertile_labels).sum()
        )

    def assert_numbered_by_rating(self, labels: pd.Series, k: int) -> None:
        mean_ratings = self.ratings.groupby(labels).mean()
        assert (
            list(mean_ratings.index) == list(range(k))
            and mean_ratings.is_monotonic_increasing
        )


def make_measures_df(spark, points: list[tuple]):
    columns = ("movie_id", *tiers.MEASURES)
    rows = [
        dict(zip(columns, (movie_id, *point), strict=True))
        for movie_id, point in enumerate(points)
    ]
    return make_df(spark, MOVIE_FACTS, rows).drop("rating_cluster")


def test_tiers_converge_and_cost_does_not_exceed_tertile_baseline(spark, tables_dir):
    movies = ClusteredMovies(tables_dir)
    labels = movies.labels_in(models.rating_clusters(spark, tables_dir).toPandas())
    movies.assert_numbered_by_rating(labels, 3)
    assert movies.settled_share(labels) == 1
    assert movies.cost_against_thirds(labels) <= 1


def test_mllib_tiers_converge_and_are_ordered_by_rating(spark, tables_dir):
    movies = ClusteredMovies(tables_dir)
    labels = movies.labels_in(
        models.rating_clusters_mllib(spark, tables_dir).toPandas()
    )
    movies.assert_numbered_by_rating(labels, 3)
    assert movies.settled_share(labels) >= 0.98


def test_extended_tiers_converge_on_full_feature_set(spark, tables_dir):
    movies = ClusteredMovies(tables_dir)
    movies.add_budget_decade_and_genres()
    labels = movies.labels_in(
        models.rating_clusters_extended(spark, tables_dir).toPandas()
    )
    movies.assert_numbered_by_rating(labels, 3)
    assert movies.settled_share(labels) == 1
    assert movies.cost_against_thirds(labels) <= 1


def test_sweep_reports_correct_distances_and_costs(spark, tables_dir):
    movies = ClusteredMovies(tables_dir)
    results_by_k = models.cluster_count_sweep(spark, tables_dir).toPandas().groupby("k")
    assert list(results_by_k.groups) == [2, 3, 4, 5, 6]
    for k, result_pdf in results_by_k:
        labels = movies.labels_in(result_pdf)
        sq_distances = movies.own_distances(labels)
        movies.assert_numbered_by_rating(labels, k)
        assert movies.settled_share(labels) == 1
        np.testing.assert_allclose(
            result_pdf.sort_values("movie_id").sq_distance, sq_distances, atol=1e-9
        )
        np.testing.assert_allclose(result_pdf.cost, sq_distances.sum())
        assert sq_distances.sum() <= 0.9 * movies.own_distances(labels * 0).sum()


@pytest.mark.parametrize("assign", TIER_FUNCTIONS)
def test_labels_do_not_depend_on_partitioning(spark, sample_tables, assign):
    measures_df = get_movie_measures(spark, sample_tables)
    single_partition_rows, multi_partition_rows = (
        collect_sorted_rows(
            assign(materialize(measures_df.repartition(num_partitions))).select(
                "movie_id", "rating_cluster"
            )
        )
        for num_partitions in (1, 7)
    )
    assert single_partition_rows == multi_partition_rows


@pytest.mark.parametrize(
    "assign", [tiers.with_tiers, tiers.extended_tiers, tiers.mllib_tiers]
)
@pytest.mark.parametrize(
    "ratings, expected",
    [
        ([3.0], [0]),
        ([0.1] * 7, [0] * 7),
        ([4.0, 2.0, 4.0], [1, 0, 1]),
        ([3.0] * 50 + [3.0001, 5.0], [0] * 50 + [1, 2]),
    ],
    ids=["one movie", "all equal", "two points", "nearly all equal"],
)
def test_assigns_one_tier_per_distinct_point_up_to_three(
    spark, assign, ratings, expected
):
    labelled_df = assign(
        make_measures_df(spark, [(rating, 5, 0.1) for rating in ratings])
    )
    assert collect_sorted_rows(
        labelled_df.select("movie_id", "rating_cluster")
    ) == list(enumerate(expected))


def test_movie_with_null_measure_has_null_tier(spark):
    labelled_df = tiers.with_tiers(
        make_measures_df(
            spark, [(1.0, 1, 1.0), (None, 0, 1.0), (2.0, 1, None), (2.0, 1, 1.0)]
        )
    )
    assert collect_sorted_rows(labelled_df.select("movie_id", "rating_cluster")) == [
        (0, 0),
        (1, None),
        (2, None),
        (3, 1),
    ]
