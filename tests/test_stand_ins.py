"""Test the distributions of the synthetic fallback data against a NumPy reference simulation."""

import math

import numpy as np
import pandas as pd
import pytest

from reelmart.queries import extract
from reelmart.session import sql_settings
from reelmart.sources import stand_ins
from tests.support import collect_sorted_rows, fetch_sql_rows

NUM_SIMULATIONS = 400_000


@pytest.fixture
def random() -> np.random.Generator:
    return np.random.default_rng(0)


def assert_same_distribution(values: pd.Series, simulated: np.ndarray) -> None:
    """Assert that the Kolmogorov-Smirnov distance between the samples is below ``3 / sqrt(len(values))``."""
    points = np.union1d(values, simulated)
    cdfs = [
        np.searchsorted(np.sort(sample), points, side="right") / len(sample)
        for sample in (values, simulated)
    ]
    assert np.abs(cdfs[0] - cdfs[1]).max() < 3 / math.sqrt(len(values)), values.name


def test_synthetic_movies_match_expected_distributions(spark, large_tables, random):
    movies = extract.fallback_movies(spark, large_tables).toPandas()
    ((source_count,),) = fetch_sql_rows(large_tables, "SELECT count(*) FROM raw_movies")
    assert sorted(movies.movie_id) == list(range(1, source_count + 1))
    assert movies.notna().all(axis=None)
    assert (movies.title == "Synthetic Movie #" + movies.movie_id.astype(str)).all()

    release_dates = pd.to_datetime(movies.release_date, format="%Y-%m-%d").dt
    assert_same_distribution(release_dates.year, np.arange(2000, 2024))
    assert_same_distribution(release_dates.month, np.arange(1, 13))
    assert_same_distribution(release_dates.day, np.arange(1, 29))
    assert_same_distribution(
        movies.runtime, np.floor(random.normal(105, 22, NUM_SIMULATIONS)).clip(60)
    )
    assert_same_distribution(
        movies.budget, random.lognormal(15.5, 1.4, NUM_SIMULATIONS)
    )
    assert_same_distribution(
        movies.revenue / movies.budget, random.lognormal(0.6, 1.1, NUM_SIMULATIONS)
    )
    assert_same_distribution(
        movies.popularity, random.lognormal(1.2, 0.9, NUM_SIMULATIONS).clip(0.1)
    )
    weighted_languages = np.repeat(
        list(stand_ins.LANGUAGE_WEIGHTS), list(stand_ins.LANGUAGE_WEIGHTS.values())
    )
    assert_same_distribution(
        movies.original_language, weighted_languages.astype(object)
    )

    genres = movies.genres.str.split("|")
    assert (genres.map(set).map(len) == genres.map(len)).all()
    assert_same_distribution(genres.map(len), np.arange(1, 4))
    assert_same_distribution(genres.explode(), np.array(stand_ins.GENRES, dtype=object))

    correlations = movies[["movie_id", "runtime", "budget", "popularity"]].corr(
        "spearman"
    ) - np.eye(4)
    assert correlations.abs().max(axis=None) < 4 / math.sqrt(source_count)


def test_synthetic_votes_match_expected_distributions(spark, sample_tables, random):
    votes = extract.fallback_ratings(spark, sample_tables).toPandas()
    source_ids = fetch_sql_rows(
        sample_tables,
        "SELECT DISTINCT movie_id FROM raw_movies WHERE movie_id IS NOT NULL",
    )
    assert set(votes.movie_id) == {movie_id for (movie_id,) in source_ids}
    assert set(votes.rating) == {half_stars / 2 for half_stars in range(1, 11)}

    counts = np.floor(random.lognormal(4, 1.1, 30_000)).clip(1).astype(int)
    ratings = (
        np.rint(
            2
            * random.normal(
                np.repeat(random.normal(3.4, 0.7, len(counts)), counts), 0.6
            )
        )
        / 2
    ).clip(0.5, 5)
    ratings_by_movie = votes.groupby("movie_id").rating
    assert_same_distribution(ratings_by_movie.size(), counts)
    assert_same_distribution(
        ratings_by_movie.mean(),
        np.add.reduceat(ratings, counts.cumsum() - counts) / counts,
    )
    assert_same_distribution(votes.user_id, np.arange(1, 50_001))


def test_rows_depend_on_seed_and_not_on_partitioning(spark):
    def generate_rows(
        num_partitions: int, seed: int
    ) -> tuple[list[tuple], list[tuple]]:
        config_keys = (
            "spark.sql.leafNodeDefaultParallelism",
            "spark.sql.shuffle.partitions",
        )
        with sql_settings(spark, dict.fromkeys(config_keys, str(num_partitions))):
            movies_df = stand_ins.movies(spark, 40, seed)
            return collect_sorted_rows(movies_df), collect_sorted_rows(
                stand_ins.ratings(movies_df, seed)
            )

    assert generate_rows(1, seed=42) == generate_rows(7, seed=42)
    assert all(
        first != second
        for first, second in zip(
            generate_rows(1, seed=42), generate_rows(1, seed=43), strict=True
        )
    )
