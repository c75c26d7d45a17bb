"""Test the transform's cleaning rules against hand-written expected results."""

import math
from datetime import date

import pytest

from reelmart.operators import cpi, movies, ratings
from reelmart.schemas import RAW_CPI, RAW_MOVIES, RAW_RATINGS
from tests.deliveries import movie, vote
from tests.support import make_df, collect_sorted_rows

CLEANED_VALUES = {
    "release_date": {
        "2001-02-03": date(2001, 2, 3),
        "2000-02-29": date(2000, 2, 29),
        "0001-01-01": date(1, 1, 1),
        **dict.fromkeys(
            [
                None,
                "",
                "1",
                "2001",
                "2001-2-3",
                "1900-02-29",
                "0000-01-01",
                "2001-02-03\n",
            ]
        ),
    },
    "budget": {1001: 1001, **dict.fromkeys([1000, 0, -5, None])},
    "revenue": {1001: 1001, 2**62: 2**62, **dict.fromkeys([1000, 0, -5, None])},
    "runtime": {1: 1, 600: 600, **dict.fromkeys([0, 601, -1, None])},
    "popularity": {
        -1.0: -1.0,
        1e9: 1e9,
        **dict.fromkeys([math.nan, math.inf, -math.inf, None]),
    },
    "original_language": {" EN ": " EN ", "": None},
}


@pytest.mark.parametrize("column", CLEANED_VALUES)
def test_invalid_values_become_null_without_dropping_rows(spark, column):
    raw_movies = [
        movie(movie_id, **{column: value})
        for movie_id, value in enumerate(CLEANED_VALUES[column])
    ]
    cleaned_df = movies.clean(make_df(spark, RAW_MOVIES, raw_movies)).select(
        "movie_id", column
    )
    assert collect_sorted_rows(cleaned_df) == list(
        enumerate(CLEANED_VALUES[column].values())
    )


def test_duplicate_without_title_does_not_replace_valid_row(spark):
    raw_movies = [
        movie(None),
        movie(1, title=None),
        movie(1, title=""),
        movie(1, title="x"),
        movie(2, title=" "),
    ]
    cleaned_df = movies.clean(make_df(spark, RAW_MOVIES, raw_movies))
    assert collect_sorted_rows(cleaned_df.select("movie_id", "title")) == [
        (1, "x"),
        (2, " "),
    ]


@pytest.mark.parametrize("partitions", [1, 3, 7])
def test_deduplication_keeps_first_sorted_raw_row_regardless_of_partitioning(
    spark, partitions
):
    duplicates = [
        movie(1, budget=None, revenue=7000),
        movie(1, budget=3000),
        movie(1, budget=0, revenue=9000),
    ]
    cleaned_df = movies.clean(
        make_df(spark, RAW_MOVIES, duplicates * 3).repartition(partitions)
    )
    assert collect_sorted_rows(cleaned_df.select("budget", "revenue")) == [(None, 9000)]


def test_explode_genres_only_trims_spaces_and_drops_empty_items(spark):
    genre_lists = ["Action|Drama", " Comedy | |", "", None, "Noir\t|noir|noir"]
    raw_df = make_df(
        spark,
        RAW_MOVIES,
        [movie(movie_id, genres=genres) for movie_id, genres in enumerate(genre_lists)],
    )
    expected = [
        (0, "Action"),
        (0, "Drama"),
        (1, "Comedy"),
        (4, "Noir\t"),
        (4, "noir"),
        (4, "noir"),
    ]
    assert collect_sorted_rows(movies.explode_genres(raw_df)) == expected


def test_measures_distinguish_no_ratings_from_only_invalid_ratings(spark):
    raw_movies = [
        movie(1, budget=1001, revenue=2002),
        movie(2, budget=0),
        movie(3, release_date="soon"),
    ]
    votes = [
        vote(1, 4.0),
        vote(1, None),
        vote(1, 5.0),
        vote(2, math.nan),
        vote(9, 1.0),
        vote(None, 1.0),
    ]
    measures_df = movies.with_measures(
        movies.clean(make_df(spark, RAW_MOVIES, raw_movies)),
        ratings.aggregate_by_movie(make_df(spark, RAW_RATINGS, votes)),
    )
    assert collect_sorted_rows(
        measures_df.select(
            "movie_id", "avg_rating", "rating_count", "roi", "year_month"
        )
    ) == [
        (1, 4.5, 2, 1.0, "2001-02"),
        (2, None, 0, None, "2001-02"),
        (3, None, None, 1.5, None),
    ]


def test_missing_month_shifts_row_based_yoy_but_not_calendar_yoy(spark):
    months = [f"{2000 + i // 12}-{i % 12 + 1:02d}" for i in range(14)]
    cpi_df = make_df(
        spark, RAW_CPI, [(month, 100.0 + i) for i, month in enumerate(months) if i != 4]
    )
    *first_year, january, february = collect_sorted_rows(
        cpi.with_yoy_by_calendar(cpi.with_yoy_by_rows(cpi_df))
    )
    assert all(row[2:] == (None, None) for row in first_year)
    assert january[2:] == (None, pytest.approx(12.0))
    assert february[2:] == pytest.approx((13.0, 1200 / 101))
