"""Cleaning and deduplication of raw movies, and derivation of their genres and measures."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions import values
from reelmart.functions.dates import month_key, strict_date
from reelmart.operators import ratings
from reelmart.operators.latest import get_latest_per_key
from reelmart.operators.skew import skew_join
from reelmart.schemas import RAW_MOVIES, TEXT
from reelmart.scratch import materialize

ATTRIBUTES = [name for name in RAW_MOVIES.columns if name != "movie_id"]
TEXT_COLUMNS = [
    name for name, data_type in RAW_MOVIES.types.items() if data_type == TEXT
]
CLEANING_RULES = {
    "release_date": strict_date,
    "runtime": values.plausible_runtime,
    "budget": values.plausible_money,
    "revenue": values.plausible_money,
    "popularity": values.finite,
}


def filter_valid_rows(raw_df: DataFrame) -> DataFrame:
    """Keep rows with an id and a title, and convert empty strings to null to match CSV behavior."""
    valid_df = raw_df.filter("movie_id IS NOT NULL AND title <> ''")
    return valid_df.withColumns(
        {name: values.null_if_empty(name) for name in TEXT_COLUMNS}
    )


def deduplicate_movies(df: DataFrame) -> DataFrame:
    """Keep the first row per movie, ordering by all attributes (ascending, nulls last) for a deterministic result.

    Spark applies the limit of one within each task before the shuffle, so even an id with millions of
    duplicates sends at most one row per task to its window partition.
    """
    window = Window.partitionBy("movie_id").orderBy(*map(F.asc_nulls_last, ATTRIBUTES))
    return (
        df.withColumn("place", F.row_number().over(window))
        .filter("place = 1")
        .select(*RAW_MOVIES.columns)
    )


def clean_values(df: DataFrame) -> DataFrame:
    """Parse the release date and set implausible numeric values to null."""
    return df.withColumns({name: rule(name) for name, rule in CLEANING_RULES.items()})


def clean(raw_df: DataFrame) -> DataFrame:
    """Return one valid, cleaned row per movie from a full delivery."""
    return clean_values(deduplicate_movies(filter_valid_rows(raw_df)))


def clean_updates(
    updates_df: DataFrame, keys: Sequence[str] = ("movie_id",)
) -> DataFrame:
    """Return the latest valid update per key, by batch_date and then update_id, with its values cleaned."""
    return clean_values(
        get_latest_per_key(
            filter_valid_rows(updates_df), keys, ["batch_date", "update_id"]
        )
    )


def explode_genres(movies_df: DataFrame) -> DataFrame:
    """Return one row per movie and listed genre."""
    return movies_df.select(
        "movie_id", F.explode(values.split_genre_names("genres")).alias("genre_name")
    )


def with_measures(movies_df: DataFrame, rating_aggregates_df: DataFrame) -> DataFrame:
    """Add avg_rating, rating_count, roi and year_month to cleaned movies. Unrated movies are retained."""
    return movies_df.join(rating_aggregates_df, "movie_id", "left").withColumns(
        {
            "roi": values.return_on_investment("revenue", "budget"),
            "year_month": month_key("release_date"),
        }
    )


def build_measures_with_cpi(
    raw_df: DataFrame, ratings_df: DataFrame, cpi_df: DataFrame
) -> DataFrame:
    """Clean raw movies and join them to their rating aggregates and the CPI for their release month."""
    measures_df = materialize(
        with_measures(clean(raw_df), ratings.aggregate_by_movie(ratings_df))
    )
    enriched_df = skew_join(
        measures_df, cpi_df, "year_month", "left", spread="movie_id"
    )
    return enriched_df.select(
        *RAW_MOVIES.columns, "avg_rating", "rating_count", "cpi_value"
    )
