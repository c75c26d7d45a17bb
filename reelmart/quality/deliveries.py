"""Pre-load delivery audits: data dropped by cleaning, values that overflow the schema, and pending changes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from reelmart import schemas
from reelmart.functions.values import split_genre_names
from reelmart.operators import dimensions, movies
from reelmart.operators.skew import skew_join
from reelmart.quality.counts import sum_columns

NULLED_METRICS = {
    "date_nulled": "release_date",
    "budget_nulled": "budget",
    "revenue_nulled": "revenue",
    "runtime_nulled": "runtime",
}
AUDIT_METRICS = (
    "movies_in",
    "missing_id",
    "missing_title",
    "repeats_dropped",
    "movies_out",
    *NULLED_METRICS,
    "genre_rows_out",
    "cpi_rows_out",
    "ratings_unmatched",
)


def audit_transform(
    raw_movies: DataFrame, raw_ratings: DataFrame, raw_cpi: DataFrame
) -> DataFrame:
    """Return one row per metric, accounting for every row and value that the transform drops or writes."""
    input_metrics = raw_movies.selectExpr(
        "count(*) AS movies_in",
        "count_if(movie_id IS NULL) AS missing_id",
        "count_if(movie_id IS NOT NULL AND nvl(title, '') = '') AS missing_title",
    )
    rating_counts = raw_ratings.groupBy("movie_id").agg(F.count("*").alias("votes"))
    nulled_counts = [
        F.count_if(
            F.col(column).isNotNull() & movies.CLEANING_RULES[column](column).isNull()
        ).alias(metric)
        for metric, column in NULLED_METRICS.items()
    ]
    output_metrics = (
        movies.deduplicate_movies(movies.filter_valid_rows(raw_movies))
        .join(rating_counts, "movie_id", "full")
        .agg(
            F.count("title").alias("movies_out"),
            F.sum(F.array_size(split_genre_names("genres"))).alias("genre_rows_out"),
            F.expr("sum(if(title IS NULL, votes, 0))").alias("ratings_unmatched"),
            *nulled_counts,
        )
    )
    return (
        sum_columns(
            [
                input_metrics,
                output_metrics,
                raw_cpi.selectExpr("count(*) AS cpi_rows_out"),
            ]
        )
        .withColumn(
            "repeats_dropped",
            F.expr("movies_in - missing_id - missing_title - movies_out"),
        )
        .unpivot([], list(AUDIT_METRICS), "metric", "n")
    )


def find_overflow_values(measures: DataFrame) -> DataFrame:
    """Return one row per movie and overflowing warehouse column, with the value's magnitude or length."""

    def decimal_overflow(column: str, target_type: DecimalType) -> Column:
        return F.when(
            F.col(column).try_cast(target_type).isNull(),
            F.abs(F.col(column).cast("double")),
        )

    def length_overflow(length: Column, limit: int) -> Column:
        return F.when(length > limit, length.cast("double"))

    longest_genre_length = F.array_max(
        F.transform(split_genre_names("genres"), lambda name: F.length(name))
    )
    magnitudes = {
        "budget_usd": decimal_overflow("budget", schemas.MONEY),
        "revenue_usd": decimal_overflow("revenue", schemas.MONEY),
        "popularity_score": decimal_overflow("popularity", schemas.SCORE),
        "roi": decimal_overflow("roi", schemas.SCORE),
        "avg_rating": decimal_overflow("avg_rating", schemas.RATING),
        "original_language": length_overflow(
            F.length("original_language"), schemas.MAX_LANGUAGE_LENGTH
        ),
        "genre_name": length_overflow(longest_genre_length, schemas.MAX_GENRE_LENGTH),
    }
    return (
        measures.withColumns(magnitudes)
        .unpivot("movie_id", list(magnitudes), "column_name", "magnitude")
        .filter("magnitude IS NOT NULL")
    )


def reconcile(clean_movies: DataFrame, dim_movie: DataFrame) -> DataFrame:
    """Classify each movie as new, missing, changed or same, and list the attributes a load would change."""
    attributes = dimensions.MOVIE_ATTRIBUTES
    incoming = dimensions.select_movie_attributes(clean_movies).select(
        "movie_id", F.struct(*attributes).alias("new")
    )
    changed_columns = [
        F.expr(f"if({name} <=> new.{name}, NULL, '{name}')") for name in attributes
    ]
    existing = (
        skew_join(dim_movie, incoming, "movie_id", "left", spread="movie_key")
        .withColumn("differing", F.concat_ws(",", *changed_columns))
        .selectExpr(
            "movie_id",
            "movie_key",
            "CASE WHEN new IS NULL THEN 'missing' WHEN differing = '' THEN 'same' ELSE 'changed' END AS state",
            "CASE WHEN new IS NOT NULL THEN nullif(differing, '') END AS changed_columns",
        )
    )
    new_movies = incoming.join(
        dim_movie.select("movie_id").distinct(), "movie_id", "left_anti"
    )
    return existing.unionByName(
        new_movies.selectExpr("movie_id", "'new' AS state"), allowMissingColumns=True
    )
