"""Detect spelling variants of genre names. The warehouse stores them as separate genres, which splits their totals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.skew import salted_join
from reelmart.scratch import materialize

# Under this collation, strings are equal if they differ only in case or Unicode normalization form.
CASE_INSENSITIVE_COLLATION = "UNICODE_CI"
WHITESPACE_PATTERN = r"[\h\v]+"


def find_spelling_variants(movie_genres: DataFrame) -> DataFrame:
    """Return genre names that differ from a more common one only in case, whitespace or Unicode normalization form.

    ``usual_name`` is the canonical spelling: the one used by the most movies, with ties going to the first in
    code point order.
    """
    normalized = F.trim(F.regexp_replace("genre_name", WHITESPACE_PATTERN, " "))
    names = materialize(
        movie_genres.groupBy("genre_name").agg(
            F.count_distinct("movie_id").alias("movie_count")
        )
    )
    names = names.withColumn(
        "loose_name", F.collate(normalized, CASE_INSENSITIVE_COLLATION)
    )
    canonical_names = names.groupBy("loose_name").agg(
        F.min_by("genre_name", F.struct(-F.col("movie_count"), "genre_name")).alias(
            "usual_name"
        ),
        F.max("movie_count").alias("usual_movie_count"),
    )
    return (
        salted_join(names, canonical_names, "loose_name", spread="genre_name")
        .filter("genre_name <> usual_name")
        .select("genre_name", "movie_count", "usual_name", "usual_movie_count")
    )
