"""Approximate aggregates based on sketches: mergeable, bounded-size summaries built by each task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

from reelmart.functions.dates import month_key
from reelmart.operators import facts
from reelmart.operators.frequent import find_frequent_values
from reelmart.operators.ratings import join_movies
from reelmart.schemas import MONEY, TEXT, define_table
from reelmart.scratch import materialize
from reelmart.session import sql_settings
from reelmart.sources.tables import ParquetFolder, TableSource

AUDIENCE_SKETCHES = define_table(
    "audience_sketches", genre_name=TEXT, period=TEXT, users=BinaryType()
)

# 2^14 registers: at most 16 KB per sketch, with a standard error of 0.8%.
AUDIENCE_SKETCH_BITS = 14
# Allow up to 64 MB of sketches per task. At Spark's default of 128 sketches, a task would fall back to
# sort-based aggregation and sort all its ratings.
SKETCH_AGGREGATION_CONF = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096"
}
# A quantile's rank error is at most the group's row count divided by this value.
QUANTILE_ACCURACY = 2000


def save_audience_sketches(
    ratings: DataFrame, star: TableSource, folder: ParquetFolder
) -> DataFrame:
    """Write a HyperLogLog sketch of the users who rated each genre in each month, and return the saved table."""
    valid_ratings = ratings.filter("user_id IS NOT NULL AND rated_at IS NOT NULL")
    sketches = (
        join_movies(valid_ratings, materialize(facts.get_genres_by_movie_id(star)))
        .groupBy(
            "genre_name",
            F.trunc(F.col("rated_at").cast("date"), "month").alias("month"),
        )
        .agg(F.hll_sketch_agg("user_id", AUDIENCE_SKETCH_BITS).alias("users"))
        .select("genre_name", month_key("month").alias("period"), "users")
    )
    with sql_settings(folder.spark, SKETCH_AGGREGATION_CONF):
        folder.overwrite(AUDIENCE_SKETCHES, sketches)
    return folder.read(AUDIENCE_SKETCHES)


def estimate_audiences(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate distinct users per genre, by month and overall (period 'all'), using only the monthly sketches."""
    overall = monthly_sketches.groupBy("genre_name").agg(
        F.hll_union_agg("users").alias("users")
    )
    sketches = monthly_sketches.unionByName(overall.withColumn("period", F.lit("all")))
    return sketches.select(
        "genre_name", "period", F.hll_sketch_estimate("users").alias("audience")
    )


def revenue_quantiles(
    star: TableSource, percents: Sequence[int] = (25, 50, 75, 90, 99)
) -> DataFrame:
    """Return approximate revenue quantiles per genre.

    The sketch stores integer cents, so each quantile is an actual movie's revenue.
    """
    revenue_cents = (F.col("revenue_usd") * 100).cast("bigint")
    quantiles = F.percentile_approx(
        revenue_cents, [percent / 100 for percent in percents], QUANTILE_ACCURACY
    )
    return (
        facts.get_current_facts_with_revenue(star)
        .join(facts.get_genres_by_movie_key(star), "movie_key")
        .groupBy("genre_name")
        .agg(F.count("*").alias("movie_count"), quantiles.alias("quantiles"))
        .select(
            "*",
            F.explode(F.map_from_arrays(F.lit(list(percents)), "quantiles")).alias(
                "pct", "cents"
            ),
        )
        .select(
            "genre_name",
            "pct",
            "movie_count",
            F.expr("cents * 0.01").cast(MONEY).alias("revenue_usd"),
        )
    )


def find_most_rated_movies(ratings: DataFrame, share: float = 0.001) -> DataFrame:
    """Find the most-rated movies (heavy hitters) in a single pass.

    The result includes every movie with at least ``share`` of all ratings and none with less than ``share / 2``.
    Memory use and shuffle size depend only on ``share``, not on the number of movies.
    """
    heavy_hitters = find_frequent_values(
        ratings.filter("movie_id IS NOT NULL"), "movie_id", share
    )
    return heavy_hitters.toDF("movie_id", "vote_estimate", "total_votes")
