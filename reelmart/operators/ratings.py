"""Per-movie rating aggregates. Map-side partial aggregation keeps heavily rated movies from causing skew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.values import finite
from reelmart.operators.skew import skew_join


def clean_ratings(ratings_df: DataFrame) -> DataFrame:
    """Drop rows without a movie_id and set NaN and infinite ratings to null."""
    return ratings_df.filter("movie_id IS NOT NULL").withColumn(
        "rating", finite("rating")
    )


def rating_salt_expr() -> Column:
    """Return the salt expression for ratings. They have no unique key, so the partition id helps split duplicates."""
    return F.hash("movie_id", "user_id", F.spark_partition_id())


def join_movies(
    ratings_df: DataFrame, movies_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join unaggregated ratings, as read from files, to a table with few rows per movie_id."""
    return skew_join(ratings_df, movies_df, "movie_id", how, spread=rating_salt_expr())


def aggregate_by_movie(ratings_df: DataFrame) -> DataFrame:
    """Compute the average rating and rating count per movie, including duplicates and out-of-range values."""
    measures = [
        F.avg("rating").alias("avg_rating"),
        F.count("rating").alias("rating_count"),
    ]
    return clean_ratings(ratings_df).groupBy("movie_id").agg(*measures)


def aggregate_latest_ratings(ratings_df: DataFrame) -> DataFrame:
    """Aggregate per movie using only each user's latest rating, breaking ties by the highest rating."""
    valid_df = clean_ratings(ratings_df).dropna(subset=["user_id", "rating"])
    latest_df = valid_df.groupBy("user_id", "movie_id").agg(
        F.max(F.struct("rated_at", "rating")).alias("latest"),
        (F.count("*") - 1).alias("superseded"),
    )
    return latest_df.groupBy("movie_id").agg(
        F.count("*").alias("rater_count"),
        F.avg("latest.rating").alias("avg_rating"),
        F.sum("superseded").alias("superseded_count"),
    )


def add_to_totals(totals_df: DataFrame, ratings_df: DataFrame) -> DataFrame:
    """Merge ratings into per-movie sums and counts, recording how many were added and flagging new movies."""
    existing_df = totals_df.selectExpr(
        "movie_id", "rating_sum", "rating_count", "false AS delivered"
    )
    incoming_df = clean_ratings(ratings_df).selectExpr(
        "movie_id",
        "rating AS rating_sum",
        "if(rating IS NULL, 0L, 1L) AS rating_count",
        "true AS delivered",
    )
    return (
        existing_df.unionByName(incoming_df)
        .groupBy("movie_id")
        .agg(
            F.sum("rating_sum").alias("rating_sum"),
            F.sum("rating_count").alias("rating_count"),
            F.expr("sum(if(delivered, rating_count, 0L))").alias("added_count"),
            F.bool_and("delivered").alias("is_new"),
        )
    )
