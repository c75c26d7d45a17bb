"""Reports on the rating tiers stored in the fact table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.aggregates import rating_mean, safe_divide
from reelmart.functions.values import TIER_LABELS, tier_label
from reelmart.operators import facts
from reelmart.schemas import DIM_MOVIE, FACTS
from reelmart.sources.tables import TableSource

TOP_TIER = len(TIER_LABELS) - 1


def top_movies_per_genre(star: TableSource, places: int = 10) -> DataFrame:
    """Return the highest-rated top-tier movies, up to ``places`` per genre.

    Spark applies the limit in each task before the shuffle, so each genre's window partition stays small.
    """
    candidates = (
        facts.get_current_facts(star, "rating_cluster", "avg_rating", "rating_count")
        .filter(f"rating_cluster = {TOP_TIER} AND avg_rating BETWEEN 0 AND 5")
        .join(star.read(DIM_MOVIE).select("movie_key", "title"), "movie_key")
        .join(facts.get_genres_by_movie_key(star), "movie_key")
    )
    rank_window = Window.partitionBy("genre_name").orderBy(
        F.desc("avg_rating"), F.desc_nulls_last("rating_count"), "movie_key"
    )
    return (
        candidates.withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .select(
            "genre_name", "place", "movie_key", "title", "avg_rating", "rating_count"
        )
    )


def profile(star: TableSource) -> DataFrame:
    """Summarize each tier's movie count, ratings, popularity, revenue and most common genre."""
    tiered_movies = (
        facts.get_current_facts(
            star, "rating_cluster", "avg_rating", "rating_count", "revenue_usd"
        )
        .join(star.read(DIM_MOVIE).select("movie_key", "popularity_score"), "movie_key")
        .withColumn("cluster_label", tier_label("rating_cluster"))
    )
    tier_metrics = tiered_movies.groupBy("cluster_label").agg(
        F.count("*").alias("movie_count"),
        rating_mean("avg_rating").alias("mean_rating"),
        F.avg("rating_count").alias("mean_votes"),
        safe_divide(F.sum("popularity_score"), F.count("popularity_score")).alias(
            "mean_popularity"
        ),
        F.sum("revenue_usd").alias("total_revenue"),
    )
    top_genres = (
        tiered_movies.join(facts.get_genres_by_movie_key(star), "movie_key")
        .groupBy("cluster_label", "genre_name")
        .count()
        .groupBy("cluster_label")
        .agg(
            F.min_by("genre_name", F.struct(-F.col("count"), "genre_name")).alias(
                "top_genre"
            )
        )
    )
    return tier_metrics.join(top_genres, "cluster_label", "left")


def migration(star: TableSource) -> DataFrame:
    """Return per-batch counts and shares of tier transitions between consecutive loads of each movie."""
    movie_loads = (
        star.read(FACTS)
        .groupBy("movie_key", "load_batch_id")
        .agg(
            F.max("fact_key").alias("fact_key"),
            F.max_by("loaded_at", "fact_key").alias("loaded_at"),
            tier_label(F.max_by("rating_cluster", "fact_key")).alias("to_label"),
        )
    )
    # The aggregation deduplicates the facts to at most one row per movie and batch.
    history_window = Window.partitionBy("movie_key").orderBy(*facts.LOAD_ORDER)
    transitions = (
        movie_loads.withColumn("from_label", F.lag("to_label").over(history_window))
        .filter("from_label IS NOT NULL")
        .groupBy("load_batch_id", "from_label", "to_label")
        .agg(F.count("*").alias("movie_count"))
    )
    from_tier_window = Window.partitionBy("load_batch_id", "from_label")
    return transitions.withColumn(
        "share", F.col("movie_count") / F.sum("movie_count").over(from_tier_window)
    )


def rank_clusters_by_rating(star: TableSource) -> DataFrame:
    """Map each batch's stored cluster ids to new ids ordered by ascending mean rating."""
    clusters = (
        star.read(FACTS)
        .filter("rating_cluster IS NOT NULL")
        .groupBy("load_batch_id", F.col("rating_cluster").alias("old_cluster"))
        .agg(
            F.count("*").alias("fact_count"),
            rating_mean("avg_rating").alias("mean_rating"),
        )
    )
    rank_window = Window.partitionBy("load_batch_id").orderBy(
        F.asc_nulls_last("mean_rating"), "old_cluster"
    )
    new_cluster = (F.row_number().over(rank_window) - 1).alias("new_cluster")
    return clusters.select(
        "load_batch_id", "old_cluster", new_cluster, "fact_count", "mean_rating"
    )
