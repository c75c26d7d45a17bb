"""Rating tiers: k-means over each movie's mean rating, vote count and popularity.

Vote counts and popularity have extreme outliers. k-means++ initialization places its centroids on those and leaves
every other movie in a single tier, so centroids are initialized from rating quantiles instead.
All functions take the output of ``operators.movies.with_measures``.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import reduce

from pyspark.ml import clustering as mllib
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.clustering.geometry import Point, squared_distance
from reelmart.clustering.kmeans import Clustering, KMeans
from reelmart.clustering.starts import init_quantile_centroids
from reelmart.clustering.tagged import cluster_tagged_points
from reelmart.functions.values import TIER_LABELS, split_genre_names
from reelmart.operators.ordering import with_global_row_number
from reelmart.operators.scaling import fit_z_scores
from reelmart.scratch import cached, materialize

TIER_COUNT = len(TIER_LABELS)
SEED = 42
FIXED_ITERATIONS = 20
NUM_RANDOM_STARTS = 2
# Measure columns and their z-score columns. Rating comes first because quantile initialization uses the first feature.
MEASURES = ("avg_rating", "rating_count", "popularity")
FEATURES = ("z_rating", "z_count", "z_popularity")
HAS_MEASURES = " AND ".join(f"{name} IS NOT NULL" for name in MEASURES)


def select_clusterable_movies(measures: DataFrame, *extra_cols: str) -> DataFrame:
    """Materialize movie_id, the measures and ``extra_cols`` for movies that have all three measures."""
    return materialize(
        measures.filter(HAS_MEASURES).select("movie_id", *MEASURES, *extra_cols)
    )


def standardize_measures(measures: DataFrame) -> DataFrame:
    """Add the three z-score columns, fitted on movies that have all three measures."""
    return measures.withColumns(
        fit_z_scores(
            measures.filter(HAS_MEASURES), dict(zip(FEATURES, MEASURES, strict=True))
        )
    )


def with_tiers(measures: DataFrame, k: int = TIER_COUNT, seed: int = SEED) -> DataFrame:
    """Add rating_cluster, numbered from 0 by ascending mean rating, or null if any measure is missing.

    ``measures`` is read several times, so it should be materialized. Labels are assigned by expression, without a join.
    """
    scored = standardize_measures(measures)
    with _cached_kmeans(scored.filter(HAS_MEASURES)) as kmeans:
        (model,) = kmeans.fit(
            init_quantile_centroids(kmeans.points, FEATURES, [k]), seed
        )
    label = F.when(F.expr(HAS_MEASURES), F.col("tier.label"))
    return model.assign(scored, "tier").select(
        *measures.columns, label.alias("rating_cluster")
    )


def repeatable_tiers(measures: DataFrame) -> DataFrame:
    """Compute tiers that other tools can reproduce: 20 standard k-means iterations from the exact rating terciles."""
    scored = standardize_measures(select_clusterable_movies(measures))
    with _cached_kmeans(scored) as kmeans:
        model = kmeans.run(_tercile_means(scored), FIXED_ITERATIONS)
    return model.assign(scored, "tier").selectExpr(
        "movie_id",
        "tier.label AS rating_cluster",
        "tier.size AS cluster_size",
        "tier.rank_value AS cluster_mean_rating",
    )


def mllib_tiers(
    measures: DataFrame, k: int = TIER_COUNT, seed: int = SEED
) -> DataFrame:
    """Compute tiers with MLlib's k-means, for comparison with jobs that use it.

    MLlib samples initial centroids per partition, so labels can depend on partitioning. Outliers get their own tiers.
    """
    scored = standardize_measures(select_clusterable_movies(measures))
    if scored.count() < 2:
        return scored.select("movie_id", *MEASURES, F.lit(0).alias("rating_cluster"))
    vectors = scored.withColumn("features", array_to_vector(F.array(*FEATURES)))
    predictions = (
        mllib.KMeans(k=k, seed=seed, predictionCol="rating_cluster")
        .fit(vectors)
        .transform(vectors)
    )
    cluster_means = (
        predictions.groupBy("rating_cluster")
        .agg(F.avg("avg_rating").alias("mean"))
        .select("mean", "rating_cluster")
    )
    label_mapping = {
        cluster: label
        for label, (_, cluster) in enumerate(sorted(cluster_means.collect()))
    }
    return predictions.replace(label_mapping, subset="rating_cluster").select(
        "movie_id", *MEASURES, "rating_cluster"
    )


def extended_tiers(
    measures: DataFrame, k: int = TIER_COUNT, seed: int = SEED
) -> DataFrame:
    """Compute tiers with the budget's order of magnitude, release decade and genres as additional features."""
    movies = select_clusterable_movies(measures, "budget", "release_date", "genres")
    feature_exprs = dict(zip(FEATURES, MEASURES, strict=True)) | {
        "z_budget": F.length(F.col("budget").cast("string")),
        "z_decade": F.floor(F.year("release_date") / 10) * 10,
    }
    z_scores = [
        F.coalesce(z_score, F.lit(0.0)).alias(name)
        for name, z_score in fit_z_scores(movies, feature_exprs).items()
    ]
    points = movies.select(
        "movie_id", "avg_rating", *z_scores, split_genre_names("genres").alias("tags")
    )
    return cluster_tagged_points(
        points, "movie_id", list(feature_exprs), "avg_rating", k, seed, "rating_cluster"
    )


def sweep(
    measures: DataFrame, ks: Sequence[int] = (2, 3, 4, 5, 6), seed: int = SEED
) -> DataFrame:
    """For each k, return every movie's cluster and squared distance, along with the model's cost.

    Costs are only comparable if each is near optimal, so each k uses the lowest-cost of several initializations.
    All models are fitted in shared passes over the data.
    """
    scored = standardize_measures(select_clusterable_movies(measures))
    with _cached_kmeans(scored) as kmeans:
        quantile_inits = init_quantile_centroids(kmeans.points, FEATURES, ks)
        random_inits = [
            kmeans.drawn_start(max(ks), seed + i) for i in range(NUM_RANDOM_STARTS)
        ]
        candidates = kmeans.fit(
            [
                *quantile_inits,
                *(centroids[:k] for centroids in random_inits for k in ks),
            ],
            seed,
        )
    best_models = [
        min(candidates[i :: len(ks)], key=lambda model: model.cost)
        for i in range(len(ks))
    ]
    centroid_exprs = [f"tier.mean[{axis}]" for axis in range(len(FEATURES))]

    def assign_clusters(k: int, model: Clustering) -> DataFrame:
        return model.assign(scored, "tier").select(
            F.lit(k).alias("k"),
            "movie_id",
            F.col("tier.label").alias("rating_cluster"),
            F.expr(squared_distance(FEATURES, centroid_exprs)).alias("sq_distance"),
            F.lit(model.cost).alias("cost"),
        )

    return reduce(DataFrame.union, map(assign_clusters, ks, best_models))


@contextmanager
def _cached_kmeans(scored: DataFrame) -> Iterator[KMeans]:
    with cached(scored.select("movie_id", *FEATURES, "avg_rating")) as points:
        yield KMeans(points, "movie_id", FEATURES, "avg_rating")


def _tercile_means(scored: DataFrame) -> list[Point]:
    """Return the mean feature vector of each rating tercile. Ratings equal to a cutoff go in the lower tercile."""
    num_movies = scored.count()
    cutoff_positions = [math.ceil(num_movies * i / 3) for i in (1, 2)]
    ranked = with_global_row_number(
        scored.select("avg_rating", "movie_id"), ["avg_rating", "movie_id"]
    )
    cutoffs = {
        row.avg_rating
        for row in ranked.filter(F.col("position").isin(cutoff_positions)).collect()
    }
    tercile = sum(
        ((F.col("avg_rating") > cutoff).cast("int") for cutoff in cutoffs), F.lit(0)
    ).alias("band")
    return [
        tuple(means)
        for _, *means in sorted(
            scored.groupBy(tercile).agg(*map(F.avg, FEATURES)).collect()
        )
    ]
