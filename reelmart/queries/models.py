"""Model queries for rating tiers, rater bias and revenue estimation."""

from __future__ import annotations

import json
import logging
from dataclasses import asdict

from pyspark.sql import DataFrame, SparkSession

from reelmart.models import raters, revenue, stored_tiers, tiers
from reelmart.models.evaluation import EvaluationResult
from reelmart.queries.workspace import get_movie_measures
from reelmart.schemas import DIM_MOVIE, RAW_RATINGS
from reelmart.scratch import new_scratch_dir
from reelmart.sources.paths import SharedPath
from reelmart.sources.tables import ParquetFolder

log = logging.getLogger(__name__)


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute z-scores of mean rating, rating count and popularity for movies that have all three."""
    movies_df = tiers.select_clusterable_movies(get_movie_measures(spark, tables_dir))
    return tiers.standardize_measures(movies_df).select("movie_id", *tiers.FEATURES)


def rating_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cluster movies into three rating tiers with k-means, as the transform job does."""
    return tiers.with_tiers(
        tiers.select_clusterable_movies(get_movie_measures(spark, tables_dir))
    )


def rating_clusters_repeatable(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign rating tiers using 20 iterations of Lloyd's k-means, initialized from the exact rating terciles."""
    return tiers.repeatable_tiers(get_movie_measures(spark, tables_dir))


def rating_clusters_mllib(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign rating tiers using MLlib k-means with its own random initialization, to compare with jobs that use it."""
    return tiers.mllib_tiers(get_movie_measures(spark, tables_dir))


def rating_clusters_extended(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign rating tiers with budget, release decade and genres as additional features."""
    return tiers.extended_tiers(get_movie_measures(spark, tables_dir))


def cluster_count_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fit k-means for k = 2 through 6 and report the cost of each model."""
    return tiers.sweep(get_movie_measures(spark, tables_dir))


def cluster_silhouette(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the silhouette score of each stored tier."""
    return stored_tiers.silhouettes(ParquetFolder(spark, tables_dir))


def classify_new_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the stored tiers as a model, and assign movies not yet in the warehouse to the nearest centroid."""
    tables = ParquetFolder(spark, tables_dir)
    model_store = ParquetFolder(spark, new_scratch_dir(spark, "tier-model"))
    model_store.overwrite(
        stored_tiers.TIER_STATISTICS,
        stored_tiers.compute_tier_statistics(stored_tiers.get_tier_members(tables)),
    )
    model = stored_tiers.TierModel.from_statistics(
        model_store.read(stored_tiers.TIER_STATISTICS)
    )
    existing_ids_df = tables.read(DIM_MOVIE).select("movie_id").distinct()
    return model.classify(
        get_movie_measures(spark, tables_dir).join(
            existing_ids_df, "movie_id", "left_anti"
        )
    )


def rater_adjusted_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute mean ratings adjusted for rater bias and regularized for low rating counts."""
    return raters.compute_adjusted_ratings(
        ParquetFolder(spark, tables_dir).read(RAW_RATINGS)
    )


def predict_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict the latest month's ratings from earlier ratings, and report the error."""
    return _report_and_get_predictions(
        raters.predict_latest_month(ParquetFolder(spark, tables_dir).read(RAW_RATINGS)),
        "ratings",
    )


def estimate_missing_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate log revenue for every movie with a budget, and report the error on recent releases."""
    return _report_and_get_predictions(
        revenue.estimate(get_movie_measures(spark, tables_dir)), "revenue"
    )


def _report_and_get_predictions(
    evaluation: EvaluationResult, model_name: str
) -> DataFrame:
    spark = evaluation.predictions.sparkSession
    report_path = (
        SharedPath(spark, new_scratch_dir(spark, f"{model_name}-model")) / "errors.json"
    )
    report_path.write_text(json.dumps(asdict(evaluation.errors)))
    log.info("Model of %s: %s, saved in %s", model_name, evaluation.errors, report_path)
    return evaluation.predictions
