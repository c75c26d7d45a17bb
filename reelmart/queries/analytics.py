"""Dashboard views, box office and tier reports, and approximate queries. All read from the stored warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reelmart.analytics import box_office, estimates, tiers, views
from reelmart.operators.facts import get_latest_batch_id
from reelmart.queries.workspace import TODAY
from reelmart.schemas import RAW_RATINGS
from reelmart.scratch import new_scratch_dir
from reelmart.sources.tables import SingleBatchSource, ParquetFolder


def genre_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the movie count, revenue and mean rating per genre."""
    return views.genre_revenue(ParquetFolder(spark, tables_dir))


def genre_revenue_newest_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return genre revenue for the latest batch only, to avoid double counting across daily loads."""
    star = ParquetFolder(spark, tables_dir)
    return views.genre_revenue(
        SingleBatchSource(star, get_latest_batch_id(star, TODAY))
    )


def top_rated_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every fact with its movie and rating tier name."""
    return views.top_rated_clusters(ParquetFolder(spark, tables_dir))


def cpi_vs_boxoffice(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return monthly box office revenue alongside the CPI."""
    return views.cpi_vs_boxoffice(ParquetFolder(spark, tables_dir))


def latest_validation_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the logged check results for the most recently validated batch."""
    return views.latest_validation_report(ParquetFolder(spark, tables_dir))


def genre_revenue_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return genre revenue by release year, with market share and growth."""
    return box_office.genre_trend(ParquetFolder(spark, tables_dir))


def genre_revenue_fractional(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return genre revenue with each movie's revenue allocated equally across its genres."""
    return box_office.fractional_genre_revenue(ParquetFolder(spark, tables_dir))


def real_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rank all movies by inflation-adjusted revenue."""
    return box_office.real_revenue(ParquetFolder(spark, tables_dir))


def cpi_boxoffice_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the correlation of monthly box office revenue with CPI and inflation, overall and per genre."""
    return box_office.cpi_correlation(ParquetFolder(spark, tables_dir))


def boxoffice_calendar_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Roll up box office revenue by release month, quarter and year, with a grand total."""
    return box_office.calendar_totals(ParquetFolder(spark, tables_dir))


def roi_by_genre_and_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the pooled and median ROI per genre and budget tier."""
    return box_office.roi_by_genre_and_budget(ParquetFolder(spark, tables_dir))


def top_movies_per_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top ten movies per genre from the top-rated tier."""
    return tiers.top_movies_per_genre(ParquetFolder(spark, tables_dir))


def cluster_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the size, ratings, popularity, revenue and top genre of each stored tier."""
    return tiers.profile(ParquetFolder(spark, tables_dir))


def cluster_migration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return tier transitions between consecutive loads of each movie."""
    return tiers.migration(ParquetFolder(spark, tables_dir))


def approx_genre_audience(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write a sketch of raters per genre and month, and estimate monthly and overall audiences from the sketches."""
    tables = ParquetFolder(spark, tables_dir)
    output = ParquetFolder(spark, new_scratch_dir(spark, "audience"))
    return estimates.estimate_audiences(
        estimates.save_audience_sketches(tables.read(RAW_RATINGS), tables, output)
    )


def approx_revenue_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return approximate revenue quantiles per genre."""
    return estimates.revenue_quantiles(ParquetFolder(spark, tables_dir))


def approx_most_rated(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the movies with at least 0.1% of all ratings (heavy hitters), using fixed memory."""
    return estimates.find_most_rated_movies(
        ParquetFolder(spark, tables_dir).read(RAW_RATINGS)
    )
