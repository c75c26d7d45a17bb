"""Queries for the transform job and its individual steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators import cpi, movies, ratings
from reelmart.plans import rating_totals
from reelmart.plans.extract import extract
from reelmart.plans.transform import ProcessedData, transform_files
from reelmart.queries.workspace import (
    get_movie_measures,
    get_clean_movies,
    read_delivery,
)
from reelmart.schemas import RAW_CPI, RAW_RATINGS
from reelmart.scratch import new_scratch_dir
from reelmart.sources.store import TableStore
from reelmart.sources.tables import ParquetFolder


def transform_raw_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the delivery to CSV, transform the files, and return the movie_facts output."""
    raw_dir = new_scratch_dir(spark, "raw")
    processed_dir = new_scratch_dir(spark, "processed")
    extract(read_delivery(spark, tables_dir), raw_dir)
    transform_files(spark, raw_dir, processed_dir)
    return ProcessedData.read(spark, processed_dir).movie_facts


def clean_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return valid, deduplicated movies with release dates parsed and out-of-range values set to null."""
    return get_clean_movies(spark, tables_dir)


def movie_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Explode the cleaned movies into one row per movie and listed genre."""
    return movies.explode_genres(get_clean_movies(spark, tables_dir))


def aggregate_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the average rating and rating count per movie."""
    return ratings.aggregate_by_movie(
        ParquetFolder(spark, tables_dir).read(RAW_RATINGS)
    )


def movie_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each cleaned movie's budget, revenue, popularity, rating aggregates, ROI and release month."""
    return get_movie_measures(spark, tables_dir).select(
        "movie_id",
        "budget",
        "revenue",
        "popularity",
        "avg_rating",
        "rating_count",
        "roi",
        "year_month",
    )


def cpi_yoy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute year-over-year CPI change by 12-row lag and by calendar month; these differ if months are missing."""
    return cpi.with_yoy_by_calendar(
        cpi.with_yoy_by_rows(ParquetFolder(spark, tables_dir).read(RAW_CPI))
    )


def latest_vote_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Aggregate ratings per movie using only each user's latest vote."""
    return ratings.aggregate_latest_ratings(
        ParquetFolder(spark, tables_dir).read(RAW_RATINGS)
    )


def incremental_rating_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store per-movie totals of historical ratings, then incrementally merge the latest day's ratings."""
    ratings_df = ParquetFolder(spark, tables_dir).read(RAW_RATINGS)
    latest_date = ratings_df.agg(F.max("received_on").cast("string")).first()[0]
    is_latest = F.col("received_on") == F.lit(latest_date).cast("date")
    store = TableStore(spark, new_scratch_dir(spark, "rating-totals"))
    rating_totals.merge_delivery(
        store, ratings_df.filter(~is_latest), f"before {latest_date}"
    )
    rating_totals.merge_delivery(
        store, ratings_df.filter(is_latest), f"on {latest_date}"
    )
    return rating_totals.get_current_ratings(store)
