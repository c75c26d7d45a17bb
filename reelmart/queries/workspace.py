"""Shared query helpers: the current batch ID and isolated working copies of the data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from reelmart.operators import movies, ratings
from reelmart.plans.extract import Delivery
from reelmart.plans.transform import transform
from reelmart.plans.validate import ValidationFailedError
from reelmart.schemas import RAW_MOVIES, RAW_RATINGS
from reelmart.scratch import new_scratch_dir
from reelmart.sources.tables import ParquetFolder
from reelmart.sources.warehouse import Warehouse

TODAY = "2024-04-01"


def read_delivery(spark: SparkSession, tables_dir: str) -> Delivery:
    return Delivery.with_stand_ins(ParquetFolder(spark, tables_dir))


def get_clean_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Read and clean the current batch of movies."""
    return movies.clean(ParquetFolder(spark, tables_dir).read(RAW_MOVIES))


def get_movie_measures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the current batch of cleaned movies with rating aggregates, ROI and release month."""
    aggregates = ratings.aggregate_by_movie(
        ParquetFolder(spark, tables_dir).read(RAW_RATINGS)
    )
    return movies.with_measures(get_clean_movies(spark, tables_dir), aggregates)


def transform_to_scratch_dir(source: Delivery) -> str:
    """Transform a delivery, write the output to a new scratch directory, and return its path."""
    processed_dir = new_scratch_dir(source.movies.sparkSession, "processed")
    transform(source, processed_dir)
    return processed_dir


def clone_warehouse(spark: SparkSession, tables_dir: str) -> Warehouse:
    return Warehouse.clone(
        ParquetFolder(spark, tables_dir), new_scratch_dir(spark, "warehouse")
    )


def get_validation_results(job: Callable[[], DataFrame]) -> DataFrame:
    """Run a job that ends with validation and return its check results, even if validation fails."""
    try:
        return job()
    except ValidationFailedError as error:
        return error.results
