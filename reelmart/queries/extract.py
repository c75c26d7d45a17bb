"""Queries that extract source data, parse raw feeds and generate fallback data for missing sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.plans.extract import extract_cpi_with_fallback
from reelmart.plans.ingest import ingest_lines
from reelmart.queries.workspace import read_delivery
from reelmart.schemas import (
    CPI_FILES,
    MOVIE_FILES,
    RATING_FILES,
    RAW_CPI,
    RAW_FEED,
    RAW_MOVIES,
    Table,
)
from reelmart.scratch import new_scratch_dir
from reelmart.sources import stand_ins
from reelmart.sources.csv_files import CsvFolder
from reelmart.sources.feed import parse_cpi_observations
from reelmart.sources.tables import ParquetFolder


def extract_movie_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the source movies to CSV and read them back."""
    return _round_trip_csv(MOVIE_FILES, read_delivery(spark, tables_dir).movies)


def extract_rating_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all source ratings to CSV and read them back."""
    return _round_trip_csv(RATING_FILES, read_delivery(spark, tables_dir).ratings)


def extract_cpi_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract the latest CPI API response to CSV, using the fallback series if the response is unusable."""
    cpi_df, source = extract_cpi_with_fallback(ParquetFolder(spark, tables_dir))
    return _round_trip_csv(CPI_FILES, cpi_df).withColumn("source", F.lit(source))


def ingest_movie_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse raw movie lines into a typed dataset and quarantine malformed records."""
    return ingest_lines(
        ParquetFolder(spark, tables_dir).read(RAW_FEED),
        MOVIE_FILES,
        new_scratch_dir(spark, "ingest"),
    )


def ingest_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse raw rating lines into a typed dataset and quarantine malformed records."""
    return ingest_lines(
        ParquetFolder(spark, tables_dir).read(RAW_FEED),
        RATING_FILES,
        new_scratch_dir(spark, "ingest"),
    )


def parse_cpi_payloads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the valid monthly observations from all raw CPI API responses."""
    return parse_cpi_observations(ParquetFolder(spark, tables_dir).read(RAW_FEED)).drop(
        "landed_at"
    )


def fallback_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate synthetic movies with the same row count as the source table."""
    return stand_ins.movies(
        spark, ParquetFolder(spark, tables_dir).read(RAW_MOVIES).count()
    )


def fallback_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Generate synthetic ratings for every source movie."""
    return stand_ins.ratings(ParquetFolder(spark, tables_dir).read(RAW_MOVIES))


def fallback_cpi_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the fallback CPI series left-joined to the source values."""
    source_df = (
        ParquetFolder(spark, tables_dir)
        .read(RAW_CPI)
        .withColumnRenamed("cpi_value", "delivered_value")
    )
    return stand_ins.generate_cpi_series(spark).join(source_df, "year_month", "left")


def _round_trip_csv(table: Table, df: DataFrame) -> DataFrame:
    raw_folder = CsvFolder(df.sparkSession, new_scratch_dir(df.sparkSession, "raw"))
    raw_folder.overwrite(table, df)
    return raw_folder.read(table)
