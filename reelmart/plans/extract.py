"""Extract: land a delivery in the raw zone, using fallback data for any unavailable source."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.concurrency import run_concurrently
from reelmart.schemas import (
    CPI_FILES,
    MOVIE_FILES,
    RATING_FILES,
    RAW_CPI,
    RAW_FEED,
    RAW_MOVIES,
    RAW_RATINGS,
)
from reelmart.scratch import checkpoint
from reelmart.sources import stand_ins
from reelmart.sources.csv_files import CsvFolder
from reelmart.sources.feed import get_latest_cpi_series
from reelmart.sources.tables import ParquetFolder

log = logging.getLogger(__name__)

SOURCE_TABLES = (RAW_MOVIES, RAW_RATINGS, RAW_CPI)


@dataclass(frozen=True)
class Delivery:
    """One day's raw movies, ratings and CPI data."""

    movies: DataFrame
    ratings: DataFrame
    cpi: DataFrame

    @classmethod
    def read(cls, source: ParquetFolder) -> Delivery:
        """Read the three source tables, raising ``FileNotFoundError`` if any is missing."""
        if missing_paths := [
            source.path(table) for table in SOURCE_TABLES if not source.has(table)
        ]:
            raise FileNotFoundError(f"The delivery lacks {', '.join(missing_paths)}")
        return cls(*map(source.read, SOURCE_TABLES))

    @classmethod
    def with_stand_ins(
        cls, source: ParquetFolder, stand_in_count: int = stand_ins.DEFAULT_MOVIE_COUNT
    ) -> Delivery:
        """Read the source tables, using fallback data for missing tables but not for empty ones."""
        movies_df, ratings_df, cpi_df = map(source.read_if_present, SOURCE_TABLES)
        if movies_df is None:
            log.warning(
                "No movies in %s; using %d stand-in movies",
                source.folder,
                stand_in_count,
            )
            movies_df = stand_ins.movies(source.spark, stand_in_count)
        if ratings_df is None:
            log.warning("No votes in %s; using stand-in votes", source.folder)
            ratings_df = stand_ins.ratings(movies_df)
        if cpi_df is None:
            cpi_df, _ = extract_cpi_with_fallback(source)
        return cls(movies_df, ratings_df, cpi_df)

    @classmethod
    def from_raw_zone(cls, spark: SparkSession, raw_dir: str) -> Delivery:
        return cls(
            *map(CsvFolder(spark, raw_dir).read, (MOVIE_FILES, RATING_FILES, CPI_FILES))
        )


def extract_cpi_with_fallback(source: ParquetFolder) -> tuple[DataFrame, str]:
    """Return the CPI series and its origin: 'service' for the latest service response, 'fallback' if generated."""
    if source.has(RAW_FEED):
        cpi_df = checkpoint(get_latest_cpi_series(source.read(RAW_FEED)))
        if not cpi_df.isEmpty():
            return cpi_df, "service"
    log.warning(
        "No usable response of the price service in %s; using the stand-in index",
        source.folder,
    )
    fallback_df = stand_ins.generate_cpi_series(source.spark)
    return (
        fallback_df.withColumn("cpi_value", F.col("cpi_value").cast("double")),
        "fallback",
    )


def extract(delivery: Delivery, raw_dir: str) -> None:
    """Overwrite the three CSV datasets in ``raw_dir``."""
    raw_zone = CsvFolder(delivery.movies.sparkSession, raw_dir)
    run_concurrently(
        raw_zone.spark,
        lambda: raw_zone.overwrite(RATING_FILES, delivery.ratings),
        lambda: raw_zone.overwrite(MOVIE_FILES, delivery.movies),
        lambda: raw_zone.overwrite(CPI_FILES, delivery.cpi),
    )
