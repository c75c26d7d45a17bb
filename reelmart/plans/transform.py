"""Transform a delivery into the three processed datasets that the load step reads."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from reelmart.concurrency import run_concurrently
from reelmart.models.tiers import with_tiers
from reelmart.operators import movies, ratings
from reelmart.plans.extract import Delivery
from reelmart.schemas import CPI, MOVIE_FACTS, MOVIE_GENRES
from reelmart.scratch import materialize
from reelmart.sources.tables import ParquetFolder

log = logging.getLogger(__name__)

PROCESSED_TABLES = (MOVIE_FACTS, MOVIE_GENRES, CPI)


@dataclass(frozen=True)
class ProcessedData:
    """Transform output: measures and tier per movie, movie-genre pairs, and CPI data if available."""

    movie_facts: DataFrame
    movie_genres: DataFrame
    cpi: DataFrame | None

    @classmethod
    def read(cls, spark: SparkSession, processed_dir: str) -> ProcessedData:
        return cls(
            *map(ParquetFolder(spark, processed_dir, suffix="").read, PROCESSED_TABLES)
        )


def transform(delivery: Delivery, processed_dir: str) -> dict[str, int]:
    """Overwrite the processed datasets and return their row counts.

    The ratings, by far the largest input, are scanned once; clustering and both movie writes reuse the
    materialized per-movie measures.
    """
    output = ParquetFolder(delivery.movies.sparkSession, processed_dir, suffix="")
    measures = materialize(
        movies.with_measures(
            movies.clean(delivery.movies), ratings.aggregate_by_movie(delivery.ratings)
        )
    )
    rows_written = run_concurrently(
        output.spark,
        lambda: output.overwrite(MOVIE_FACTS, with_tiers(measures)),
        lambda: output.overwrite(MOVIE_GENRES, movies.explode_genres(measures)),
        lambda: output.overwrite(CPI, delivery.cpi),
    )
    counts = {
        table.name: count
        for table, count in zip(PROCESSED_TABLES, rows_written, strict=True)
    }
    log.info("Rows written to %s: %s", processed_dir, counts)
    return counts


def transform_files(
    spark: SparkSession, raw_dir: str, processed_dir: str
) -> dict[str, int]:
    """Transform the CSV files in the raw zone."""
    return transform(Delivery.from_raw_zone(spark, raw_dir), processed_dir)
