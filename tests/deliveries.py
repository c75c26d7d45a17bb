"""Factories for small synthetic deliveries and warehouses, used to test job output."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from reelmart import schemas
from reelmart.operators import movies, ratings
from reelmart.plans.extract import Delivery
from reelmart.plans.transform import ProcessedData
from reelmart.sources.store import TableStore
from reelmart.sources.tables import ParquetFolder
from reelmart.sources.warehouse import Warehouse
from tests.support import Record, make_df, collect_sorted_rows, write_tables

CPI = [("2001-02", 100.0), ("2001-03", 101.0)]
OLD_TIMESTAMP = "2020-01-01 00:00:00"


def movie(movie_id: int | None, **changes: Any) -> dict[str, Any]:
    defaults = {
        "title": f"Movie {movie_id}",
        "release_date": "2001-02-03",
        "budget": 2000,
        "revenue": 5000,
    }
    return {
        "movie_id": movie_id,
        **defaults,
        "popularity": 1.5,
        "genres": "Drama",
        **changes,
    }


def vote(movie_id: int | None, rating: float | None, **changes: Any) -> dict[str, Any]:
    defaults = {
        "user_id": 1,
        "rated_at": "2024-01-01 12:00:00",
        "received_on": "2024-01-01",
    }
    return {"movie_id": movie_id, "rating": rating, **defaults, **changes}


def make_stored_movie(movie_key: int, movie_id: int, **changes: Any) -> dict[str, Any]:
    return {
        "movie_key": movie_key,
        "movie_id": movie_id,
        "title": "Stored",
        "created_at": OLD_TIMESTAMP,
        **changes,
    }


def fact(fact_key: int, movie_key: int, **changes: Any) -> dict[str, Any]:
    return {
        "fact_key": fact_key,
        "movie_key": movie_key,
        "load_batch_id": "old",
        "loaded_at": OLD_TIMESTAMP,
        **changes,
    }


def make_delivery(
    spark: SparkSession,
    raw_movies: Iterable[Record],
    votes: Iterable[Record] = (),
    cpi: Sequence[Record] = CPI,
) -> Delivery:
    return Delivery(
        make_df(spark, schemas.RAW_MOVIES, raw_movies),
        make_df(spark, schemas.RAW_RATINGS, votes),
        make_df(spark, schemas.RAW_CPI, cpi),
    )


def make_processed(delivery: Delivery) -> ProcessedData:
    """Build the transform step's output without assigning tiers (``rating_cluster`` is null)."""
    measures_df = movies.with_measures(
        movies.clean(delivery.movies), ratings.aggregate_by_movie(delivery.ratings)
    )
    untiered_df = measures_df.withColumn("rating_cluster", F.lit(None).cast("int"))
    facts_df = make_df(
        measures_df.sparkSession,
        schemas.MOVIE_FACTS,
        [row.asDict() for row in untiered_df.collect()],
    )
    return ProcessedData(facts_df, movies.explode_genres(facts_df), delivery.cpi)


def make_warehouse(
    spark: SparkSession, base_dir: Path, **records: Iterable[Record]
) -> Warehouse:
    return Warehouse.clone(
        ParquetFolder(spark, write_tables(base_dir / "stored", **records)),
        str(base_dir / "warehouse"),
    )


def collect_tables(
    store: TableStore, tables: Sequence[schemas.Table] = schemas.STAR_TABLES
) -> dict[str, list[tuple]]:
    snapshot = store.snapshot()
    return {table.name: collect_sorted_rows(snapshot.read(table)) for table in tables}
