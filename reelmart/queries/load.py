"""Queries that run the full load job or its individual merge steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.concurrency import run_concurrently
from reelmart.functions.dates import utc_now
from reelmart.operators import dimensions, facts, merge, movies
from reelmart.operators.skew import skew_join
from reelmart.plans import load
from reelmart.queries.workspace import (
    TODAY,
    get_clean_movies,
    read_delivery,
    transform_to_scratch_dir,
    clone_warehouse,
)
from reelmart.schemas import (
    BRIDGE,
    DIM_CPI,
    DIM_DATE,
    DIM_GENRE,
    DIM_MOVIE,
    FACTS,
    MOVIE_UPDATES,
    RAW_CPI,
    RAW_MOVIES,
    RAW_RATINGS,
)
from reelmart.scratch import materialize
from reelmart.sources.tables import ParquetFolder


def load_warehouse(
    spark: SparkSession, tables_dir: str, batch_id: str = TODAY
) -> DataFrame:
    """Transform and load the incoming batch, and return its facts joined to their dimensions."""
    warehouse = clone_warehouse(spark, tables_dir)
    load.load_files(
        transform_to_scratch_dir(read_delivery(spark, tables_dir)), warehouse, batch_id
    )
    snapshot = warehouse.snapshot()
    measures = [
        "avg_rating",
        "rating_count",
        "revenue_usd",
        "budget_usd",
        "roi",
        "rating_cluster",
    ]
    batch_df = snapshot.read(FACTS).filter(F.col("load_batch_id") == batch_id)
    return (
        facts.join_dim_cpi(
            facts.join_dim_date(batch_df, snapshot, "full_date"), snapshot, "cpi_value"
        )
        .join(snapshot.read(DIM_MOVIE).select("movie_key", "movie_id"), "movie_key")
        .select(
            "fact_key", "movie_id", "full_date", "cpi_value", *measures, "load_batch_id"
        )
    )


def reload_fact_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load the incoming batch twice under the latest existing batch ID, and aggregate the facts by batch."""
    warehouse = clone_warehouse(spark, tables_dir)
    processed_dir = transform_to_scratch_dir(read_delivery(spark, tables_dir))
    batch_id = facts.get_latest_batch_id(warehouse, TODAY)
    for _ in range(2):
        load.load_files(processed_dir, warehouse, batch_id)
    return (
        warehouse.read(FACTS)
        .groupBy("load_batch_id")
        .agg(
            F.count("*").alias("fact_count"),
            F.count_distinct("movie_key").alias("movie_count"),
            F.sum("revenue_usd").alias("total_revenue"),
            F.sum("rating_count").alias("total_ratings"),
        )
    )


def replay_daily_batches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill movie updates as one batch per day, and return the facts for those batches."""
    warehouse = clone_warehouse(spark, tables_dir)
    batch_ids = load.catch_up(
        *map(
            ParquetFolder(spark, tables_dir).read, (MOVIE_UPDATES, RAW_RATINGS, RAW_CPI)
        ),
        warehouse,
    )
    snapshot = warehouse.snapshot()
    genre_counts_df = (
        snapshot.read(BRIDGE)
        .groupBy("movie_key")
        .agg(F.count_distinct("genre_key").alias("genre_count"))
    )
    return (
        facts.join_dim_date(
            snapshot.read(FACTS).filter(F.col("load_batch_id").isin(batch_ids)),
            snapshot,
            "year_month",
        )
        .join(
            snapshot.read(DIM_MOVIE).select("movie_key", "movie_id", "title"),
            "movie_key",
        )
        .join(genre_counts_df, "movie_key", "left")
        .fillna({"genre_count": 0})
        .select(
            "load_batch_id",
            "movie_id",
            "title",
            "year_month",
            "revenue_usd",
            "roi",
            "rating_count",
            "genre_count",
        )
    )


def upsert_dim_movie(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert incoming movies and return the movie dimension with each row's merge outcome."""
    warehouse = clone_warehouse(spark, tables_dir)
    incoming_df = materialize(get_clean_movies(spark, tables_dir))
    with warehouse.transaction() as txn:
        max_existing_key = merge.max_key_subquery("movie_key", txn.read(DIM_MOVIE))
        load.upsert_movies(txn, incoming_df, utc_now(), key_holders=[DIM_MOVIE])
    outcome = F.when(F.col("movie_key") > max_existing_key, "inserted").when(
        F.col("matched"), "updated"
    )
    match_flags_df = incoming_df.select("movie_id", F.lit(True).alias("matched"))
    merged_df = skew_join(
        warehouse.read(DIM_MOVIE),
        match_flags_df,
        "movie_id",
        "left",
        spread="movie_key",
    )
    return merged_df.select(
        "movie_key",
        "movie_id",
        *dimensions.MOVIE_ATTRIBUTES,
        outcome.otherwise("kept").alias("outcome"),
    )


def upsert_dim_cpi(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert incoming CPI values with their year-over-year change, and return the CPI dimension."""
    warehouse = clone_warehouse(spark, tables_dir)
    with warehouse.transaction() as txn:
        load.upsert_cpi(txn, ParquetFolder(spark, tables_dir).read(RAW_CPI))
    return warehouse.read(DIM_CPI)


def insert_new_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert missing release months and return the date dimension."""
    warehouse = clone_warehouse(spark, tables_dir)
    with warehouse.transaction() as txn:
        load.append_new_dates(txn, get_clean_movies(spark, tables_dir))
    return warehouse.read(DIM_DATE)


def insert_new_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert missing genres and return the genre dimension."""
    warehouse = clone_warehouse(spark, tables_dir)
    with warehouse.transaction() as txn:
        load.append_new_genres(
            txn, movies.explode_genres(get_clean_movies(spark, tables_dir))
        )
    return warehouse.read(DIM_GENRE)


def insert_new_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Insert new movie-genre pairs and return the bridge table with each pair marked added, confirmed or stale."""
    warehouse = clone_warehouse(spark, tables_dir)
    incoming_df = materialize(get_clean_movies(spark, tables_dir))
    movie_genres_df = movies.explode_genres(incoming_df)
    with warehouse.transaction() as txn:
        run_concurrently(
            spark,
            lambda: load.upsert_movies(
                txn, incoming_df, utc_now(), key_holders=[DIM_MOVIE, BRIDGE]
            ),
            lambda: load.append_new_genres(txn, movie_genres_df),
        )
        pairs_df = materialize(load.resolve_bridge_pairs(txn, movie_genres_df))
        added_df = load.append_new_bridge_pairs(txn, pairs_df)
    dim_movie_df, dim_genre_df, bridge_df = map(
        warehouse.snapshot().read, (DIM_MOVIE, DIM_GENRE, BRIDGE)
    )
    pair_states_df = dimensions.classify_bridge_pairs(bridge_df, pairs_df, added_df)
    return (
        skew_join(pair_states_df, dim_genre_df, "genre_key", "left", spread="movie_key")
        .join(dim_movie_df, "movie_key", "left")
        .select("movie_key", "genre_key", "movie_id", "genre_name", "state")
    )


def assign_movie_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return existing movies with their surrogate keys, and new movies with the consecutive keys they would get."""
    tables = ParquetFolder(spark, tables_dir)
    existing_df = tables.read(DIM_MOVIE).select("movie_key", "movie_id")
    incoming_ids_df = (
        movies.filter_valid_rows(tables.read(RAW_MOVIES)).select("movie_id").distinct()
    )
    new_df = merge.get_new_rows(incoming_ids_df, existing_df, "movie_id", "movie_key")
    return existing_df.withColumn("is_new", F.lit(False)).unionByName(
        new_df.withColumn("is_new", F.lit(True))
    )
