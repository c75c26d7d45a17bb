"""Warehouse maintenance queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.plans import maintenance
from reelmart.plans.history import record_history
from reelmart.plans.repair import repair
from reelmart.plans.validate import validate
from reelmart.queries.workspace import get_validation_results, clone_warehouse
from reelmart.schemas import BRIDGE, FACTS, MOVIE_UPDATES, RAW_MOVIES
from reelmart.sources.tables import ParquetFolder


def compact_fact_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keep the latest fact per movie, archive the rest, and return the retained rows."""
    return maintenance.compact_facts(clone_warehouse(spark, tables_dir))


def retire_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete movies missing from the source unless facts reference them, and return the outcome for each."""
    source_df = ParquetFolder(spark, tables_dir).read(RAW_MOVIES)
    return maintenance.retire_movies(clone_warehouse(spark, tables_dir), source_df)


def retire_genres(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Delete genres missing from the source, along with their bridge rows, and return the deleted genres."""
    source_df = ParquetFolder(spark, tables_dir).read(RAW_MOVIES)
    return maintenance.retire_genres(clone_warehouse(spark, tables_dir), source_df)


def cpi_coverage_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Break down the CPI coverage warning by month, and backfill cpi_key on facts with late-arriving CPI data."""
    return maintenance.link_late_cpi(clone_warehouse(spark, tables_dir))


def relabel_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Renumber each batch's clusters by mean rating, and return the old and new cluster IDs."""
    return maintenance.relabel_tiers(clone_warehouse(spark, tables_dir))


def repair_warehouse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repair rows that fail data quality checks, revalidate, and return the remaining facts."""
    warehouse = clone_warehouse(spark, tables_dir)
    repair(warehouse)
    get_validation_results(lambda: validate(warehouse))
    snapshot = warehouse.snapshot()
    genre_counts_df = (
        snapshot.read(BRIDGE)
        .groupBy("movie_key")
        .agg(F.count("*").alias("genre_count"))
    )
    columns = [
        name
        for name in FACTS.columns
        if name not in ("rating_count", "budget_usd", "loaded_at")
    ]
    facts_with_counts_df = (
        snapshot.read(FACTS)
        .join(genre_counts_df, "movie_key", "left")
        .fillna({"genre_count": 0})
    )
    return facts_with_counts_df.select(*columns, "genre_count")


def movie_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the SCD Type 2 history of each movie's title, release details, budget and revenue, with validity dates."""
    return record_history(
        clone_warehouse(spark, tables_dir),
        ParquetFolder(spark, tables_dir).read(MOVIE_UPDATES),
    )
