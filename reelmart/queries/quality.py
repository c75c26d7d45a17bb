"""The validation job and data quality reports for the raw deliveries and the warehouse."""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.operators.movies import explode_genres
from reelmart.plans.validate import (
    MANUAL_BATCH,
    ValidationFailedError,
    validate,
    validate_with_retries,
)
from reelmart.quality import checks, constraints, deliveries, genres, history, offenders
from reelmart.queries.workspace import (
    TODAY,
    get_movie_measures,
    get_clean_movies,
    get_validation_results,
    clone_warehouse,
)
from reelmart.schemas import (
    DIM_MOVIE,
    FACTS,
    RAW_CPI,
    RAW_MOVIES,
    RAW_RATINGS,
    VALIDATION_LOG,
)
from reelmart.sources.tables import ParquetFolder


def validate_warehouse(
    spark: SparkSession, tables_dir: str, batch_id: str = MANUAL_BATCH
) -> DataFrame:
    """Run, log and report the seven checks on the stored warehouse, and return their results."""
    return get_validation_results(
        lambda: validate(clone_warehouse(spark, tables_dir), batch_id)
    )


def validation_retry_log(
    spark: SparkSession, tables_dir: str, batch_id: str = TODAY
) -> DataFrame:
    """Validate with retries and count how many times each result was logged for the batch."""
    warehouse = clone_warehouse(spark, tables_dir)
    with suppress(ValidationFailedError):
        validate_with_retries(warehouse, batch_id)
    return (
        warehouse.read(VALIDATION_LOG)
        .filter(F.col("batch_id") == batch_id)
        .groupBy("batch_id", "check_name", "status", "details")
        .agg(F.count("*").alias("times_logged"))
    )


def custom_checks(
    spark: SparkSession,
    tables_dir: str,
    own_checks: Sequence[checks.Check] = checks.DELIVERY_CHECKS,
) -> DataFrame:
    """Run user-defined checks, defaulting to the six raw delivery checks."""
    results = checks.run_checks(ParquetFolder(spark, tables_dir), own_checks)
    return results.select("check_name", "n", "status", "overall")


def failing_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the warehouse rows that cause each check failure or warning."""
    return offenders.failing_rows(ParquetFolder(spark, tables_dir))


def constraint_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the violations of each schema constraint."""
    return constraints.report(ParquetFolder(spark, tables_dir))


def transform_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the rows and values that the transform drops, sets to null and writes."""
    return deliveries.audit_transform(
        *map(ParquetFolder(spark, tables_dir).read, (RAW_MOVIES, RAW_RATINGS, RAW_CPI))
    )


def oversized_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find values in the current batch that overflow the warehouse column types."""
    return deliveries.find_overflow_values(get_movie_measures(spark, tables_dir))


def genre_name_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find genre names in the current batch that are spelling variants of a more common name."""
    return genres.find_spelling_variants(
        explode_genres(get_clean_movies(spark, tables_dir))
    )


def reconcile_delivery(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview a load by comparing incoming movies with the stored dimension, column by column."""
    return deliveries.reconcile(
        get_clean_movies(spark, tables_dir),
        ParquetFolder(spark, tables_dir).read(DIM_MOVIE),
    )


def validation_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the outcome and consecutive failure count for each logged validation run."""
    return history.summarize_validation_runs(
        ParquetFolder(spark, tables_dir).read(VALIDATION_LOG)
    )


def batch_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the movies added, dropped and changed between consecutive batches."""
    return history.batch_drift(ParquetFolder(spark, tables_dir).read(FACTS))
