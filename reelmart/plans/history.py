"""SCD Type 2 movie history, preserving the versions and validity dates that the Type 1 dimension loses."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.operators import dimensions, movies
from reelmart.schemas import DIM_MOVIE, MOVIE_HISTORY
from reelmart.sources.warehouse import Warehouse

# Popularity is excluded because it changes daily and would create a new version every day.
TRACKED_COLUMNS = (
    "title",
    "original_language",
    "runtime_minutes",
    "release_date",
    "budget_usd",
    "revenue_usd",
)


def record_history(warehouse: Warehouse, updates_df: DataFrame) -> DataFrame:
    """Merge the updates into movie_history and return the updated table.

    A movie with no history is seeded from its dimension row, so record updates before loading them. Only the latest
    update per movie and day is used, and it creates a version only if a tracked column changed. Pass days in
    chronological order, with all of a day's updates in one call. Replaying the same updates is idempotent.
    """
    with warehouse.transaction() as txn:
        history_df = txn.read(MOVIE_HISTORY)
        first_row = F.min(F.struct("movie_key", *TRACKED_COLUMNS)).alias("row")
        seed_df = (
            txn.read(DIM_MOVIE)
            .groupBy("movie_id")
            .agg(first_row)
            .join(history_df, "movie_id", "left_anti")
        )
        daily_df = movies.clean_updates(updates_df, keys=["movie_id", "batch_date"])
        daily_df = dimensions.select_movie_attributes(
            daily_df, F.col("batch_date").alias("valid_from")
        )
        states_df = (
            history_df.join(daily_df, ["movie_id", "valid_from"], "left_anti")
            .unionByName(seed_df.select("movie_id", "row.*"), allowMissingColumns=True)
            .unionByName(daily_df, allowMissingColumns=True)
        )
        txn.overwrite(MOVIE_HISTORY, _build_scd2_versions(states_df))
    return warehouse.read(MOVIE_HISTORY)


def _build_scd2_versions(states_df: DataFrame) -> DataFrame:
    """Drop unchanged states and add ``version`` and ``valid_to``.

    A movie has at most one state per day, so its window partition stays small regardless of update volume.
    """
    window = Window.partitionBy("movie_id").orderBy(F.asc_nulls_first("valid_from"))
    values = F.struct(*TRACKED_COLUMNS)
    changes_df = states_df.withColumn(
        "repeats", F.lag(values).over(window).eqNullSafe(values)
    ).filter("NOT repeats")
    return changes_df.withColumns(
        {
            "version": F.row_number().over(window),
            "valid_to": F.lead("valid_from").over(window),
        }
    )
