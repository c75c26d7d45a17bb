"""The streaming jobs, each run by replaying a stored table in micro-batches with a mid-stream restart."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from reelmart.schemas import RAW_MOVIES
from reelmart.scratch import new_scratch_dir
from reelmart.sources.store import TableStore
from reelmart.sources.tables import ParquetFolder
from reelmart.streaming.jobs import STREAM_JOBS, StreamJob
from reelmart.streaming.replay import replay
from reelmart.streaming.votes import validate_votes


def stream_rating_aggregates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update each movie's average rating and rating count as votes arrive."""
    return _replay_stream(
        STREAM_JOBS["movie_ratings"], "received_on", ParquetFolder(spark, tables_dir)
    )


def stream_daily_genre_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute daily vote counts and average ratings per genre, updating earlier days for late-arriving votes."""
    return _replay_stream(
        STREAM_JOBS["genre_days"], "received_on", ParquetFolder(spark, tables_dir)
    )


def stream_distinct_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deduplicate votes, regardless of how late the duplicates arrive."""
    return _replay_stream(
        STREAM_JOBS["distinct_votes"], "received_on", ParquetFolder(spark, tables_dir)
    )


def stream_rating_checks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validate incoming votes against the raw movies and return quality metrics per delivery date."""
    validation_job = replace(
        STREAM_JOBS["vote_checks"],
        writer=lambda df, tables, store: validate_votes(
            df, tables.read(RAW_MOVIES), store
        ),
    )
    return _replay_stream(
        validation_job, "received_on", ParquetFolder(spark, tables_dir)
    )


def stream_movie_upserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert the stream of new and changed movies and return the resulting movie dimension."""
    return _replay_stream(
        STREAM_JOBS["movie_upserts"], "batch_date", ParquetFolder(spark, tables_dir)
    )


def stream_cpi_upserts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Upsert each month's latest CPI value and its min and max across revisions as responses arrive."""
    return _replay_stream(
        STREAM_JOBS["cpi_months"], "landed_at", ParquetFolder(spark, tables_dir)
    )


def stream_genre_revenue(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Update revenue per genre as facts arrive, using only the latest fact for each movie."""
    return _replay_stream(
        STREAM_JOBS["genre_revenue"], "loaded_at", ParquetFolder(spark, tables_dir)
    )


def _replay_stream(
    job: StreamJob, arrival_col: str, tables: ParquetFolder
) -> DataFrame:
    store = TableStore(tables.spark, new_scratch_dir(tables.spark, "stream"))
    replay(
        tables.read(job.source), arrival_col, lambda df: job.writer(df, tables, store)
    )
    return job.result(store)
