"""Replay a stored table through a streaming job in arrival order, for backfills and testing."""

from __future__ import annotations

from collections.abc import Callable
from datetime import date
from functools import partial
from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from reelmart.concurrency import run_concurrently
from reelmart.scratch import temporary_folder
from reelmart.session import (
    SHUFFLE_PARTITIONS,
    ROCKSDB_STATE_SETTINGS,
    choose_num_partitions,
    sql_settings,
    get_unset_defaults,
)
from reelmart.sources.paths import SharedPath

NUM_CHUNKS = 3
# Each chunk is split into one file per core for parallel reads, unless the files would have fewer rows than this.
MIN_ROWS_PER_FILE = 5_000
# By default Spark silently skips files over a week older than the newest one, which can happen in a backfill.
MAX_FILE_AGE = "36500d"
# A backlog is processed in micro-batches of about this many bytes per core.
BYTES_PER_CORE = 256 << 20


def read_parquet_stream(
    spark: SparkSession, input_dir: str, schema: StructType
) -> DataFrame:
    """Read Parquet files as a stream from ``input_dir`` and its subdirectories."""
    batch_bytes = BYTES_PER_CORE * spark.sparkContext.defaultParallelism
    options = {
        "recursiveFileLookup": True,
        "maxFileAge": MAX_FILE_AGE,
        "maxBytesPerTrigger": batch_bytes,
    }
    return spark.readStream.schema(schema).options(**options).parquet(input_dir)


def start(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a streaming query with the RocksDB state store, unless the session is configured otherwise."""
    with sql_settings(spark, get_unset_defaults(spark, ROCKSDB_STATE_SETTINGS)):
        return writer.start()


def replay(
    df: DataFrame,
    arrival_col: str,
    build_writer: Callable[[DataFrame], DataStreamWriter],
    num_chunks: int = NUM_CHUNKS,
) -> None:
    """Replay ``df`` in chunks covering equal ranges of the date or timestamp column ``arrival_col``, oldest first.

    The query is stopped and restarted before the last chunk, so it has to recover from its checkpoint
    as it would after an outage.
    """
    if num_chunks < 2:
        raise ValueError("A replay needs at least two portions")
    spark = df.sparkSession
    with temporary_folder(spark, "replay") as temp_dir:
        input_dir = temp_dir / "inbox"
        staging_dirs = [temp_dir / f"waiting-{index}" for index in range(num_chunks)]
        state_partitions = choose_num_partitions(
            spark, _write_chunks(df, arrival_col, staging_dirs)
        )
        input_dir.make_folder()
        writer = build_writer(read_parquet_stream(spark, str(input_dir), df.schema))
        for chunk_indices in (range(num_chunks - 1), [num_chunks - 1]):
            with sql_settings(spark, {SHUFFLE_PARTITIONS: str(state_partitions)}):
                query = start(spark, writer)
            try:
                for index in chunk_indices:
                    staging_dirs[index].move_to(input_dir / f"portion-{index}")
                    query.processAllAvailable()
            finally:
                query.stop()


def _write_chunks(df: DataFrame, arrival_col: str, chunk_dirs: list[SharedPath]) -> int:
    """Write one chunk to each directory and return the total row count."""
    spark = df.sparkSession
    row_count, min_time, max_time = df.agg(
        F.count("*"), F.min(arrival_col), F.max(arrival_col)
    ).first()
    min_time, max_time = min_time or date.min, max_time or date.min
    bounds = [
        min_time + (max_time - min_time) * index / len(chunk_dirs)
        for index in range(1, len(chunk_dirs))
    ]
    predicates = _build_range_filters(
        F.col(arrival_col),
        [F.lit(str(bound)).cast(df.schema[arrival_col].dataType) for bound in bounds],
    )
    rows_per_file = max(
        row_count // (len(chunk_dirs) * spark.sparkContext.defaultParallelism),
        MIN_ROWS_PER_FILE,
    )

    def write_chunk(predicate: Column, path: SharedPath) -> None:
        df.filter(predicate).write.option("maxRecordsPerFile", rows_per_file).parquet(
            str(path)
        )

    run_concurrently(
        spark,
        *[
            partial(write_chunk, predicate, path)
            for predicate, path in zip(predicates, chunk_dirs, strict=True)
        ],
    )
    return row_count


def _build_range_filters(time_col: Column, bounds: list[Column]) -> list[Column]:
    """Build range predicates such that each row matches exactly one. Each allows Parquet row group pruning."""
    inner_ranges = [
        (time_col > lower) & (time_col <= upper) for lower, upper in pairwise(bounds)
    ]
    return [
        time_col.isNull() | (time_col <= bounds[0]),
        *inner_ranges,
        time_col > bounds[-1],
    ]
