"""Intermediate results stored under ``spark.checkpoint.dir`` so that they survive executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

from reelmart.session import is_local_mode, sql_settings
from reelmart.sources.paths import SharedPath

CHECKPOINT_DIR = "spark.checkpoint.dir"

Stage = Callable[[DataFrame], DataFrame]


def get_scratch_root(spark: SparkSession) -> str:
    """Return the scratch root shared by all executors, falling back to a temp directory only in local mode."""
    sc = spark.sparkContext
    root_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if not root_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        root_dir = tempfile.mkdtemp(prefix="reelmart-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(root_dir)
    return root_dir.rstrip("/")


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """Return a unique directory path under the shared scratch root."""
    return f"{get_scratch_root(spark)}/reelmart/{purpose}-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession, purpose: str) -> Iterator[SharedPath]:
    """Create a shared temporary directory and delete it when the context exits."""
    temp_dir = SharedPath(spark, new_scratch_dir(spark, purpose))
    temp_dir.make_folder()
    try:
        yield temp_dir
    finally:
        temp_dir.remove()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows``, preserving partitioning and row order."""
    get_scratch_root(rows.sparkSession)
    return rows.checkpoint()


def materialize(rows: DataFrame, *partition_by: str) -> DataFrame:
    """Materialize ``rows`` as a Parquet table that is deleted when the application exits.

    Unlike a checkpoint, the table supports column pruning and gives Spark accurate size statistics
    for planning broadcast joins.
    """
    spark = rows.sparkSession
    path = new_scratch_dir(spark, "intermediate")
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    SharedPath(spark, path).remove_at_exit()
    return spark.read.schema(rows.schema).parquet(path)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Delete shuffle files after each write in the context instead of waiting for garbage collection."""
    return sql_settings(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


@contextmanager
def staging(spark: SparkSession, purpose: str) -> Iterator[Stage]:
    """Yield a function like ``materialize`` whose staging tables are deleted when the context exits."""
    with temporary_folder(spark, purpose) as staging_dir:

        def stage(rows: DataFrame) -> DataFrame:
            path = str(staging_dir / uuid.uuid4().hex)
            with eager_shuffle_cleanup(spark):
                rows.write.parquet(path, compression="zstd")
            return spark.read.schema(rows.schema).parquet(path)

        yield stage


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse until the context exits. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
