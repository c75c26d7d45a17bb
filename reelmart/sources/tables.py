"""Sources that read tables by their ``Table`` definitions."""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from reelmart.schemas import Table
from reelmart.sources.paths import SharedPath


class TableSource(Protocol):
    """Read interface for checks and reports: a Parquet directory, a warehouse snapshot or an open transaction."""

    def read(self, table: Table) -> DataFrame: ...


class ParquetFolder:
    """A directory that stores each table as a Parquet file or dataset named ``<table><suffix>``."""

    def __init__(self, spark: SparkSession, folder: str, suffix: str = ".parquet"):
        self.spark = spark
        self.folder = folder
        self.suffix = suffix

    def path(self, table: Table) -> str:
        return f"{self.folder}/{table.name}{self.suffix}"

    def has(self, table: Table) -> bool:
        return SharedPath(self.spark, self.path(table)).exists()

    def read(self, table: Table) -> DataFrame:
        return self.spark.read.schema(table.schema).parquet(self.path(table))

    def read_if_present(self, table: Table) -> DataFrame | None:
        return self.read(table) if self.has(table) else None

    def overwrite(self, table: Table, df: DataFrame) -> int:
        """Overwrite the table and return the row count observed during the write."""
        observation = Observation()
        observed_df = df.select(*table.columns).observe(
            observation, F.count("*").alias("rows")
        )
        observed_df.write.mode("overwrite").parquet(self.path(table))
        return observation.get["rows"]


@dataclass(frozen=True)
class SingleBatchSource:
    """A source that filters batched tables to one batch, so movies are not double-counted across daily loads."""

    tables: TableSource
    batch_id: str

    def read(self, table: Table) -> DataFrame:
        df = self.tables.read(table)
        return (
            df.filter(F.col(table.batch_column) == self.batch_id)
            if table.batch_column
            else df
        )


def create_empty_df(spark: SparkSession, table: Table) -> DataFrame:
    """Return an empty DataFrame with the table's schema."""
    columns = [
        f"CAST(NULL AS {dtype.simpleString()}) AS {name}"
        for name, dtype in table.types.items()
    ]
    return spark.range(1).selectExpr(*columns).filter("false")
