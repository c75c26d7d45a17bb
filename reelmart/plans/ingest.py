"""Ingest: parse landed CSV lines into a typed dataset and quarantine malformed records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.concurrency import run_concurrently
from reelmart.schemas import (
    BIGINT,
    MOVIE_FILES,
    RATING_FILES,
    TEXT,
    Table,
    define_table,
)
from reelmart.sources.feed import parse_csv_lines
from reelmart.sources.tables import ParquetFolder

CSV_FEEDS = {csv_table.name: csv_table for csv_table in (MOVIE_FILES, RATING_FILES)}


def make_typed_table(csv_table: Table) -> Table:
    return define_table(csv_table.name, record_id=BIGINT, **csv_table.types)


def make_quarantine_table(csv_table: Table) -> Table:
    return define_table(
        f"{csv_table.name}_quarantine", record_id=BIGINT, file_name=TEXT, raw_text=TEXT
    )


def ingest_lines(feed_df: DataFrame, csv_table: Table, output_dir: str) -> DataFrame:
    """Write a feed's typed and quarantine datasets, then read back every record with a ``well_formed`` flag."""
    output = ParquetFolder(feed_df.sparkSession, output_dir)
    typed_table = make_typed_table(csv_table)
    quarantine_table = make_quarantine_table(csv_table)
    parsed_df, malformed_df = parse_csv_lines(feed_df, csv_table)
    run_concurrently(
        output.spark,
        lambda: output.overwrite(typed_table, parsed_df),
        lambda: output.overwrite(quarantine_table, malformed_df),
    )
    accepted_df = output.read(typed_table).select(
        "record_id", F.lit(True).alias("well_formed"), *csv_table.columns
    )
    rejected_df = output.read(quarantine_table).select(
        "record_id", F.lit(False).alias("well_formed")
    )
    return accepted_df.unionByName(rejected_df, allowMissingColumns=True)
