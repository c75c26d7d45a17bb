"""Raw zone CSV storage. Data round-trips losslessly, except that empty strings are read back as null."""

from __future__ import annotations

import csv
import io
import re
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from reelmart.schemas import CPI_FILES, MOVIE_FILES, RATING_FILES, TEXT, Table
from reelmart.sources.paths import SharedPath
from reelmart.sources.tables import create_empty_df

# RFC 4180: embedded quotes are doubled, backslashes are literal and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Maps table names to dataset names in the raw zone.
DATASET_NAMES = {
    MOVIE_FILES.name: "movies_metadata.csv",
    RATING_FILES.name: "ratings.csv",
    CPI_FILES.name: "cpi.csv",
}

# Multiline CSV files are not splittable, so each file is read in full by a single task.
ROWS_PER_UNSPLITTABLE_FILE = 1_000_000
MAX_HEADER_BYTES = 1 << 16
HEADER_READERS = 16


class InvalidHeaderError(ValueError):
    """Raised when a required column is missing or duplicated in a CSV header."""


class CsvFolder:
    """A directory of tables stored as UTF-8 CSV with headers, each as one file or a subdirectory of files."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def path(self, table: Table) -> str:
        return f"{self.folder}/{DATASET_NAMES[table.name]}"

    def read(self, table: Table) -> DataFrame:
        """Read a table with its declared schema, matching columns to each file's header case-insensitively.

        Extra columns are ignored and unparseable values become null. Files with the same header share one scan.
        """
        reader = self.spark.read.options(
            **CSV_OPTIONS, multiLine=_needs_multiline(table)
        )
        files = [
            unquote(uri)
            for uri in reader.schema(table.schema).csv(self.path(table)).inputFiles()
        ]
        files_by_header = defaultdict(list)
        with ThreadPoolExecutor(HEADER_READERS) as pool:
            for file, header in zip(files, pool.map(self._header, files), strict=True):
                if header:
                    files_by_header[header].append(file)
        scans = [
            reader.schema(_schema_from_header(table, header, paths[0]))
            .csv(
                list(map(_escape_glob, paths))
                if len(files_by_header) > 1
                else self.path(table)
            )
            .select(*table.columns)
            for header, paths in files_by_header.items()
        ]
        return (
            reduce(DataFrame.union, scans)
            if scans
            else create_empty_df(self.spark, table)
        )

    def _header(self, file: str) -> tuple[str, ...]:
        head = (
            SharedPath(self.spark, file)
            .read_start(MAX_HEADER_BYTES)
            .decode("utf-8-sig", errors="replace")
        )
        records = filter(None, csv.reader(io.StringIO(head, newline="")))
        return tuple(name.strip().lower() for name in next(records, ()))

    def overwrite(self, table: Table, df: DataFrame) -> None:
        writer = (
            df.select(*table.columns).write.mode("overwrite").options(**CSV_OPTIONS)
        )
        if _needs_multiline(table):
            writer = writer.option("maxRecordsPerFile", ROWS_PER_UNSPLITTABLE_FILE)
        writer.csv(self.path(table), emptyValue="", lineSep="\n")


def _needs_multiline(table: Table) -> bool:
    return TEXT in table.types.values()


def _schema_from_header(table: Table, header: tuple[str, ...], file: str) -> StructType:
    if invalid_columns := [name for name in table.columns if header.count(name) != 1]:
        raise InvalidHeaderError(
            f"The header of {file} must name each of these exactly once: {', '.join(invalid_columns)}"
        )
    names = [
        name if name in table.types else f"_ignored_{index}"
        for index, name in enumerate(header)
    ]
    return StructType(
        [StructField(name, table.types.get(name, TEXT)) for name in names]
    )


def _escape_glob(file: str) -> str:
    return re.sub(r"[][{}*?\\]", r"\\\g<0>", file)
