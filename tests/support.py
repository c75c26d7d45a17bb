"""Helpers for building small tables and comparing results."""

from __future__ import annotations

import itertools
import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from pathlib import Path
from typing import Any
from urllib.parse import unquote, urlparse

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from reelmart import schemas
from reelmart.schemas import Table

DELIVERY_TABLES = (
    schemas.RAW_MOVIES,
    schemas.RAW_RATINGS,
    schemas.RAW_CPI,
    schemas.MOVIE_UPDATES,
    schemas.RAW_FEED,
)
ALL_TABLES = (*DELIVERY_TABLES, *schemas.WAREHOUSE_TABLES)
SPARK_TYPE_NAMES = {"varchar": "string", "integer": "int", "timestamp": "timestamp_ntz"}

Record = Mapping[str, Any] | Sequence[Any]


class InjectedFailure(Exception):
    """Simulates an arbitrary failure in the middle of a job."""


def inject_failure_at(step: str, skip: int = 0) -> Callable[[str], None]:
    """Return a step listener that ignores the first ``skip`` completions of ``step`` and raises on the next."""
    completion_counter = itertools.count()

    def listener(completed_step: str) -> None:
        if completed_step == step and next(completion_counter) == skip:
            raise InjectedFailure(step)

    return listener


def corrupt_files(file_uris: Iterable[str]) -> None:
    """Corrupt files written by the test so that any job reading them fails."""
    for uri in file_uris:
        Path(unquote(urlparse(uri).path)).write_bytes(b"spoiled")


def make_arrow_table(table: Table, records: Iterable[Record]) -> pa.Table:
    """Build an Arrow table from tuples or dicts. Missing dict keys become null; dates and decimals may be strings."""
    record_dicts = [
        (
            record
            if isinstance(record, Mapping)
            else dict(zip(table.columns, record, strict=True))
        )
        for record in records
    ]
    schema = to_arrow_schema(table.schema)
    columns = []
    for field in schema:
        values = [record.get(field.name) for record in record_dicts]
        if pa.types.is_decimal(field.type) or pa.types.is_temporal(field.type):
            string_array = pa.array(
                [None if value is None else str(value) for value in values], pa.string()
            )
            columns.append(string_array.cast(field.type))
        else:
            columns.append(pa.array(values, field.type))
    return pa.Table.from_arrays(columns, schema=schema)


def make_df(spark: SparkSession, table: Table, records: Iterable[Record]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table, records), table.schema)


def write_tables(folder: Path, **records: Iterable[Record]) -> str:
    """Write all input tables to ``folder`` as Parquet. Tables not in ``records`` are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for table in ALL_TABLES:
        pq.write_table(
            make_arrow_table(table, records.pop(table.name, [])),
            folder / f"{table.name}.parquet",
        )
    assert not records, f"unknown tables: {list(records)}"
    return str(folder)


def connect_duckdb(tables_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    for table in ALL_TABLES:
        connection.execute(
            f"CREATE VIEW {table.name} AS FROM '{tables_dir}/{table.name}.parquet'"
        )
    return connection


def fetch_sql_rows(tables_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(tables_dir) as connection:
        return connection.sql(sql).fetchall()


def fetch_sql_df(tables_dir: str, sql: str) -> pd.DataFrame:
    with connect_duckdb(tables_dir) as connection:
        relation = connection.sql(sql)
        return pd.DataFrame(relation.fetchall(), columns=relation.columns)


def collect_sorted_rows(df: DataFrame) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    return sorted(map(tuple, df.collect()), key=_sort_key)


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal, ignoring order. Doubles are compared with a tolerance; NaN equals NaN."""
    actual, expected = (
        sorted(map(tuple, rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(df: DataFrame, tables_dir: str, sql: str) -> None:
    """Assert that ``df`` has the same column names, types and rows as the DuckDB query result."""
    with connect_duckdb(tables_dir) as connection:
        relation = connection.sql(sql)
        duckdb_types = [str(dtype).lower() for dtype in relation.types]
        expected_dtypes = [
            (name, SPARK_TYPE_NAMES.get(dtype, dtype))
            for name, dtype in zip(relation.columns, duckdb_types)
        ]
        assert df.dtypes == expected_dtypes, f"{df.dtypes} != {expected_dtypes}"
        assert_same_rows(df.collect(), relation.fetchall())


def _sort_key(row: tuple) -> tuple:
    """Return a key that compares doubles last, so that rounding cannot reorder rows that differ in other values."""
    exact_keys = [
        (0,) if value is None else (1,) if isinstance(value, float) else (1, value)
        for value in row
    ]
    double_keys = [
        (1, 0) if math.isnan(value) else (0, value)
        for value in row
        if isinstance(value, float)
    ]
    return exact_keys, double_keys


def _values_match(got: Any, wanted: Any) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(got) and math.isnan(wanted)
        )
    return got == wanted
