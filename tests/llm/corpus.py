"""Test helpers for building small synthetic corpora."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"
# Names that the operators use for intermediate columns.
CONFLICTING_COLUMNS = (
    "address block bucket context count digest document group hash head key label learned listed node page place point "
    "position quota rank row run salt seed split start weight words"
).split()


def words(count: int, seed: object) -> list[str]:
    rng = random.Random(str(seed))
    return [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(3, 8)))
        for _ in range(count)
    ]


def generate_text(word_count: int, seed: object) -> str:
    return " ".join(words(word_count, seed))


def replace_words(text: str, positions: Iterable[int], seed: object = "edit") -> str:
    """Replace the words at the given positions with random words."""
    tokens = text.split()
    for position in positions:
        tokens[position] = generate_text(1, (seed, position)) + "x"
    return " ".join(tokens)


def table(spark: SparkSession, rows: Iterable[Sequence], schema: str) -> DataFrame:
    """Create a DataFrame from rows and a DDL schema, padding short rows with nulls."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    return table(spark, rows, DOCUMENTS_SCHEMA)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("mine") for name in CONFLICTING_COLUMNS})


def assert_conflicting_columns_preserved(df: DataFrame) -> None:
    assert {tuple(row) for row in df.select(*CONFLICTING_COLUMNS).collect()} == {
        ("mine",) * len(CONFLICTING_COLUMNS)
    }


def read_parquet_rows(tables_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{table_name}.parquet").to_pylist()


def fetch_sql_rows(tables_dir: str, sql: str) -> list[tuple]:
    with duckdb.connect() as connection:
        for table_name in ("documents", "embeddings", "pages"):
            connection.execute(
                f"CREATE VIEW {table_name} AS FROM '{tables_dir}/{table_name}.parquet'"
            )
        return connection.sql(sql).fetchall()


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
