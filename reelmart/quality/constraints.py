"""Schema constraints. Parquet does not enforce them, so violations are counted instead."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.quality.counts import Orphans, Duplicates, Rows, compute_counts
from reelmart.schemas import (
    BRIDGE,
    DIM_CPI,
    DIM_DATE,
    DIM_GENRE,
    DIM_MOVIE,
    FACTS,
    MAX_LANGUAGE_LENGTH,
    Table,
)
from reelmart.sources.tables import TableSource


@dataclass(frozen=True)
class Constraint:
    rule: str
    column: str
    breaches: Rows | Duplicates | Orphans


def not_null(table: Table, column: str) -> Constraint:
    return Constraint("not_null", column, Rows(table, f"{column} IS NULL"))


def unique(table: Table, column: str) -> Constraint:
    return Constraint("unique", column, Duplicates(table, column))


def foreign_key(table: Table, column: str, dimension: Table) -> Constraint:
    return Constraint("foreign_key", column, Orphans(table, column, dimension))


def max_length(table: Table, column: str, limit: int) -> Constraint:
    return Constraint("max_length", column, Rows(table, f"length({column}) > {limit}"))


def once_per_batch(table: Table, column: str) -> Constraint:
    return Constraint(
        "once_per_batch",
        column,
        Duplicates(table, f"struct({table.batch_column}, {column})"),
    )


CONSTRAINTS = (
    not_null(DIM_MOVIE, "movie_id"),
    not_null(DIM_MOVIE, "title"),
    unique(DIM_MOVIE, "movie_id"),
    unique(DIM_GENRE, "genre_name"),
    unique(DIM_DATE, "full_date"),
    unique(DIM_CPI, "year_month"),
    foreign_key(BRIDGE, "movie_key", DIM_MOVIE),
    foreign_key(BRIDGE, "genre_key", DIM_GENRE),
    foreign_key(FACTS, "movie_key", DIM_MOVIE),
    foreign_key(FACTS, "date_key", DIM_DATE),
    foreign_key(FACTS, "cpi_key", DIM_CPI),
    max_length(DIM_MOVIE, "original_language", MAX_LANGUAGE_LENGTH),
    once_per_batch(FACTS, "movie_key"),
)


def report(star: TableSource) -> DataFrame:
    """Return the violation count for every constraint, including those with no violations."""
    constraints_by_column = {
        f"n{index}": constraint for index, constraint in enumerate(CONSTRAINTS)
    }
    results = [
        F.struct(
            F.lit(constraint.breaches.table.name).alias("table_name"),
            F.lit(constraint.column).alias("column_name"),
            F.lit(constraint.rule).alias("rule"),
            F.col(column).alias("violations"),
        )
        for column, constraint in constraints_by_column.items()
    ]
    counts = compute_counts(
        star,
        {
            column: constraint.breaches
            for column, constraint in constraints_by_column.items()
        },
    )
    return counts.select(F.inline(F.array(*results)))
