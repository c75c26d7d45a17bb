"""Count metrics for data quality checks.

A ``Count`` is any function that takes a table source and returns a single-column DataFrame of partial counts.
``compute_counts`` sums them for all metrics in one aggregation.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.schemas import Table
from reelmart.sources.tables import TableSource

Count = Callable[[TableSource], DataFrame]


@dataclass(frozen=True)
class Rows:
    """Count the rows of a table that match a SQL condition."""

    table: Table
    condition: str = "true"

    @property
    def tally(self) -> str:
        return f"if({self.condition}, 1L, 0L)"

    def __call__(self, tables: TableSource) -> DataFrame:
        return tables.read(self.table).selectExpr(self.tally)


@dataclass(frozen=True)
class Duplicates:
    """Count the distinct non-null values of a column or SQL expression that occur in more than one row."""

    table: Table
    value: str

    def __call__(self, tables: TableSource) -> DataFrame:
        value_counts = (
            tables.read(self.table).groupBy(F.expr(f"{self.value} AS value")).count()
        )
        return value_counts.filter("value IS NOT NULL AND count > 1").selectExpr("1L")


@dataclass(frozen=True)
class Orphans:
    """Count the rows whose non-null ``key`` has no match in the ``parent`` column of the same name."""

    table: Table
    key: str
    parent: Table

    def __call__(self, tables: TableSource) -> DataFrame:
        # Union and aggregate instead of joining, so that hot keys do not cause skew.
        child_keys = tables.read(self.table).selectExpr(
            self.key, "1L AS uses", "false AS known"
        )
        parent_keys = tables.read(self.parent).selectExpr(self.key, "0L", "true")
        return (
            child_keys.union(parent_keys)
            .filter(f"{self.key} IS NOT NULL")
            .groupBy(self.key)
            .agg(F.expr("if(bool_or(known), 0L, sum(uses)) AS orphans"))
            .select("orphans")
        )


def compute_counts(tables: TableSource, counts: Mapping[str, Count]) -> DataFrame:
    """Return one row with a column per count, using a single Spark query. ``Rows`` counts share one scan per table."""
    counts_by_table: dict[str, dict[str, Rows]] = defaultdict(dict)
    partials = []
    for name, count in counts.items():
        if isinstance(count, Rows):
            counts_by_table[count.table.name][name] = count
        else:
            partials.append(count(tables).toDF(name))
    for group in counts_by_table.values():
        table = next(iter(group.values())).table
        partials.append(
            tables.read(table).selectExpr(
                *[f"{rows.tally} AS {name}" for name, rows in group.items()]
            )
        )
    return sum_columns(partials)


def sum_columns(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by name and return one row with each column's sum, or 0 if it has no values."""
    combined = reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )
    return combined.selectExpr(
        *[f"coalesce(sum({name}), 0L) AS {name}" for name in combined.columns]
    )
