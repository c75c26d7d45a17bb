"""Join-based surrogate key assignment, insert-if-absent and upsert."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.ordering import with_global_row_number
from reelmart.operators.skew import HotKeySketch, skew_join


class DuplicateMergeKeyError(ValueError):
    """Raised when the source contains duplicate merge keys, which makes the merge ambiguous."""


def require_unique(source_df: DataFrame, column: str) -> None:
    """Raise ``DuplicateMergeKeyError`` if the column contains duplicate values."""
    duplicates_df = source_df.groupBy(column).count().filter("count > 1")
    duplicate_count, example = duplicates_df.agg(F.count("*"), F.min(column)).first()
    if duplicate_count:
        raise DuplicateMergeKeyError(
            f"{duplicate_count} values of {column} come more than once, such as {example!r}"
        )


def max_key_subquery(key_col: str, *dfs: DataFrame) -> Column:
    """Return a scalar subquery for the maximum ``key_col`` across the DataFrames, or 0 if all are empty."""
    keys_df = reduce(DataFrame.union, [df.select(key_col) for df in dfs])
    return keys_df.agg(F.coalesce(F.max(key_col), F.lit(0))).scalar()


def get_new_rows(
    source_df: DataFrame,
    target_df: DataFrame,
    on: str,
    key_col: str,
    max_key: Column | int | None = None,
) -> DataFrame:
    """Return source rows missing from the target, with new surrogate keys assigned in ascending ``on`` order.

    ``on`` must be unique in the source. Keys start after ``max_key``, which defaults to the target's maximum key.
    """
    new_df = source_df.join(target_df.select(on).distinct(), on, "left_anti")
    key_offset = max_key_subquery(key_col, target_df) if max_key is None else max_key
    return with_global_row_number(new_df, [on], key_col).withColumn(
        key_col, F.col(key_col) + key_offset
    )


def union_new_rows(
    source_df: DataFrame,
    target_df: DataFrame,
    on: str,
    key_col: str,
    max_key: int | None = None,
) -> DataFrame:
    """Union the target with the new source rows, flagged ``_is_new``. Columns missing from the source are null."""
    new_df = get_new_rows(source_df, target_df, on, key_col, max_key).withColumn(
        "_is_new", F.lit(True)
    )
    return target_df.unionByName(new_df, allowMissingColumns=True)


def changed(
    source_df: DataFrame,
    combined_df: DataFrame,
    on: str,
    key_col: str,
    sketch: HotKeySketch | None = None,
) -> DataFrame:
    """Return the new or changed rows of a ``union_new_rows`` result, with all source values applied, including nulls.

    ``on`` must be unique in the source. To upsert, call ``union_new_rows`` with only the merge keys and then
    ``changed``, so that the wide rows are never sorted and are shuffled only once.
    """
    attributes = [name for name in source_df.columns if name != on]
    struct_sql = f"struct({', '.join(attributes)})"
    matched_df = skew_join(
        combined_df,
        source_df.selectExpr(on, f"{struct_sql} AS _change"),
        on,
        spread=key_col,
        sketch=sketch,
    )
    columns = [
        f"_change.{name}" if name in attributes else name
        for name in combined_df.columns
        if name != "_is_new"
    ]
    return matched_df.filter(
        f"_is_new OR _change IS DISTINCT FROM {struct_sql}"
    ).selectExpr(*columns)
