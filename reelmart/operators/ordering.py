"""Distributed row numbering that avoids shuffling an entire table or group into one partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.scratch import checkpoint

# Number of low bits in which monotonically_increasing_id() stores the row's index within its partition.
PLACE_BITS = 33
ROWS_PER_BLOCK = 100_000


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], name: str = "position"
) -> DataFrame:
    """Add a consecutive, 1-based row number ordered by ``order_by``, which should uniquely identify each row.

    Rows are range-partitioned, numbered within each partition, and offset by the size of the preceding
    partitions. Range boundaries are sampled, so the partitioned data is checkpointed before it is used.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    sorted_df = checkpoint(sorted_df.withColumn(name, F.monotonically_increasing_id()))
    partition_id = F.shiftright(name, PLACE_BITS).cast("int")
    num_partitions = sorted_df.rdd.getNumPartitions()
    partition_sizes = (
        dict(sorted_df.groupBy(partition_id).count().collect())
        if num_partitions > 1
        else {}
    )
    offsets = accumulate(
        (partition_sizes.get(i, 0) for i in range(num_partitions - 1)), initial=1
    )
    partition_offset = F.expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})"
    )[partition_id]
    return sorted_df.withColumn(
        name, partition_offset + F.col(name).bitwiseAND(2**PLACE_BITS - 1)
    )


def with_group_start(
    df: DataFrame,
    group: Sequence[str],
    position_col: str = "position",
    name: str = "group_start",
) -> DataFrame:
    """Add the first position of each row's group. Each group must occupy consecutive positions.

    The start is joined back per block of positions, which distributes large groups across many tasks.
    The ``group`` columns must not be null.
    """

    def get_block_id(column: str) -> Column:
        return F.expr(f"{column} div {ROWS_PER_BLOCK}")

    bounds_df = df.groupBy(*group).agg(
        F.min(position_col).alias(name), F.max(position_col).alias("_end")
    )
    starts_df = bounds_df.select(
        *group,
        name,
        F.explode(F.sequence(get_block_id(name), get_block_id("_end"))).alias("_block"),
    )
    joined_df = df.withColumn("_block", get_block_id(position_col)).join(
        starts_df, [*group, "_block"], "left"
    )
    return joined_df.select(*df.columns, name)


def with_group_row_number(
    df: DataFrame, group: Sequence[str], order_by: Sequence[Column | str], name: str
) -> DataFrame:
    """Add the equivalent of ``row_number`` partitioned by ``group``, for groups too large for one task."""
    numbered_df = with_group_start(
        with_global_row_number(df, [*group, *order_by], name), group, name, "_start"
    )
    return numbered_df.withColumn(name, F.col(name) - F.col("_start") + 1).drop(
        "_start"
    )


def compute_exact_medians(
    df: DataFrame, group: Sequence[str], value: str, tie_breaker: str, name: str
) -> DataFrame:
    """Compute the exact median of a non-null ``value`` column per group.

    Spark's ``median`` buffers an entire group in one task. This looks up the middle rows by position instead,
    and ``tie_breaker`` allows a run of equal values to be split across tasks.
    """
    numbered_df = with_global_row_number(
        df.select(*group, value, tie_breaker), [*group, value, tie_breaker]
    )
    bounds_df = numbered_df.groupBy(*group).agg(
        (F.min("position") + F.max("position")).alias("ends")
    )
    midpoints_df = bounds_df.selectExpr(
        "explode(array(ends div 2, (ends + 1) div 2)) AS position"
    )
    return (
        numbered_df.join(midpoints_df, "position", "left_semi")
        .groupBy(*group)
        .agg(F.avg(value).alias(name))
    )
