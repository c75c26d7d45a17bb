"""Sketch-based heavy hitter detection in one pass, with memory and shuffle size independent of cardinality."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.session import get_shuffle_partitions

# Counters per potential heavy hitter. This bounds the error at 3.5 / 16 of the reporting threshold.
COUNTERS_PER_HEAVY_HITTER = 16
# Spark limits a sketch to one million counters, which determines the smallest supported share.
MIN_SHARE = COUNTERS_PER_HEAVY_HITTER / 999_999
# Per-task sketches are first merged in groups (one per this many shuffle partitions), so no task merges them all.
PARTITIONS_PER_GROUP = 8
MIN_GROUPS = 64


def find_frequent_values(df: DataFrame, value_sql: str, share: float) -> DataFrame:
    """Return the frequent values of a non-null SQL expression.

    The result has the ``value``, its estimated row count (``estimate``) and the overall row count (``total``).
    It includes every value with at least ``share`` of the rows, and none with less than half that share.
    """
    num_counters = math.ceil(COUNTERS_PER_HEAVY_HITTER / share)
    num_groups = max(
        MIN_GROUPS, get_shuffle_partitions(df.sparkSession) // PARTITIONS_PER_GROUP
    )
    partial_df = (
        df.selectExpr(
            f"{value_sql} AS value",
            f"pmod(spark_partition_id(), {num_groups}) AS merge_group",
        )
        .groupBy("merge_group")
        .agg(
            F.expr(f"approx_top_k_accumulate(value, {num_counters}) AS sketch"),
            F.count("*").alias("total"),
        )
    )
    # Group by a constant so that empty input yields no rows instead of an empty sketch, which cannot be read.
    merged_df = partial_df.groupBy(F.lit(True)).agg(
        F.expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("total").alias("total"),
    )
    return (
        merged_df.selectExpr(
            f"explode(approx_top_k_estimate(sketch, {math.ceil(2 / share)})) AS top",
            "total",
        )
        .selectExpr("top.item AS value", "top.count AS estimate", "total")
        .filter(F.col("estimate") >= F.col("total") * (0.75 * share))
    )
