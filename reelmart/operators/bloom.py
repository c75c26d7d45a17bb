"""Bloom filters that prune a large input at scan time, before a shuffle join with a possibly non-broadcastable set."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.skew import (
    key_hash_sql,
    require_hash_compatible_keys,
    skew_join,
)
from reelmart.scratch import materialize
from reelmart.session import can_broadcast

# The filter is a broadcast table of at most this many 64-bit cells. Larger sets only raise the false positive rate.
MAX_CELLS = 1 << 22
BITS_PER_VALUE = 4


def bloom_prefilter(
    df: DataFrame, lookup_df: DataFrame, hash_sql: str, lookup_count: int
) -> DataFrame:
    """Keep rows whose 64-bit hash (the SQL expression ``hash_sql``) occurs in ``lookup_df``, plus false positives."""
    return df.join(*_build_bloom_filter(lookup_df, hash_sql, lookup_count), "left_semi")


def bloom_anti_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Run an exact anti join, optimized for removing a few rows from a wide stored table without shuffling the rest.

    If ``lookup_df`` is too large to broadcast, the table is scanned twice and only candidate matches are shuffled.
    """
    require_hash_compatible_keys(df, lookup_df, [key])
    if can_broadcast(lookup_df):
        return df.join(lookup_df, key, "left_anti")
    bloom_filter, might_contain = _build_bloom_filter(
        lookup_df, key_hash_sql(df, [key]), lookup_df.count()
    )
    candidates = materialize(df.join(bloom_filter, might_contain, "left_semi"))
    false_positives = skew_join(
        candidates, lookup_df, key, "left_anti", spread=F.spark_partition_id()
    )
    return false_positives.unionByName(
        df.join(bloom_filter, might_contain, "left_anti")
    )


def _build_bloom_filter(
    lookup_df: DataFrame, hash_sql: str, lookup_count: int
) -> tuple[DataFrame, Column]:
    """Return a blocked Bloom filter (each value's bits share one cell) and the join condition that tests membership."""
    cell_index = F.expr(f"pmod({hash_sql}, {min(2 * lookup_count + 1, MAX_CELLS)})")
    shifts = (64 - 6 * i for i in range(1, BITS_PER_VALUE + 1))
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, int(shiftrightunsigned({hash_sql}, {shift}) & 63))"
            for shift in shifts
        )
    )
    cells = lookup_df.groupBy(cell_index.alias("_cell")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    return F.broadcast(cells), (cell_index == F.col("_cell")) & (
        F.col("_bits").bitwiseAND(bitmask) == bitmask
    )
