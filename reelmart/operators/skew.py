"""Joins for skewed data that cannot be pre-aggregated.

Adaptive query execution splits skewed joins only for certain plan shapes, and only once a partition is very large.
These joins do not rely on it: either one side is small enough to broadcast, or hot keys are salted.
"""

from __future__ import annotations

import math
import threading
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, IntegralType

from reelmart.functions.values import unique_column_name
from reelmart.operators.frequent import MIN_SHARE, find_frequent_values
from reelmart.session import can_broadcast, get_shuffle_partitions

JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
SALT_COLUMN = "_salt"
# Hot keys are split into salt buckets, sized so that this many fill an average shuffle partition.
SALT_BUCKETS_PER_PARTITION = 8
# A key is hot if it fills this share of an average shuffle partition.
HOT_KEY_SHARE = 0.5


def skew_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    spread: Column | str,
    sketch: HotKeySketch | None = None,
) -> DataFrame:
    """Join a potentially skewed ``df`` to a lookup table with few rows per key (inner, left, semi or anti).

    ``spread`` is hashed to salt the rows of a hot key. It must vary across those rows and be deterministic
    across task retries; a surrogate key is ideal. If both sides are too large to broadcast, the hot keys
    of ``df`` are computed eagerly, unless a ``sketch`` shared between joins has already cached them.

    Both sides identify hot keys by hash. Key types whose equal values can hash differently, such as collated
    strings, are therefore rejected regardless of input size; use ``salted_join`` for those.
    """
    if how not in JOIN_TYPES:
        raise ValueError(
            f"A {how} join would return the table's repeated rows; use one of {JOIN_TYPES}"
        )
    keys = [on] if isinstance(on, str) else list(on)
    require_hash_compatible_keys(df, lookup_df, keys)
    if sketch and sketch.keys != keys:
        raise ValueError(f"A sketch of {sketch.keys} cannot salt a join on {keys}")
    if can_broadcast(lookup_df) or can_broadcast(df):
        return df.join(lookup_df, keys, how)
    hot_keys = (sketch or HotKeySketch(df, *keys)).hot_keys()
    return (
        hot_keys.salt(df, spread)
        .join(hot_keys.repeat(lookup_df), hot_keys.join_keys, how)
        .drop(SALT_COLUMN)
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_key: str,
    *,
    spread: Column | str,
    keys: DataFrame | None = None,
) -> DataFrame:
    """Inner join to a lookup table with few rows per key. Unlike ``skew_join``, this is lazy and accepts any key type.

    Every row is salted by ``spread``. Lookup rows are replicated only for the salts that occur with their key, so a
    rare key gets no more copies than it has rows. Collecting the salts scans ``df`` a second time; pass ``keys`` to
    scan a cheaper DataFrame with the same join key and ``spread`` values instead.
    """
    salt_col = unique_column_name(df, "salt")
    salt_expr = F.pmod(F.hash(spread), F.lit(get_shuffle_partitions(df.sparkSession)))
    salts_df = (
        (df if keys is None else keys)
        .groupBy(join_key)
        .agg(F.collect_set(salt_expr).alias(salt_col))
    )
    replicated_df = lookup_df.join(salts_df, join_key).withColumn(
        salt_col, F.explode(salt_col)
    )
    return (
        df.withColumn(salt_col, salt_expr)
        .join(replicated_df, [join_key, salt_col])
        .drop(salt_col)
    )


def require_hash_compatible_keys(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> None:
    """Raise ``TypeError`` unless equal join keys produce the same ``key_hash_sql`` hash on both sides."""
    for key in keys:
        if not _are_hash_compatible(
            df.schema[key].dataType, lookup_df.schema[key].dataType
        ):
            raise TypeError(
                f"Equal values of {key} may have different hashes, so it cannot be salted"
            )


def key_hash_sql(df: DataFrame, keys: Sequence[str]) -> str:
    """Build the key hash SQL for both join sides. Hashes are type-dependent, so keys are cast to ``df``'s types."""
    typed_keys = [
        f"try_cast(`{key}` AS {df.schema[key].dataType.simpleString()})" for key in keys
    ]
    return f"xxhash64({', '.join(typed_keys)})"


def _are_hash_compatible(left_type: DataType, right_type: DataType) -> bool:
    if isinstance(left_type, IntegralType) and isinstance(right_type, IntegralType):
        return True
    return (
        left_type.simpleString() == right_type.simpleString()
        and " collate " not in left_type.simpleString()
    )


class HotKeySketch:
    """Caches a table's hot keys across joins. They are computed once, and only if a join is too large to broadcast.

    The sketch affects only data distribution, never the join result, so it can come from an older version of the table.
    """

    def __init__(self, df: DataFrame, *keys: str):
        self.rows, self.keys = df, list(keys)
        self._found: HotKeys | None = None
        self._lock = threading.Lock()

    def hot_keys(self) -> HotKeys:
        with self._lock:
            if self._found is None:
                self._found = HotKeys.find(
                    self.rows, self.keys, get_shuffle_partitions(self.rows.sparkSession)
                )
            return self._found


@dataclass(frozen=True)
class HotKeys:
    """Hot key hashes, grouped by their number of salt buckets.

    Null keys are hashed like any other. A key whose hash collides with a hot key is also salted, which
    does not affect the result.
    """

    keys: Sequence[str]
    key_hash: str
    hashes_by_slices: Mapping[int, Sequence[int]]

    @classmethod
    def find(cls, df: DataFrame, keys: Sequence[str], num_partitions: int) -> HotKeys:
        """Detect hot keys in one pass. Only a few keys per partition can be hot, regardless of row count."""
        key_hash = key_hash_sql(df, keys)
        share = max(HOT_KEY_SHARE / num_partitions, MIN_SHARE)
        hashes_by_bucket_count = defaultdict(list)
        for hot_hash, count, total in find_frequent_values(
            df, key_hash, share
        ).collect():
            num_buckets = count / total * num_partitions * SALT_BUCKETS_PER_PARTITION
            hashes_by_bucket_count[2 ** math.ceil(math.log2(num_buckets))].append(
                hot_hash
            )
        return cls(keys, key_hash, dict(hashes_by_bucket_count))

    @property
    def join_keys(self) -> list[str]:
        return [*self.keys, SALT_COLUMN] if self.hashes_by_slices else list(self.keys)

    def salt(self, df: DataFrame, spread: Column | str) -> DataFrame:
        """Assign each row to one of its key's salt buckets."""
        if not self.hashes_by_slices:
            return df
        return df.withColumn(SALT_COLUMN, F.pmod(F.hash(spread), self._slices()))

    def repeat(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row across all of its key's salt buckets."""
        if not self.hashes_by_slices:
            return lookup_df
        return lookup_df.withColumn(
            SALT_COLUMN, F.explode(F.sequence(F.lit(0), self._slices() - 1))
        )

    def _slices(self) -> Column:
        cases = [
            f"WHEN {self.key_hash} IN ({', '.join(map(str, hashes))}) THEN {num_buckets}"
            for num_buckets, hashes in self.hashes_by_slices.items()
        ]
        return F.expr(f"CASE {' '.join(cases)} ELSE 1 END")
