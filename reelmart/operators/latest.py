"""Deduplication to the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def get_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    columns: Sequence[str] | None = None,
) -> DataFrame:
    """Return the last row per key by ``order_by``, selecting the keys and ``columns`` (default: all others).

    This uses an aggregation, so each task shuffles only one row per key, regardless of skew.
    """
    if columns is None:
        columns = [name for name in df.columns if name not in keys]
    latest = F.max(
        F.struct(*order_by, *[name for name in columns if name not in order_by])
    )
    return (
        df.groupBy(*keys)
        .agg(latest.alias("latest"))
        .select(*keys, *[f"latest.{name}" for name in columns])
    )
