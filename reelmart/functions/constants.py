"""Small Python values as query plan literals. Unlike ``createDataFrame``, these start no Python workers."""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal from a list of numbers, lists or dicts. Spark parses it once, at planning time."""
    return F.from_json(F.lit(json.dumps(values)), f"array<{element_type}>")


def constant_table(
    spark: SparkSession, records: Sequence[dict], schema: str
) -> DataFrame:
    """Build a DataFrame with a broadcast hint from a list of dicts. The caller must bound the list's size."""
    return F.broadcast(
        spark.range(1, numPartitions=1).select(
            F.inline(constant_array(records, f"struct<{schema}>"))
        )
    )
