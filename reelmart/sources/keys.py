"""Surrogate key high-water marks, committed with the data so that loads need not scan for the maximum key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.merge import max_key_subquery
from reelmart.schemas import Table
from reelmart.sources.store import Transaction


class SurrogateKeySequence:
    """A monotonic surrogate key sequence. The tables containing the key are scanned only on first use."""

    def __init__(self, tables: Transaction, key: str, key_tables: Sequence[Table]):
        self._marks = tables.marks
        self._key = key
        self._mark = f"highest_{key}"
        if self._mark not in self._marks:
            max_key = max_key_subquery(key, *map(tables.read, key_tables))
            self._marks[self._mark] = (
                tables.spark.range(1, numPartitions=1).select(max_key).first()[0]
            )

    @property
    def highest(self) -> int:
        return self._marks[self._mark]

    def count_in(self, written_df: DataFrame) -> int:
        """Update the high-water mark from newly written rows and return their count."""
        row_count, self._marks[self._mark] = written_df.agg(
            F.count("*"), F.greatest(F.max(self._key), F.lit(self.highest))
        ).first()
        return row_count
