"""Exact weighted quantiles by histogram refinement, using only built-in functions and without sorting the rows.

Weights are summed per key bin. Only the bin where the cumulative weight crosses the target is split into finer bins,
until it holds a single key. Each pass shuffles partial histograms and returns one row per search.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.constants import constant_array

KEY_BITS = 62
BINS = 4096


@dataclass(frozen=True)
class Boundary:
    """The key range in which the cumulative weight of ``group``, in key order, crosses the target ``goal``.

    The range is ``low`` to ``high`` inclusive. ``inside`` is its total weight, and ``before`` is the total weight of
    all lower keys.
    """

    group: int
    goal: float
    low: int = 0
    high: int = 2**KEY_BITS - 1
    before: int = 0
    inside: int = 0

    @property
    def miss(self) -> float:
        """The absolute error between the weight below ``cut`` and the target."""
        return min(self.goal - self.before, abs(self.before + self.inside - self.goal))

    @property
    def cut(self) -> int:
        """The exclusive key cutoff, at whichever end of the range is closer to the target."""
        return self.low if self.goal - self.before <= self.miss else self.high + 1


def find_boundaries(df: DataFrame, searches: Sequence[Boundary]) -> list[Boundary]:
    """Narrow each search to a single key. A search whose target is never crossed ends just above its key range.

    ``df`` must have a zero-based ``group``, a ``key`` below ``2 ** KEY_BITS`` and an integer ``weight``, all
    non-negative. It is scanned once per pass for all searches together. A group may have multiple searches.
    """
    boundaries = list(searches)
    pending = dict(enumerate(boundaries))
    while pending:
        narrowed = _find_boundary_bins(df, pending)
        for search_id, search in pending.items():
            out_of_range = {"low": search.high + 1, "high": search.high + 1}
            boundaries[search_id] = replace(
                search, **narrowed.get(search_id, out_of_range)
            )
        pending = {
            i: boundaries[i] for i in pending if boundaries[i].low < boundaries[i].high
        }
    return boundaries


def _find_boundary_bins(
    df: DataFrame, searches: dict[int, Boundary]
) -> dict[int, dict[str, int]]:
    searches_by_group: list[list[dict]] = [
        [] for _ in range(max(search.group for search in searches.values()) + 1)
    ]
    for search_id, search in searches.items():
        bin_width = (search.high - search.low) // BINS + 1
        searches_by_group[search.group].append(
            {**vars(search), "number": search_id, "width": bin_width}
        )
    element_type = "array<struct<number: int, goal: double, low: long, high: long, before: long, width: long>>"
    exploded = df.select(
        "key",
        "weight",
        F.inline(F.get(constant_array(searches_by_group, element_type), "group")),
    )
    bins = (
        exploded.filter("key BETWEEN low AND high")
        .groupBy(
            "number", "goal", "before", F.expr("(key - low) div width").alias("bin")
        )
        .agg(
            F.min("key").alias("low"),
            F.max("key").alias("high"),
            F.sum("weight").alias("inside"),
        )
    )
    cumulative_weight = F.col("before") + F.sum("inside").over(
        Window.partitionBy("number").orderBy("bin")
    )
    boundary_bins = bins.withColumn(
        "before", cumulative_weight - F.col("inside")
    ).filter("before <= goal AND goal < before + inside")
    ranges = boundary_bins.select("number", F.struct("low", "high", "before", "inside"))
    return {search_id: narrowed.asDict() for search_id, narrowed in ranges.collect()}
