"""Deterministic per-row random values that are independent of partitioning.

``rand(seed)`` depends on how the data is partitioned. Hashing the seed, the row key and the name of
the draw gives the same value on every cluster and in every task retry.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

FRACTION_BITS = 52


class DeterministicRandom:
    """Random value generator for rows identified by ``key_cols``. Draws with different names are independent."""

    def __init__(self, seed: int, *key_cols: Column | str):
        self.seed = seed
        self.identity = key_cols

    def uniform(self, name: str) -> Column:
        """Sample uniformly from the open interval (0, 1)."""
        hashed = F.xxhash64(*self.identity, F.lit(f"{self.seed}/{name}"))
        return (F.shiftrightunsigned(hashed, 64 - FRACTION_BITS) + 0.5) / float(
            2**FRACTION_BITS
        )

    def integer(self, name: str, low: int, high: int) -> Column:
        """Sample an integer uniformly from ``low`` to ``high`` inclusive."""
        return (F.floor(self.uniform(name) * (high - low + 1)) + low).cast("int")

    def normal(self, name: str, mean: Column | float, stddev: float) -> Column:
        """Sample from a normal distribution using the Box-Muller transform."""
        radius = F.sqrt(F.log(self.uniform(f"{name}/radius")) * -2.0)
        return radius * F.cos(self.uniform(f"{name}/angle") * math.tau) * stddev + mean

    def lognormal(self, name: str, mean: float, stddev: float) -> Column:
        return F.exp(self.normal(name, mean, stddev))

    def exponential(self, name: str, rate: Column) -> Column:
        """Sample from an exponential distribution.

        A row's probability of having the smallest sample is proportional to ``rate``.
        """
        return -F.log(self.uniform(name)) / rate

    def weighted_choice(self, name: str, weights: Mapping[str, int]) -> Column:
        population = F.concat(
            *[F.array_repeat(F.lit(value), weight) for value, weight in weights.items()]
        )
        return F.element_at(population, self.integer(name, 1, sum(weights.values())))

    def distinct_choices(self, name: str, values: Sequence[str], count: int) -> Column:
        """Sample ``count`` values without replacement and return them as an array in draw order."""
        remaining = F.array(*map(F.lit, values))
        samples = []
        for i in range(count):
            samples.append(
                F.element_at(remaining, self.integer(f"{name}/{i}", 1, len(values) - i))
            )
            remaining = F.array_remove(remaining, samples[-1])
        return F.array(*samples)
