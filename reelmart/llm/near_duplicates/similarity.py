"""Weighted Jaccard similarity: configuration, MinHash estimation and exact verification."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.words import GOLDEN_GAMMA, mix64
from reelmart.llm.workers import flatten_list_array
from reelmart.operators.skew import salted_join

# Weights are stored as 32-bit floats; rounding error must not reject a pair that is exactly at the threshold.
ROUNDING_TOLERANCE = 1e-6
SHINGLES_PER_CHUNK = 256


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A pair with similarity ``s`` matches in no band with probability ``(1 - s ** rows_per_band) ** bands``. With the
    defaults, this false negative rate is 1 in 20,000 at the threshold and 1 in 2 million at 0.85.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    rows_per_band: int = 5
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.bands, self.rows_per_band) < 1
        ):
            raise ValueError(f"Invalid settings: {self}")

    @property
    def samples(self) -> int:
        """Number of MinHash samples needed for all bands, rounded up to a multiple of 64 for bit packing."""
        return 64 * math.ceil(self.bands * self.rows_per_band / 64)

    @property
    def least(self) -> float:
        return self.threshold - ROUNDING_TOLERANCE

    @property
    def min_agreement(self) -> int:
        """Minimum number of matching samples: five standard deviations below the mean for a pair at the threshold."""
        stddev = math.sqrt(self.samples * self.threshold * (1 - self.threshold))
        return math.floor(self.samples * self.threshold - 5 * stddev)


def weighted_minhash(
    shingles: np.ndarray, weights: np.ndarray, num_samples: int, seed: int = 0
) -> np.ndarray:
    """Return ``num_samples`` hashes of a non-empty text using improved consistent weighted sampling (Ioffe, 2010).

    Two texts match on a sample with probability equal to their weighted Jaccard similarity. Each shingle seeds its
    own SplitMix64 generator, so no vocabulary-wide table of random values is needed.
    """
    rng_offsets = (
        np.arange(1, 3 * num_samples + 1, dtype=np.uint64) + np.uint64(seed << 32)
    ) * GOLDEN_GAMMA
    columns = np.arange(num_samples)
    min_log_rank = np.full(num_samples, np.inf, np.float32)
    samples = np.zeros(num_samples, np.uint64)
    for start in range(0, len(shingles), SHINGLES_PER_CHUNK):
        keys = shingles[start : start + SHINGLES_PER_CHUNK]
        key_weights = weights[start : start + SHINGLES_PER_CHUNK]
        bits = (
            mix64(keys[:, None] + rng_offsets)
            .view(np.uint32)
            .reshape(len(keys), 6, num_samples)
        )
        uniform = ((bits[:, :5] >> 9).astype(np.float32) + 0.5) * np.float32(2.0**-23)
        step = -np.log(uniform[:, 0] * uniform[:, 1])
        scale = -np.log(uniform[:, 2] * uniform[:, 3])
        shift = uniform[:, 4]
        level = np.floor(np.log(key_weights, dtype=np.float32)[:, None] / step + shift)
        log_rank = np.log(scale) - step * (level - shift + 1)
        min_rows = log_rank.argmin(axis=0)
        is_new_min = log_rank[min_rows, columns] < min_log_rank
        min_log_rank[is_new_min] = log_rank[min_rows, columns][is_new_min]
        samples[is_new_min] = (
            keys[min_rows] + level[min_rows, columns].astype(np.int64).view(np.uint64)
        )[is_new_min]
    return mix64(samples)


def verified(pairs: DataFrame, vectors: DataFrame, similarity: Similarity) -> DataFrame:
    """Filter materialized ``(node, other)`` pairs to those whose exact weighted Jaccard meets the threshold."""
    joined = pairs
    for side, opposite in (("other", "node"), ("node", "other")):
        vector = F.struct("shingles", "weights", "total").alias(f"{side}_vector")
        joined = salted_join(
            joined,
            vectors.select(F.col("node").alias(side), vector),
            side,
            spread=opposite,
            keys=pairs,
        )

    def filter_similar_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vector_pairs = zip(
                _iter_vectors(batch["node_vector"]),
                _iter_vectors(batch["other_vector"]),
                strict=True,
            )
            is_similar = [
                _weighted_jaccard(left, right) >= similarity.least
                for left, right in vector_pairs
            ]
            yield batch.select(["node", "other"]).filter(
                pa.array(is_similar, pa.bool_())
            )

    return joined.mapInArrow(filter_similar_pairs, "node long, other long")


class _Vector(NamedTuple):
    """Sparse vector of the sorted shingles a text shares with any other text, plus the text's total weight."""

    shingles: np.ndarray
    weights: np.ndarray
    total: float


def _iter_vectors(column: pa.StructArray) -> Iterator[_Vector]:
    shingles, offsets = flatten_list_array(column.field("shingles"))
    weights, _ = flatten_list_array(column.field("weights"))
    for (start, end), total in zip(
        pairwise(offsets), column.field("total").to_pylist(), strict=True
    ):
        yield _Vector(shingles[start:end], weights[start:end], total)


def _weighted_jaccard(left: _Vector, right: _Vector) -> float:
    indices = np.searchsorted(right.shingles[:-1], left.shingles)
    is_common = right.shingles[indices] == left.shingles
    overlap = np.minimum(left.weights, right.weights[indices]).sum(
        where=is_common, dtype=np.float64
    )
    return overlap / (left.total + right.total - overlap)
