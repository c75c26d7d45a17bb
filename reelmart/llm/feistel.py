"""A keyed permutation of ``range(size)`` for any size. Each index is mapped independently, without a lookup table."""

from __future__ import annotations

import hashlib
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from reelmart.llm.words import mix64


@dataclass(frozen=True)
class FeistelPermutation:
    """An eight-round Feistel network over the smallest even bit width that can represent ``size`` values.

    Out-of-range results are passed through the network again (cycle-walking). The network's domain is less than four
    times ``size``, so this takes fewer than four iterations on average.
    """

    size: int
    key: str

    def forward(self, indices: np.ndarray) -> np.ndarray:
        return self._walk(indices, self._round_keys())

    def backward(self, permuted_indices: np.ndarray) -> np.ndarray:
        return self._walk(permuted_indices, self._round_keys()[::-1])

    def _round_keys(self) -> np.ndarray:
        return np.frombuffer(hashlib.sha512(self.key.encode()).digest(), "<u8")

    def _walk(self, indices: np.ndarray, round_keys: Sequence[int]) -> np.ndarray:
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"Only numbers from 0 to {self.size - 1} have a place")
        half_bits = ((self.size - 1).bit_length() + 1) // 2
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ (mix64(right ^ round_key) & mask)
            values[pending] = right << half_bits | left
            pending = pending[values[pending] >= self.size]
        return values.astype(np.int64)
