"""Vectorized tokenization of text batches. A word is a lowercased sequence of letters, marks and digits."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from reelmart.llm.workers import lengths_to_offsets

WORD_CHARACTERS = r"\pL\pM\pN"
# Unicode assigns no letter or digit beyond its first four planes.
CODE_POINTS = 0x40000
# Constants from the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
MIX_FACTORS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to uint64 values, so every input bit affects every output bit."""
    values = values ^ (values >> 30)
    values *= MIX_FACTORS[0]
    values ^= values >> 27
    values *= MIX_FACTORS[1]
    values ^= values >> 31
    return values


def casefold_code_points(
    texts: Sequence[str], kept: str = WORD_CHARACTERS
) -> tuple[np.ndarray, np.ndarray]:
    """Return lowercased code points and per-text offsets. Characters outside the regex class ``kept`` become 0.

    Each text is padded with a 0 on both sides, so text ``i`` starts at ``offsets[i] + 1``.
    """
    joined = "".join(f" {text} " for text in texts)
    code_points = _casefold_table(kept).take(
        np.frombuffer(joined.encode("utf-32-le"), "<u4"), mode="clip"
    )
    return code_points, lengths_to_offsets(
        np.array([len(text) + 2 for text in texts], np.int64)
    )


@dataclass(frozen=True)
class Words:
    """Word hashes and spans for a batch of texts.

    Text ``i`` has words ``bounds[i]:bounds[i + 1]``. ``starts`` and ``ends`` are code point offsets within each text.
    """

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str]) -> Words:
        code_points, text_offsets = casefold_code_points(texts)
        word_boundaries = np.flatnonzero(np.diff(code_points != 0)) + 1
        starts = word_boundaries[0::2]
        ends = word_boundaries[1::2]
        # A word's polynomial hash is the difference of two prefix sums, shifted back to position 0.
        prefix_sums = np.cumsum(code_points * _powers(GOLDEN_GAMMA, len(code_points)))
        hashes = (prefix_sums[ends] - prefix_sums[starts - 1]) * _powers(
            pow(GOLDEN_GAMMA, -1, 2**64), len(code_points)
        )[starts]
        bounds = np.searchsorted(starts, text_offsets)
        text_starts = np.repeat(text_offsets[:-1] + 1, np.diff(bounds))
        return cls(mix64(hashes), starts - text_starts, ends - text_starts, bounds)

    def grams(self, n: int) -> np.ndarray:
        """Hash the n-gram starting at each word, zero-padding past the end of its text."""
        num_words = len(self.hashes)
        words_remaining = np.repeat(self.bounds[1:], np.diff(self.bounds)) - np.arange(
            num_words
        )
        padded = np.concatenate([self.hashes, np.zeros(n, np.uint64)])
        ngram_hashes = self.hashes.copy()
        for shift in range(1, n):
            ngram_hashes *= GOLDEN_GAMMA
            ngram_hashes += padded[shift : shift + num_words] * (
                words_remaining > shift
            )
        return mix64(ngram_hashes)


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))


@cache
def _casefold_table(kept: str) -> np.ndarray:
    code_points = np.arange(CODE_POINTS, dtype="<u4")
    code_points[0xD800:0xE000] = 0
    alphabet = pa.array([code_points.tobytes().decode("utf-32-le")])
    lowercased = pc.utf8_lower(pc.replace_substring_regex(alphabet, f"[^{kept}]", "\0"))
    return np.frombuffer(lowercased[0].as_py().encode("utf-32-le"), "<u4")
