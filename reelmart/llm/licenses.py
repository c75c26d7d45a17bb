"""Detect license notices, including reflowed or lightly edited ones.

Each template's word trigrams are winnowed (Schleimer et al., 2003) into an inverted index. Every document trigram is
looked up in it, so any run of ``NGRAM_SIZE + WINNOW_WINDOW - 1`` words shared with a template is detected. Each hit
identifies a template and a diagonal, and a banded local alignment around that diagonal gives the matched span and
the template coverage. The scan requires no shuffle.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.license_templates import TEMPLATES, LicenseTemplate
from reelmart.llm.words import Words
from reelmart.llm.workers import apply_text_udf

NGRAM_SIZE = 3
WINNOW_WINDOW = 2
# Maximum distance, in words, between an alignment and the diagonal of its index hit.
ALIGNMENT_BAND = 8
MATCH, MISMATCH, GAP = 2, -1, -1
# The index is broadcast, so template sets with more words than this in total are rejected.
MAX_TEMPLATE_WORDS = 5_000_000
PREFILTER_BITS = 20


class LicenseMatch(NamedTuple):
    """A notice at code point offsets ``[start, end)``. ``coverage`` is the fraction of template words matched."""

    start: int
    end: int
    license: str
    category: str
    coverage: float


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_coverage: float = 0.75,
) -> DataFrame:
    """Add a ``licenses`` column with the ``LicenseMatch`` structs found in the full ``text``, sorted by start offset.

    Matching ignores case, punctuation and line breaks. Overlaps are resolved by highest alignment score, then highest
    coverage, then template order. A null or empty text gives an empty list. Rows are processed independently,
    so duplicate rows get the same result and empty input gives empty output.
    """
    index_bc = docs.sparkSession.sparkContext.broadcast(
        LicenseIndex(templates, min_coverage)
    )
    schema = "array<struct<start: int, end: int, license: string, category: string, coverage: double>>"
    matches = apply_text_udf(
        docs.sparkSession,
        lambda texts: index_bc.value.scan(texts),
        schema,
        F.col("text"),
    )
    return docs.withColumn("licenses", matches)


class LicenseIndex:
    """Template word hashes and an inverted index from winnowed fingerprints to ``(template, position)`` postings."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        words = Words.of([template.text for template in templates])
        if (
            len(words.hashes) > MAX_TEMPLATE_WORDS
            or (np.diff(words.bounds) < NGRAM_SIZE).any()
        ):
            raise ValueError(
                f"Templates need {NGRAM_SIZE} words each, and at most {MAX_TEMPLATE_WORDS} in all"
            )
        self.templates = templates
        self.min_coverage = min_coverage
        self.words: list[list[int]] = []
        self.required: list[set[int]] = []
        self.postings: dict[int, list[tuple[int, int]]] = {}
        ngrams = words.grams(NGRAM_SIZE)
        for template_idx, template in enumerate(templates):
            start, end = words.bounds[template_idx : template_idx + 2]
            self.words.append(words.hashes[start:end].tolist())
            self.required.append(
                _find_bracketed_positions(template.text, words.starts[start:end])
            )
            for pos in winnow(
                ngrams[start : end - NGRAM_SIZE + 1], WINNOW_WINDOW
            ).tolist():
                self.postings.setdefault(int(ngrams[start + pos]), []).append(
                    (template_idx, pos)
                )
        self.sieve = np.zeros(1 << PREFILTER_BITS, bool)
        self.sieve[np.array(list(self.postings), np.uint64) >> 64 - PREFILTER_BITS] = (
            True
        )

    def scan(self, texts: Sequence[str]) -> list[list[LicenseMatch]]:
        words = Words.of(texts)
        ngrams = words.grams(NGRAM_SIZE)
        hits = np.flatnonzero(self.sieve[ngrams >> 64 - PREFILTER_BITS])
        text_indices = np.searchsorted(words.bounds, hits, side="right") - 1
        candidates = defaultdict(set)
        for hit, ngram, idx in zip(
            hits.tolist(), ngrams[hits].tolist(), text_indices.tolist(), strict=True
        ):
            candidates[idx].update(
                (template_idx, hit - pos)
                for template_idx, pos in self.postings.get(ngram, ())
            )
        return [
            _remove_overlaps(list(self._aligned(words, idx, candidates[idx])))
            for idx in range(len(texts))
        ]

    def _aligned(
        self, words: Words, text_idx: int, candidates: set[tuple[int, int]]
    ) -> Iterator[tuple[int, LicenseMatch]]:
        """Align each ``(template, diagonal)`` candidate and yield ``(score, match)`` where coverage is sufficient."""
        for template_idx, diagonal in sorted(candidates):
            template = self.templates[template_idx]
            length = len(self.words[template_idx])
            offset = max(diagonal - ALIGNMENT_BAND, int(words.bounds[text_idx]))
            window = words.hashes[
                offset : min(
                    diagonal + length + ALIGNMENT_BAND, words.bounds[text_idx + 1]
                )
            ].tolist()
            for score, pairs in self._alignments(
                template_idx, window, diagonal - offset
            ):
                start = int(words.starts[offset + pairs[0][1]])
                end = int(words.ends[offset + pairs[-1][1]])
                yield score, LicenseMatch(
                    start, end, template.license, template.category, len(pairs) / length
                )

    def _alignments(
        self, template_idx: int, window: list, diagonal: int
    ) -> Iterator[tuple[int, list[tuple[int, int]]]]:
        """Yield valid alignments, masking matched words and retrying since a short notice can repeat within a band."""
        template_words = self.words[template_idx]

        def is_valid_match(positions: set[int]) -> bool:
            return (
                len(positions) >= self.min_coverage * len(template_words)
                and self.required[template_idx] <= positions
            )

        while is_valid_match(_find_word_positions(set(window), template_words)):
            score, pairs = banded_alignment(
                template_words, window, diagonal, ALIGNMENT_BAND
            )
            if not pairs:
                return
            if is_valid_match({template_pos for template_pos, _ in pairs}):
                yield score, pairs
            for _, text_pos in pairs:
                window[text_pos] = None


def winnow(hashes: np.ndarray, window_size: int) -> np.ndarray:
    """Return the distinct positions of each sliding window's minimum hash, taking the rightmost on ties."""
    windows = sliding_window_view(hashes, min(window_size, len(hashes)))[:, ::-1]
    return np.unique(
        np.arange(len(windows)) + windows.shape[1] - 1 - windows.argmin(axis=1)
    )


def banded_alignment(
    template: Sequence[int], text: Sequence[int], diagonal: int, band: int
) -> tuple[int, list[tuple[int, int]]]:
    """Find the best local alignment (Smith-Waterman), keeping ``template[i]`` within ``band`` of ``text[i + diagonal]``.

    Returns the score and the ``(template, text)`` positions of the matching words.
    """
    # Each cell with a positive score stores that score and a linked list of its matched pairs in reverse order.
    empty_cell = best = (0, ())
    prev_row: dict[int, tuple] = {}
    for i, word in enumerate(template):
        row: dict[int, tuple] = {}
        for j in range(
            max(0, i + diagonal - band), min(len(text), i + diagonal + band + 1)
        ):
            score, pairs = prev_row.get(j - 1, empty_cell)
            cell = (
                (score + MATCH, ((i, j), pairs))
                if text[j] == word
                else (score + MISMATCH, pairs)
            )
            for score, pairs in (
                prev_row.get(j, empty_cell),
                row.get(j - 1, empty_cell),
            ):
                if score + GAP > cell[0]:
                    cell = (score + GAP, pairs)
            if cell[0] > 0:
                row[j] = cell
                if cell[0] > best[0]:
                    best = cell
        prev_row = row
    matched, pairs = [], best[1]
    while pairs:
        pair, pairs = pairs
        matched.append(pair)
    return best[0], matched[::-1]


def _find_word_positions(vocabulary: set, words: Sequence[int]) -> set[int]:
    return {pos for pos, word in enumerate(words) if word in vocabulary}


def _find_bracketed_positions(text: str, word_starts: np.ndarray) -> set[int]:
    depth = np.cumsum([(char == "[") - (char == "]") for char in text])
    return set(np.flatnonzero(depth[word_starts] > 0).tolist())


def _remove_overlaps(
    scored_matches: list[tuple[int, LicenseMatch]],
) -> list[LicenseMatch]:
    covered = bytearray(max((match.end for _, match in scored_matches), default=0))
    selected = []
    for _, match in sorted(
        scored_matches, key=lambda item: (-item[0], -item[1].coverage)
    ):
        if covered.find(1, match.start, match.end) < 0:
            covered[match.start : match.end] = b"\1" * (match.end - match.start)
            selected.append(match)
    return sorted(selected)
