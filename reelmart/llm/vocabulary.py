"""A byte-level BPE vocabulary that can be broadcast to executors."""

from __future__ import annotations

import base64
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import SparkSession

from reelmart.sources.paths import SharedPath

# The GPT-2 pre-tokenization regex, applied before BPE merges.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The regex overflows the stack on a million spaces, so words with more characters than this are encoded in chunks.
MAX_WORD_LENGTH = 100_000
# Delimits words that are encoded in one batch. No word can contain it, because it always spans a word boundary.
SEPARATOR = "a\0"


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a ``.tiktoken`` rank file for ``SPLIT_PATTERN``. The end-of-text id follows the highest rank."""

    rank_file: str

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Vocabulary:
        """Read the rank file once on the driver. Executors do not need access to it."""
        return cls(SharedPath(spark, path).read_text())

    @property
    def encoding(self) -> tiktoken.Encoding:
        return _build_encoding(self)

    @property
    def end_of_text(self) -> int:
        return self.encoding.max_token_value

    @property
    def dtype(self) -> str:
        """The narrowest little-endian dtype that holds every token id."""
        return "<u2" if self.end_of_text < 2**16 else "<u4"

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids followed by ``end_of_text``, packed as bytes.

        Null is treated as empty, and special tokens in the input are encoded as ordinary text. Most words in a corpus
        are duplicates, so the texts are split into words and each distinct word is encoded once.
        """
        words, offsets = _split_into_words(texts)
        dict_encoded = words.dictionary_encode()
        ids = self._encode_words(dict_encoded.dictionary).take(dict_encoded.indices)
        joined = pc.binary_join(pa.ListArray.from_arrays(offsets, ids), b"")
        return pc.binary_join_element_wise(
            joined, np.array(self.end_of_text, self.dtype).tobytes(), b""
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        delimited = pc.binary_join(
            pa.ListArray.from_arrays([0, len(words)], words), SEPARATOR
        )[0].as_py()
        ids = self.encoding.encode_to_numpy(
            f"{SEPARATOR}{delimited}{SEPARATOR}", allowed_special="all"
        )
        is_separator = ids == self.end_of_text
        word_tokens = ids[~is_separator].astype(self.dtype)
        separator_indices = np.flatnonzero(is_separator)
        offsets = (
            (separator_indices - np.arange(len(separator_indices)))
            * word_tokens.itemsize
        ).astype(np.int32)
        return pa.Array.from_buffers(
            pa.binary(),
            len(words),
            [None, pa.py_buffer(offsets), pa.py_buffer(word_tokens)],
        )


def _split_into_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return a flat array of words and the offset of each text's first word.

    Splits only where ``SPLIT_PATTERN`` is guaranteed to end a match regardless of context: between an ASCII letter and
    a following ASCII non-letter, and before a space adjacent to a visible ASCII character.
    """
    texts = pa.concat_arrays([texts.cast(pa.string()).fill_null("")])
    text_offsets = np.frombuffer(texts.buffers()[1], np.int32)[: len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2], np.uint8)[: text_offsets[-1]]
    is_letter = (data | 32) - ord("a") < 26
    is_visible = data - ord("!") < 94
    is_space = data == ord(" ")
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = (
        is_letter[:-1] & ~is_letter[1:] & (data[1:] < 128)
        | is_visible[:-1] & is_space[1:]
    )
    is_boundary[:-2] |= is_space[:-1] & is_visible[1:]
    is_boundary[text_offsets] = True
    word_offsets = _split_long_words(np.flatnonzero(is_boundary), data).astype(np.int32)
    words = pa.StringArray.from_buffers(
        len(word_offsets) - 1, pa.py_buffer(word_offsets), texts.buffers()[2]
    )
    return words, np.searchsorted(word_offsets, text_offsets).astype(np.int32)


def _split_long_words(word_offsets: np.ndarray, data: np.ndarray) -> np.ndarray:
    extra_offsets = []
    for i in np.flatnonzero(np.diff(word_offsets) > MAX_WORD_LENGTH):
        char_offsets = word_offsets[i] + np.flatnonzero(
            data[word_offsets[i] : word_offsets[i + 1]] >> 6 != 0b10
        )
        extra_offsets.append(char_offsets[MAX_WORD_LENGTH::MAX_WORD_LENGTH])
    return (
        np.sort(np.concatenate([word_offsets, *extra_offsets]))
        if extra_offsets
        else word_offsets
    )


@lru_cache(maxsize=2)
def _build_encoding(vocabulary: Vocabulary) -> tiktoken.Encoding:
    entries = (line.split() for line in vocabulary.rank_file.splitlines() if line)
    ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
    special_tokens = {SEPARATOR: max(ranks.values()) + 1}
    return tiktoken.Encoding(
        "vocabulary",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
