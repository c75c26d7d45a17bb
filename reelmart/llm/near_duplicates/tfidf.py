"""TF-IDF vectors of word shingles, with exact document frequencies over the whole corpus.

Texts are processed in blocks of a few megabytes. Shingle counts are pre-aggregated per block, then shuffled to hash
buckets and summed. Only the totals of shingles that occur in multiple blocks are shuffled back. A shingle in every
document therefore costs one entry per block, and a shingle in a single document is never shuffled back.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.llm.near_duplicates.similarity import Similarity, weighted_minhash
from reelmart.llm.words import Words, mix64
from reelmart.llm.workers import (
    lengths_to_offsets,
    flatten_list_array,
    list_array,
    offsets_to_segment_ids,
    iter_chunk_slices,
)
from reelmart.scratch import Stage
from reelmart.session import get_shuffle_partitions

BLOCK_BYTES = 6 << 20
BLOCK_ROWS = 50_000
# Number of low bits kept from each MinHash sample, used to estimate a pair's similarity before verification.
SKETCH_BITS = 4
# Number of 64-bit words in the parity bitmap of a text's shared shingles, used to bound that similarity.
PARITY_WORDS = 8
# IDF of a shingle that occurs in a single text; a shingle in all texts has IDF 1. This is the highest value at
# which two texts sharing 90% of their shingles always reach a similarity of 0.8.
MAX_IDF = 2.25

COUNTS_SCHEMA = "bucket int, block long, shingles array<long>, counts array<float>"
VECTORS_SCHEMA = (
    "node long, shingles array<long>, weights array<float>, total double, shared double, rarity double, "
    "lightest double, buckets array<long>, sketch array<long>, parity array<long>"
)


def assign_blocks(texts: DataFrame) -> DataFrame:
    """Add a ``block`` ID shared by consecutive rows. Materialize the result, because the IDs depend on row order."""

    def add_block_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block_id = TaskContext.get().partitionId() << 32
        for batch in batches:
            for rows in iter_chunk_slices(batch["text"], BLOCK_BYTES, BLOCK_ROWS):
                block_id += 1
                yield batch[rows].append_column(
                    "block", pa.array(np.full(rows.stop - rows.start, block_id))
                )

    return texts.mapInArrow(
        add_block_ids, f"{texts.schema.toNullable().toDDL()}, block long"
    )


def build_tfidf_vectors(
    texts: DataFrame, similarity: Similarity, stage: Stage
) -> DataFrame:
    """Compute the TF-IDF vector, LSH buckets and sketch of each text that could have a near duplicate.

    ``texts`` must be materialized and have the columns ``(node, text, size, block)``.

    A shingle's weight is ``1 + log10(tf)`` times its IDF from ``compute_scaled_idf``. Log scaling keeps a heavily
    repeated line from outweighing the rest of its text.

    A text's similarity to any other is at most ``shared / total``, the fraction of its weight on shingles that also
    occur in other texts. Texts whose ratio is below the threshold can therefore be dropped without losing matches.
    For the same reason, only shared shingles are kept.
    """
    text_count, total_size = texts.agg(F.count("*"), F.sum("size")).first()
    num_buckets = max(
        2 * get_shuffle_partitions(texts.sparkSession),
        math.ceil((total_size or 0) / BLOCK_BYTES),
    )

    def count_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _block_counts(batches, num_buckets, similarity.shingle_words)

    def vectorize(block: pa.Table, counts: pa.Table) -> pa.Table:
        return _vectorize_block(block, counts, text_count, similarity)

    block_counts = texts.select("block", "text").mapInArrow(
        count_shingles, COUNTS_SCHEMA
    )
    corpus_counts = stage(
        block_counts.groupBy("bucket").applyInArrow(_corpus_counts, COUNTS_SCHEMA)
    )
    blocks = texts.select("block", "node", "text").groupBy("block")
    return blocks.cogroup(corpus_counts.groupBy("block")).applyInArrow(
        vectorize, VECTORS_SCHEMA
    )


def compute_scaled_idf(doc_freqs: np.ndarray, text_count: int) -> np.ndarray:
    """Return ``log(text_count / doc_freqs)``, scaled to the range 1 to ``MAX_IDF`` regardless of corpus size.

    Without scaling, the weight of an edit would grow with the corpus while that of a heavily duplicated text would
    not. The largest near-duplicate clusters would then be the first to split.
    """
    return 1 + (MAX_IDF - 1) * np.log(text_count / doc_freqs) / math.log(
        max(text_count, 2)
    )


def compute_parity_bitmaps(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one bitmap per text, in which each shingle flips one bit (Sandes et al., 2020).

    Common shingles cancel out, so the Hamming distance between two bitmaps is a lower bound on the number of shingles
    in which the texts differ.
    """
    word, bit = np.divmod(shingles % (64 * PARITY_WORDS), 64)
    bitmaps = np.zeros((len(offsets) - 1, PARITY_WORDS), np.int64)
    np.bitwise_xor.at(bitmaps, (offsets_to_segment_ids(offsets), word), 1 << bit)
    return bitmaps


@dataclass(frozen=True)
class _Postings:
    """Each text's distinct shingles in ascending order, with their term frequencies."""

    shingles: np.ndarray
    repeats: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, shingle_words: int) -> _Postings:
        """Build postings. A text shorter than ``shingle_words`` words has one shingle, or none if it has no words."""
        sorted_shingles = []
        for rows in iter_chunk_slices(texts):
            words = Words.of(texts[rows].to_pylist())
            ngrams = words.grams(shingle_words).view(np.int64)
            for start, end in zip(
                words.bounds[:-1].tolist(), words.bounds[1:].tolist(), strict=True
            ):
                sorted_shingles.append(
                    np.sort(
                        ngrams[start : min(end, max(end - shingle_words, start) + 1)]
                    )
                )
        offsets = lengths_to_offsets(
            np.array([len(text_shingles) for text_shingles in sorted_shingles])
        )
        shingles = np.concatenate(sorted_shingles)
        is_run_start = np.ones(len(shingles) + 1, bool)
        is_run_start[1:-1] = shingles[1:] != shingles[:-1]
        is_run_start[offsets] = True
        starts = np.flatnonzero(is_run_start)
        return cls(
            shingles[starts[:-1]],
            np.diff(starts).astype(np.int32),
            np.searchsorted(starts, offsets),
        )


def _block_counts(
    batches: Iterator[pa.RecordBatch], num_buckets: int, shingle_words: int
) -> Iterator[pa.RecordBatch]:
    """Yield each block's distinct shingles and block-level document frequencies, bucketed by hash range."""
    for batch in batches:
        for block_id in pc.unique(batch["block"]).to_pylist():
            block_texts = batch["text"].filter(pc.equal(batch["block"], block_id))
            shingles, counts = np.unique(
                _Postings.of(block_texts, shingle_words).shingles, return_counts=True
            )
            bucket, bucket_starts = np.unique(
                shingles // ((2**64 - 1) // num_buckets), return_index=True
            )
            offsets = np.append(bucket_starts, len(shingles))
            yield pa.record_batch(
                {
                    "bucket": bucket.astype(np.int32),
                    "block": np.full(len(bucket), block_id),
                    "shingles": list_array(shingles, offsets),
                    "counts": list_array(counts.astype(np.float32), offsets),
                }
            )


def _corpus_counts(bucket: pa.Table) -> pa.Table:
    """Replace block-level counts with corpus-wide counts, dropping shingles that occur in only one block."""
    shingles, offsets = flatten_list_array(bucket["shingles"])
    block_counts, _ = flatten_list_array(bucket["counts"])
    inverse_idx = np.unique(shingles, return_inverse=True)[1]
    counts = np.bincount(inverse_idx, block_counts).astype(np.float32)[inverse_idx]
    shared_idx = np.flatnonzero(counts > block_counts)
    offsets = np.searchsorted(shared_idx, offsets)
    columns = {
        "shingles": list_array(shingles[shared_idx], offsets),
        "counts": list_array(counts[shared_idx], offsets),
    }
    return pa.table(
        {"bucket": bucket["bucket"], "block": bucket["block"], **columns}
    ).filter(np.diff(offsets) > 0)


def _document_frequencies(shingles: np.ndarray, corpus_counts: pa.Table) -> np.ndarray:
    unique_shingles, inverse_idx, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    counts = counts.astype(np.float32)
    shared_idx = np.searchsorted(
        unique_shingles, flatten_list_array(corpus_counts["shingles"])[0]
    )
    counts[shared_idx] = flatten_list_array(corpus_counts["counts"])[0]
    return counts[inverse_idx]


def _vectorize_block(
    block: pa.Table, corpus_counts: pa.Table, text_count: int, similarity: Similarity
) -> pa.Table:
    postings = _Postings.of(block["text"], similarity.shingle_words)
    doc_freqs = _document_frequencies(postings.shingles, corpus_counts)
    weights = (
        (1 + np.log10(postings.repeats)) * compute_scaled_idf(doc_freqs, text_count)
    ).astype(np.float32)
    segment_ids = offsets_to_segment_ids(postings.bounds)
    total_weight = np.bincount(segment_ids, weights, len(block)).astype(np.float64)
    shared_weight = np.bincount(
        segment_ids, weights * (doc_freqs > 1), len(block)
    ).astype(np.float64)
    can_match = (shared_weight > 0) & (shared_weight >= similarity.least * total_weight)
    candidate_idx = np.flatnonzero(can_match)

    samples = np.empty((len(candidate_idx), similarity.samples), np.uint64)
    for row, text_idx in enumerate(candidate_idx):
        text_slice = slice(postings.bounds[text_idx], postings.bounds[text_idx + 1])
        shingles = postings.shingles[text_slice].view(np.uint64)
        samples[row] = weighted_minhash(
            shingles, weights[text_slice], similarity.samples, similarity.seed
        )

    shared_idx = np.flatnonzero(can_match[segment_ids] & (doc_freqs > 1))
    offsets = np.append(
        np.searchsorted(shared_idx, postings.bounds[candidate_idx]), len(shared_idx)
    )
    return pa.table(
        {
            "node": block["node"].take(candidate_idx),
            "shingles": list_array(postings.shingles[shared_idx], offsets),
            "weights": list_array(weights[shared_idx], offsets),
            "total": total_weight[candidate_idx],
            "shared": shared_weight[candidate_idx],
            "rarity": total_weight[candidate_idx]
            / np.diff(postings.bounds)[candidate_idx],
            "lightest": np.minimum.reduceat(weights[shared_idx], offsets[:-1]).astype(
                np.float64
            ),
            "buckets": _matrix_to_list_array(_band_keys(samples, similarity)),
            "sketch": _matrix_to_list_array(_bit_planes(samples)),
            "parity": _matrix_to_list_array(
                compute_parity_bitmaps(postings.shingles[shared_idx], offsets)
            ),
        }
    )


def _band_keys(samples: np.ndarray, similarity: Similarity) -> np.ndarray:
    num_band_samples = similarity.bands * similarity.rows_per_band
    positional_hashes = mix64(
        samples[:, :num_band_samples] + np.arange(num_band_samples, dtype=np.uint64)
    )
    return positional_hashes.reshape(
        len(samples), similarity.bands, similarity.rows_per_band
    ).sum(axis=2)


def _bit_planes(samples: np.ndarray) -> np.ndarray:
    """Pack the low bits of all samples into 64-bit words, one bit plane at a time, least significant first."""
    planes = [
        np.packbits((samples >> bit & 1).astype(bool), axis=1)
        for bit in range(SKETCH_BITS)
    ]
    return np.hstack(planes).view(np.uint64)


def _matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return list_array(
        matrix.ravel().view(np.int64), np.arange(len(matrix) + 1) * matrix.shape[1]
    )
