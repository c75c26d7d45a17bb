import math
import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
import regex
from pyspark.sql import functions as F

from reelmart.llm import queries
from reelmart.llm.near_duplicates import (
    drop_near_duplicates,
    linking,
    near_duplicate_classes,
)
from reelmart.llm.near_duplicates.components import connected_components
from reelmart.llm.near_duplicates.similarity import weighted_minhash
from reelmart.llm.near_duplicates.tfidf import (
    compute_scaled_idf,
    compute_parity_bitmaps,
)
from reelmart.llm.words import mix64
from reelmart.scratch import staging
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    replace_words,
    generate_text,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def find_connected_components(nodes, edges) -> dict:
    component_ids = {node: node for node in nodes}
    while any(component_ids[a] != component_ids[b] for a, b in edges):
        for a, b in edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids


def brute_force_class_ids(rows: list[tuple[int, str]]) -> dict[int, int]:
    min_id_by_text = {text: doc_id for doc_id, text in sorted(rows, reverse=True)}
    counts = {}
    for text, doc_id in min_id_by_text.items():
        words = regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())
        counts[doc_id] = Counter(
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1)) if words
        )
    doc_freq = Counter(
        shingle for shingle_counts in counts.values() for shingle in shingle_counts
    )
    idf = {
        shingle: 1 + 1.25 * math.log(len(counts) / count, len(counts))
        for shingle, count in doc_freq.items()
    }
    weights = {
        doc_id: {
            shingle: (1 + math.log10(count)) * idf[shingle]
            for shingle, count in shingle_counts.items()
        }
        for doc_id, shingle_counts in counts.items()
    }
    totals = {
        doc_id: sum(shingle_weights.values())
        for doc_id, shingle_weights in weights.items()
    }
    shared = {
        doc_id: {shingle for shingle in shingle_counts if doc_freq[shingle] > 1}
        for doc_id, shingle_counts in counts.items()
    }
    edges = []
    for a, b in combinations(counts, 2):
        overlap = sum(
            min(weights[a][shingle], weights[b][shingle])
            for shingle in shared[a] & shared[b]
        )
        if overlap and overlap / (totals[a] + totals[b] - overlap) >= 0.8:
            edges.append((a, b))
    component_ids = find_connected_components(counts, edges)
    return {doc_id: component_ids[min_id_by_text[text]] for doc_id, text in rows}


def collect_class_ids(df) -> dict[int, int]:
    return dict(df.select("doc_id", "class_id").collect())


def generate_near_duplicates() -> list[tuple[int, str]]:
    """Generate texts by editing earlier ones, so that similarities fall on both sides of the threshold."""
    rng, texts = random.Random(1), []
    for group_id in range(4):
        variants = [generate_text(120, group_id)]
        for i in range(60):
            variants.append(
                replace_words(
                    rng.choice(variants),
                    rng.sample(range(120), rng.randint(0, 4)),
                    (group_id, i),
                )
            )
        texts += variants
    return list(enumerate(rng.sample(texts, len(texts))))


def test_sample_corpus_classes_match_brute_force(spark, sample_tables):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(sample_tables, "documents")
    ]
    assert collect_class_ids(
        queries.near_duplicates(spark, sample_tables)
    ) == brute_force_class_ids(rows)


@pytest.mark.usefixtures("like_a_large_cluster")
def test_splitting_buckets_into_many_slices_preserves_classes(spark, monkeypatch):
    monkeypatch.setattr(linking, "TEXTS_PER_SLICE", 3)
    rows = generate_near_duplicates()
    expected = brute_force_class_ids(rows)
    assert 10 < len(set(expected.values())) < len(rows) / 2
    assert (
        collect_class_ids(near_duplicate_classes(documents(spark, rows).repartition(5)))
        == expected
    )


def test_large_near_duplicate_class_needs_few_comparisons(spark, monkeypatch):
    pair_counts = []
    original_verified = linking.verified

    def spy_verified(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_verified(pairs_df, *args)

    monkeypatch.setattr(linking, "verified", spy_verified)
    base_text = generate_text(150, "original")
    variants = [
        replace_words(base_text, random.Random(i).sample(range(150), 1), i)
        for i in range(600)
    ]
    unrelated_texts = [generate_text(20, i) for i in range(1200)]
    classes_df = near_duplicate_classes(
        documents(spark, enumerate([*variants, base_text, *unrelated_texts]))
    )
    assert classes_df.agg(F.max("class_size"), F.countDistinct("class_id")).first() == (
        601,
        1201,
    )
    assert sum(pair_counts) < 5 * len(variants)


@pytest.mark.parametrize("copies", [2, 30, 3000])
def test_texts_with_90_percent_overlap_form_one_class_regardless_of_count(
    spark, copies
):
    rows = [
        (i, f"{generate_text(100, 'page')} {generate_text(5, i)}")
        for i in range(copies)
    ]
    assert set(
        collect_class_ids(near_duplicate_classes(documents(spark, rows))).values()
    ) == {0}


@pytest.mark.parametrize("texts", [4, 10**4, 10**10])
def test_scaled_idf_range_is_independent_of_corpus_size(texts):
    doc_freqs = np.array([1, math.sqrt(texts), texts], np.float32)
    assert compute_scaled_idf(doc_freqs, texts) == pytest.approx([2.25, 1.625, 1])


def test_rare_shingles_outweigh_shared_boilerplate(spark):
    # Without weights any two of these texts would have a similarity of 0.83.
    rows = [
        (i, f"{generate_text(100, 'boilerplate')} {generate_text(10, i)}")
        for i in range(50)
    ]
    assert collect_class_ids(near_duplicate_classes(documents(spark, rows))) == {
        i: i for i in range(50)
    }


def test_overlapping_texts_below_threshold_are_pruned_before_pairing(
    spark, monkeypatch
):
    member_counts = []
    original_remaining_pairs = linking._remaining_pairs

    def spy_remaining_pairs(members_df, similarity):
        member_counts.append(members_df.count())
        return original_remaining_pairs(members_df, similarity)

    monkeypatch.setattr(linking, "_remaining_pairs", spy_remaining_pairs)
    rows = [
        (i, f"{generate_text(100, 'passage')} {generate_text(6, i)}")
        for i in range(100)
    ]
    assert collect_class_ids(
        near_duplicate_classes(documents(spark, rows))
    ) == brute_force_class_ids(rows)
    assert member_counts == [0]


def test_variants_just_below_threshold_yield_few_pairs_and_match_brute_force(
    spark, monkeypatch
):
    pair_counts = []
    original_remaining_pairs = linking._remaining_pairs

    def spy_remaining_pairs(members_df, similarity):
        pairs_df = original_remaining_pairs(members_df, similarity)
        pair_counts.append(pairs_df.select("node", "other").distinct().count())
        return pairs_df

    monkeypatch.setattr(linking, "_remaining_pairs", spy_remaining_pairs)
    base_text = generate_text(220, "original")
    rows = [
        (i, replace_words(base_text, random.Random(i).sample(range(5, 215), 2), i))
        for i in range(300)
    ]
    expected = brute_force_class_ids(rows)
    assert 10 < len(set(expected.values())) < len(rows)
    assert collect_class_ids(near_duplicate_classes(documents(spark, rows))) == expected
    assert sum(pair_counts) < 3 * len(rows)


def test_parity_bitmap_distance_is_lower_bound_on_shingle_difference():
    rng = np.random.default_rng(0)
    shingles = mix64(np.arange(1, 5001, dtype=np.uint64)).view(np.int64)
    for num_removed in (0, 1, 10, 100, 4999):
        subset = rng.permutation(shingles)[num_removed:]
        full_bitmap, subset_bitmap = compute_parity_bitmaps(
            np.concatenate([shingles, subset]),
            np.array([0, 5000, 10_000 - num_removed]),
        )
        hamming_distance = np.unpackbits(
            (full_bitmap ^ subset_bitmap).view(np.uint8)
        ).sum()
        assert min(num_removed, 100) * 0.7 <= hamming_distance <= num_removed


def test_shared_repeated_phrase_does_not_make_texts_near_duplicates(spark):
    rows = [(i, generate_text(30, i) + " buy now" * 1000) for i in range(2)]
    assert collect_class_ids(near_duplicate_classes(documents(spark, rows))) == {
        0: 0,
        1: 1,
    }


EDGE_CASE_ROWS = [
    *[(1, None), (1, None), (2, None), (None, None)],
    *[(3, ""), (4, ""), (5, "?!"), (6, "...")],
    *[(7, "Two words"), (8, "two, WORDS"), (9, "two other words")],
    *[
        (None, generate_text(60, "a")),
        (10, generate_text(60, "a")),
        (10, generate_text(60, "a")),
        (10, generate_text(60, "b")),
        (None, generate_text(60, "c")),
    ],
    *[
        (11, generate_text(200_000, "long")),
        (12, replace_words(generate_text(200_000, "long"), range(0, 200_000, 500))),
    ],
]


def test_assigns_expected_classes_to_edge_case_rows(spark):
    assert_same_rows(
        near_duplicate_classes(
            with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
        ).collect(),
        [
            *[(1, 1, 2), (1, 1, 2), (2, 2, 1), (None, None, 1)],
            *[(3, 3, 2), (4, 3, 2), (5, 5, 1), (6, 6, 1)],
            *[(7, 7, 2), (8, 7, 2), (9, 9, 1)],
            *[(None, 10, 3), (10, 10, 3), (10, 10, 3), (10, 10, 1), (None, None, 1)],
            *[(11, 11, 2), (12, 11, 2)],
        ],
    )


def test_deduplication_keeps_one_row_per_class(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS))
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in deduplicated_df.collect()) == Counter(
        [None, None, 1, 2, 3, 5, 6, 7, 9, 10, 10, 11]
    )
    assert_conflicting_columns_preserved(deduplicated_df)


@pytest.mark.parametrize("rows", [[], [(1, "?")]])
def test_handles_input_without_words(spark, rows):
    assert near_duplicate_classes(documents(spark, rows)).count() == len(rows)


def test_weighted_minhash_approximates_weighted_jaccard_similarity():
    rng = np.random.default_rng(0)
    shingles = mix64(np.arange(1, 701, dtype=np.uint64))
    weights_a, weights_b = rng.uniform(0.1, 9, (2, 700)).astype(np.float32)
    weights_a[:50], weights_b[-50:] = 0, 0
    signatures = [
        weighted_minhash(shingles[weights > 0], weights[weights > 0], 8192)
        for weights in (weights_a, weights_b)
    ]
    exact_jaccard = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert np.mean(signatures[0] == signatures[1]) == pytest.approx(
        exact_jaccard, abs=0.02
    )


def test_connected_components_can_span_multiple_tasks(spark):
    path = random.Random(0).sample(range(60), 60)
    edges = [
        *zip(path, path[1:], strict=False),
        *((500, leaf) for leaf in range(440, 560) if leaf != 500),
        (900, 901),
    ]
    component_ids = find_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    with staging(spark, "test") as stage:
        components_df = connected_components(
            table(spark, edges, "node long, other long"), stage, links_per_task=25
        )
        assert_same_rows(
            components_df.collect(),
            [(node, root) for node, root in component_ids.items() if node != root],
        )
