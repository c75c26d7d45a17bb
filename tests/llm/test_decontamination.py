import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest
import regex

from reelmart.llm import queries
from reelmart.llm.decontamination import (
    OverlapRule,
    find_benchmark_overlaps,
    drop_contaminated,
    flag_contaminated,
)
from reelmart.operators import bloom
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

BENCHMARK_ITEM = generate_text(40, "item")


def benchmark(spark, rows):
    return table(spark, rows, "item_id long, text string")


def find_seed_positions(matches: set[int]) -> list[int]:
    """Return the start positions at which at least one mask samples only matching words."""
    offsets = [
        [offset for offset, bit in enumerate(mask) if bit == "1"]
        for mask in OverlapRule().masks
    ]
    return [
        start
        for start in matches
        if any(all(start + offset in matches for offset in mask) for mask in offsets)
    ]


def brute_force_overlaps(docs, items) -> set[tuple[int, int]]:
    def tokenize(text):
        return regex.findall(r"[\p{L}\p{M}\p{N}]+", text.lower())

    inverted_index = defaultdict(list)
    min_matches = {}
    overlaps = set()
    for item_id, text in items:
        min_matches[item_id] = min(13, max(math.ceil(len(tokenize(text)) * 4 / 5), 8))
        for item_pos, word in enumerate(tokenize(text)):
            inverted_index[word].append((item_id, item_pos))
    for doc_id, text in docs:
        diagonals = defaultdict(list)
        for doc_pos, word in enumerate(tokenize(text)):
            for item_id, item_pos in inverted_index.get(word, ()):
                diagonals[item_id, doc_pos - item_pos].append(doc_pos)
        for (item_id, _), matches in diagonals.items():
            if len(matches) >= min_matches[item_id] and any(
                sum(start <= doc_pos < start + 20 for doc_pos in matches)
                >= min_matches[item_id]
                for seed_pos in find_seed_positions(set(matches))
                for start in range(seed_pos - 14, seed_pos + 1)
            ):
                overlaps.add((doc_id, item_id))
    return overlaps


def test_masks_tolerate_any_three_substitutions_among_13_matching_words():
    assert all(
        find_seed_positions(set(matches)) for matches in combinations(range(16), 13)
    )


def test_detects_overlap_with_up_to_every_third_word_replaced(spark):
    docs_df = documents(
        spark,
        [
            (step, replace_words(BENCHMARK_ITEM, range(0, 40, step)))
            for step in range(2, 9)
        ],
    )
    overlaps_df = find_benchmark_overlaps(
        docs_df, benchmark(spark, [(1, BENCHMARK_ITEM)])
    )
    assert sorted(row.doc_id for row in overlaps_df.collect()) == [3, 4, 5, 6, 7, 8]


def test_contamination_flags_match_brute_force_on_small_corpus(spark, small_tables):
    docs = [
        (row["doc_id"], row["text"])
        for row in read_parquet_rows(small_tables, "documents")
    ]
    items = [
        (row["item_id"], row["text"])
        for row in read_parquet_rows(small_tables, "benchmark")
    ]
    expected = Counter(doc_id for doc_id, _ in brute_force_overlaps(docs, items))
    result_df = queries.benchmark_contamination(spark, small_tables).select(
        "doc_id", "contaminated", "n_items"
    )
    assert expected
    assert_same_rows(
        result_df.collect(),
        [(doc_id, doc_id in expected, expected[doc_id]) for doc_id, _ in docs],
    )


@pytest.mark.usefixtures("like_a_large_cluster")
def test_edited_excerpts_match_brute_force_with_saturated_bloom_filter(
    spark, monkeypatch
):
    monkeypatch.setattr(bloom, "MAX_CELLS", 1)
    rng = random.Random(0)
    items = [
        (item_id, generate_text(length, item_id))
        for item_id, length in enumerate((8, 11, 14, 15, 16, 30, 50))
    ]
    docs = []
    for doc_id in range(300):
        excerpt = rng.choice(items)[1].split()[rng.choice((0, 0, 1, 5)) :][:24]
        passage = replace_words(
            " ".join(excerpt),
            rng.sample(range(len(excerpt)), rng.randint(0, len(excerpt) // 3)),
        )
        prefix, suffix = (
            generate_text(rng.randint(0, 9), (doc_id, side)) for side in "ab"
        )
        docs.append((doc_id, f"{prefix} {passage} {suffix}"))
    expected = brute_force_overlaps(docs, items)
    overlaps_df = find_benchmark_overlaps(
        documents(spark, docs), benchmark(spark, items)
    )
    assert 50 < len(expected) < 250
    assert_same_rows(overlaps_df.select("doc_id", "item_id").collect(), expected)


EDGE_CASE_DOCS = [
    (1, None),
    (2, ""),
    (
        3,
        generate_text(100_000, "long")
        + " "
        + replace_words(BENCHMARK_ITEM, range(4, 39, 5)).upper().replace(" ", ",\n"),
    ),
    (4, BENCHMARK_ITEM),
    (4, BENCHMARK_ITEM),
    (4, "another text under the same id"),
    (None, f"first {BENCHMARK_ITEM}"),
    (None, "far too short"),
]
EDGE_CASE_ITEMS = [
    (7, BENCHMARK_ITEM),
    (7, BENCHMARK_ITEM),
    (8, None),
    (9, ""),
    (None, "far too short"),
]


def test_flags_edge_case_rows_with_overlap_spans(spark):
    flagged_df = flag_contaminated(
        with_conflicting_columns(documents(spark, EDGE_CASE_DOCS)),
        benchmark(spark, EDGE_CASE_ITEMS),
    )
    assert_same_rows(
        [
            (row.doc_id, row.contaminated, [tuple(overlap) for overlap in row.overlaps])
            for row in flagged_df.collect()
        ],
        [
            *[(1, False, []), (2, False, []), (4, False, []), (None, False, [])],
            (3, True, [(7, 100_000, 100_040, 17)]),
            *[(4, True, [(7, 0, 40, 20)])] * 2,
            (None, True, [(7, 1, 41, 20)]),
        ],
    )
    assert_conflicting_columns_preserved(flagged_df)


def test_drops_only_contaminated_rows(spark):
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_DOCS))
    result_df = drop_contaminated(docs_df, benchmark(spark, EDGE_CASE_ITEMS))
    assert result_df.columns == docs_df.columns
    assert_same_rows(
        result_df.select("doc_id", "text").collect(),
        [EDGE_CASE_DOCS[i] for i in (0, 1, 5, 7)],
    )


@pytest.mark.usefixtures("like_a_large_cluster")
@pytest.mark.parametrize("cells", [1, bloom.MAX_CELLS])
def test_drops_only_contaminated_rows_without_broadcast_join(spark, monkeypatch, cells):
    monkeypatch.setattr(bloom, "MAX_CELLS", cells)
    clean_rows = [(doc_id, generate_text(9, doc_id)) for doc_id in range(100, 200)]
    contaminated_rows = [
        (doc_id, f"{doc_id} {BENCHMARK_ITEM}") for doc_id in range(200, 300)
    ] + [(4, BENCHMARK_ITEM)] * 100
    docs_df = with_conflicting_columns(
        documents(spark, [*EDGE_CASE_DOCS, *clean_rows, *contaminated_rows])
    )
    result_df = drop_contaminated(docs_df, benchmark(spark, EDGE_CASE_ITEMS))
    assert result_df.columns == docs_df.columns
    assert_same_rows(
        result_df.select("doc_id", "text").collect(),
        [*(EDGE_CASE_DOCS[i] for i in (0, 1, 5, 7)), *clean_rows],
    )


def test_handles_empty_tables(spark):
    assert (
        drop_contaminated(
            documents(spark, [(1, BENCHMARK_ITEM)]), benchmark(spark, [])
        ).count()
        == 1
    )
    assert (
        flag_contaminated(
            documents(spark, []), benchmark(spark, EDGE_CASE_ITEMS)
        ).count()
        == 0
    )
