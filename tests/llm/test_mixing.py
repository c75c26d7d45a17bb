import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from reelmart.llm import mixing, queries
from reelmart.llm.cuts import Boundary, find_boundaries
from reelmart.llm.mixing import plan_mix, allocate_budget
from reelmart.llm.queries_sql import SOURCE_SIZES
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    get_physical_plan,
    generate_text,
    fetch_sql_rows,
    table,
    with_conflicting_columns,
)
from tests.support import assert_same_rows


def compute_reference_targets(budget: float, weights: dict, caps: dict) -> dict:
    capped = {}
    while True:
        uncapped_weights = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        remaining = budget - sum(capped.values())
        shares = {
            source: remaining * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        if not (
            newly_capped := {
                source: caps[source]
                for source in shares
                if shares[source] > caps[source]
            }
        ):
            return capped | shares
        capped |= newly_capped


def test_sampled_size_per_source_is_within_half_a_document_of_target(
    spark, sample_tables
):
    mix_df = queries.source_mix(spark, sample_tables)
    assert_same_rows(
        mix_df.select("doc_id", "size", "source_size").collect(),
        fetch_sql_rows(sample_tables, SOURCE_SIZES),
    )
    rows_by_source = defaultdict(list)
    for row in mix_df.collect():
        rows_by_source[row.source].append(row)
    sizes = {source: rows[0].source_size for source, rows in rows_by_source.items()}
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted(sizes))}
    targets = compute_reference_targets(
        1.5 * sum(sizes.values()), weights, {s: 2 * size for s, size in sizes.items()}
    )
    for source, rows in rows_by_source.items():
        assert rows[0].target == pytest.approx(targets[source])
        assert (
            abs(sum(row.taken for row in rows) - targets[source])
            <= max(row.size for row in rows) / 2
        )
        assert all(row.taken in (0, row.size, 2 * row.size) for row in rows)


def test_mixes_are_nested_deterministic_and_shuffle_free(spark):
    docs_df = documents(
        spark,
        [
            (n, generate_text(n % 17, n), None, "hot" if n % 3 else f"s{n % 4}")
            for n in range(600)
        ],
    )
    weights = {"hot": 1, "s0": 3, "s1": 1, "s2": 0.5}
    budgets = (0.1, 0.4, 1.3)
    plan = plan_mix(docs_df, weights, budgets, max_repeats=3)
    small, medium, large = (
        Counter(row.doc_id for row in plan.take(docs_df, budget).collect())
        for budget in budgets
    )
    assert small < medium < large
    assert plan.take(docs_df, 1.3).filter("source = 's3'").isEmpty()
    assert plan_mix(docs_df.repartition(7), weights, budgets, max_repeats=3) == plan
    assert not any(
        operator in get_physical_plan(plan.take(docs_df, 0.4))
        for operator in ("Sort", "hashpartitioning", "Python", "Arrow")
    )


def test_redistributes_excess_budget_until_no_source_exceeds_cap():
    assert allocate_budget(Fraction(150), [5, 2, 1], [10, 30, 60], 2) == [20, 60, 70]
    assert allocate_budget(Fraction(900), [1, 1, 0], [10, 0, 5], 2) == [20, 0, 0]


def test_handles_edge_case_rows(spark):
    rows = [
        (1, None, None, "a"),
        (2, "", None, "a"),
        (3, "x y\tz"),
        (3, "x y\tz"),
        (None, generate_text(99_996, 0)),
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    plan = plan_mix(docs_df, {"a": 1, None: 1}, [5], max_repeats=2)
    assert_same_rows(
        plan.with_copies(docs_df, 5)
        .select("doc_id", "size", "source_size", "target", "copies")
        .collect(),
        [
            (1, 0, 0, 0.0, 0),
            (2, 0, 0, 0.0, 0),
            *[(3, 2, 100_000, 2e5, 2)] * 2,
            (None, 99_996, 100_000, 2e5, 2),
        ],
    )
    assert (plan.take(docs_df, 5).columns, plan.take(docs_df, 5).count()) == (
        docs_df.columns,
        6,
    )
    assert_conflicting_columns_preserved(plan.take(docs_df, 5))


def test_empty_input_returns_empty_mix(spark):
    docs_df = documents(spark, [])
    assert plan_mix(docs_df, {}).take(docs_df, 1.0).isEmpty()


def test_rejects_too_many_sources(spark, monkeypatch):
    monkeypatch.setattr(mixing, "MAX_SOURCES", 2)
    with pytest.raises(ValueError, match="sources"):
        plan_mix(documents(spark, [(n, "x", None, str(n)) for n in range(3)]), {})


def test_histogram_boundaries_match_cumulative_weights_in_key_order(spark):
    rng = random.Random(0)
    weights = {
        rng.getrandbits(rng.choice((8, 30, 62))): rng.randint(0, 9) for _ in range(500)
    }
    weights_df = table(
        spark,
        [(0, key, weight) for key, weight in weights.items()],
        "group int, key long, weight long",
    )
    targets = [0, 17, 300.5, sum(weights.values()) - 1]
    *boundaries, out_of_range = find_boundaries(
        weights_df, [Boundary(0, target) for target in [*targets, 10**6]]
    )
    for boundary in boundaries:
        assert boundary.before == sum(
            weight for key, weight in weights.items() if key < boundary.low
        )
        assert (
            boundary.before <= boundary.goal < boundary.before + weights[boundary.low]
        )
    assert out_of_range.cut > max(weights)
