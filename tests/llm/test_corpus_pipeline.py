from collections import Counter

import pytest

import corpus_pipeline
from reelmart.scratch import materialize
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    replace_words,
    read_parquet_rows,
    with_conflicting_columns,
)


def test_each_stage_processes_previous_stage_output(spark, small_tables):
    benchmark_text = read_parquet_rows(small_tables, "benchmark")[0]["text"]
    retained_ids = {
        row.doc_id for row in corpus_pipeline.run(spark, small_tables).collect()
    }
    retained_docs = [
        row
        for row in read_parquet_rows(small_tables, "documents")
        if row["doc_id"] in retained_ids
    ]
    clean_rows = [
        (row["doc_id"], row["text"], row["lang"], row["source"])
        for row in retained_docs
    ]
    longest_row = max(clean_rows, key=lambda row: len(row[1]))
    unlabelled_row = clean_rows[0][:2]
    bad_rows = [
        *[(1000, None), (1001, ""), (None, "123 ...")],
        *[
            longest_row,
            (1002, longest_row[1]),
            (1003, replace_words(longest_row[1], [5, 50])),
        ],
        (1004, f"Of the {benchmark_text}", "en", "src0"),
    ]
    docs_df = with_conflicting_columns(
        documents(spark, [unlabelled_row, *clean_rows[1:], *bad_rows])
    )
    input_columns = docs_df.columns
    id_counts = [Counter(row.doc_id for row in docs_df.collect())]
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = materialize(stage(spark, docs_df, small_tables))
        id_counts.append(Counter(row.doc_id for row in docs_df.collect()))

    initial, identified, deduplicated, decontaminated, mixed, sharded = id_counts
    assert set(initial - identified) == {1000, 1001, None}
    assert set(identified - deduplicated) == {longest_row[0], 1002, 1003}
    assert set(deduplicated - decontaminated) == {1004}
    assert decontaminated == Counter(retained_ids)
    assert set(mixed) < retained_ids and set(mixed.values()) == {1, 2}
    assert sharded == mixed and {row.shard for row in docs_df.collect()} == set(
        range(8)
    )
    assert docs_df.filter("lang IS NULL").isEmpty()
    assert_conflicting_columns_preserved(docs_df)


@pytest.mark.parametrize(
    "rows", [[], [(None, None, None, None)] * 2], ids=["empty", "only nulls"]
)
def test_each_stage_handles_empty_or_all_null_input(spark, small_tables, rows):
    counts = [
        stage(spark, documents(spark, rows), small_tables).count()
        for _, stage in corpus_pipeline.STAGES
    ]
    assert counts == ([0, 1, 2, 0, 2] if rows else [0] * 5)
