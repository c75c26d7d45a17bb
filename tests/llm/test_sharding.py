import math
import zlib
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from reelmart.llm import queries
from reelmart.llm.sharding import assign_shards, stored_size, write_shards
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    documents,
    get_physical_plan,
    generate_text,
    read_parquet_rows,
    table,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def collect_by_shard(sharded_df) -> dict[int, list]:
    """Collect rows grouped by shard, asserting that each shard's slots are contiguous from 0."""
    shards = defaultdict(list)
    for row in sharded_df.collect():
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in rows) == list(range(len(rows)))
        for rows in shards.values()
    )
    return shards


def test_sample_corpus_shards_are_size_balanced_and_colocate_duplicates(
    spark, sample_tables
):
    texts = {
        row["doc_id"]: row["text"].encode()
        for row in read_parquet_rows(sample_tables, "documents")
    }
    sharded_df = queries.document_shards(spark, sample_tables)
    shards = collect_by_shard(sharded_df)
    rows = [row for shard_rows in shards.values() for row in shard_rows]
    assert sorted(shards) == list(range(8))
    assert sorted(row[:3] for row in rows) == [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in texts.items()
    ]
    for shard_rows in shards.values():
        assert sum(row.size for row in shard_rows) == pytest.approx(
            sum(row.size for row in rows) / 8, rel=0.05
        )
    assert len({(texts[row.doc_id], row.shard) for row in rows}) == len(
        set(texts.values())
    )
    assert "Python" not in get_physical_plan(sharded_df)


def test_splits_nodes_at_weighted_median_of_widest_dimension(spark):
    # After the split on x, the small rows still have their widest range in x and the large rows in y.
    small_rows = [(x, float(x), 0.0, 1) for x in range(8)]
    large_rows = [(10 + y, 9.0, float(y), 2) for y in range(4)]
    points_df = table(
        spark, small_rows + large_rows, "doc_id long, x double, y double, bytes long"
    )
    shards = collect_by_shard(
        assign_shards(points_df, ["x", "y"], target_bytes=4, size=F.col("bytes"))
    )
    doc_ids_by_shard = {
        shard: sorted(row.doc_id for row in rows) for shard, rows in shards.items()
    }
    assert doc_ids_by_shard == {
        0: [0, 1, 2, 3],
        1: [4, 5, 6, 7],
        2: [10, 11],
        3: [12, 13],
    }


@pytest.mark.usefixtures("like_a_large_cluster")
def test_splits_oversized_group_regardless_of_input_partitioning(spark):
    docs_df = documents(
        spark,
        [
            (n, generate_text(9, n if n % 2 else "copy"), "en", "hot")
            for n in range(900)
        ],
    )

    def shard_documents(df):
        return assign_shards(
            df, ["lang", "source", stored_size("text")], shards=5, group="text"
        )

    sizes = [
        sum(len(row.text) + 1 for row in rows)
        for rows in collect_by_shard(shard_documents(docs_df)).values()
    ]
    assert len(sizes) == 5 and max(sizes) < 1.25 * min(sizes)
    assert collect_sorted_rows(
        shard_documents(docs_df.repartition(7))
    ) == collect_sorted_rows(shard_documents(docs_df))


@pytest.mark.parametrize("group", [None, "text"])
def test_assigns_slots_to_all_edge_case_rows(spark, group):
    rows = [
        (1, None, math.nan),
        (2, "", math.inf),
        (None, None, None),
        (4, generate_text(50_000, 0), -1e308),
    ]
    rows += [(3, "é", 1e308)] * 3
    docs_df = with_conflicting_columns(
        table(spark, rows, "doc_id long, text string, x double, lang string")
    )
    sharded_df = assign_shards(
        docs_df.withColumn("slot", F.lit("replaced")),
        ["x", "lang"],
        shards=8,
        group=group,
    )
    shards = collect_by_shard(sharded_df)
    assert sum(map(len, shards.values())) == len(rows) and set(shards) <= set(range(8))
    assert (
        len(
            {
                row.shard
                for shard_rows in shards.values()
                for row in shard_rows
                if row.doc_id == 3
            }
        )
        == 1
    )
    assert_conflicting_columns_preserved(sharded_df)


def test_handles_empty_input_and_single_shard(spark):
    assert assign_shards(documents(spark, []), ["lang"], target_bytes=100).isEmpty()
    assert list(
        collect_by_shard(
            assign_shards(documents(spark, [(1, "a"), (2, "b")]), ["lang"], shards=1)
        )
    ) == [0]


def test_writes_all_documents_in_slot_order(spark, tmp_path):
    rows = [(n, generate_text(n % 9, n)) for n in range(200)]
    write_shards(
        assign_shards(documents(spark, rows), [stored_size("text")], shards=2),
        str(tmp_path / "shards"),
    )
    shards = [
        [
            row
            for file in sorted(shard_dir.glob("*.parquet"))
            for row in pq.read_table(file).to_pylist()
        ]
        for shard_dir in (tmp_path / "shards").glob("shard=*")
    ]
    assert [
        [row["slot"] for row in shard_rows] == list(range(len(shard_rows)))
        for shard_rows in shards
    ] == [True, True]
    assert (
        sorted(
            (row["doc_id"], row["text"]) for shard_rows in shards for row in shard_rows
        )
        == rows
    )
