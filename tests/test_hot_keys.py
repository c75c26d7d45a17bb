"""Test that skew-aware operators match their built-in equivalents and produce balanced partitions."""

import pytest
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.operators import bloom, ordering
from reelmart.operators.ratings import join_movies
from reelmart.operators.skew import HotKeySketch, salted_join, skew_join
from reelmart.quality.genres import find_spelling_variants
from reelmart.session import sql_settings
from tests.support import assert_same_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("like_a_large_cluster")

MANY_PARTITIONS_CONF = {"spark.sql.shuffle.partitions": "24"}


@pytest.fixture
def rows(spark) -> DataFrame:
    """Return skewed rows: a third have key 7 and a third have a null key. Values also contain duplicates."""
    return spark.range(6000, numPartitions=5).selectExpr(
        "id",
        "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN id % 1000 END AS key",
        "double(if(id % 2 = 0, 1, id)) AS value",
    )


@pytest.fixture
def table(spark) -> DataFrame:
    """Return a lookup table covering half of the keys with two rows each, plus rows with a null key."""
    return spark.range(1000).selectExpr("nullif(id div 2, 0) AS key", "id AS payload")


def get_max_partition_fraction(df: DataFrame) -> float:
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_builtin_join(rows, table, how):
    assert collect_sorted_rows(
        skew_join(rows, table, "key", how, spread="id")
    ) == collect_sorted_rows(rows.join(table, "key", how))


def test_skew_join_supports_integer_keys_of_different_widths(rows, table):
    int_key_df = table.withColumn("key", F.col("key").cast("int"))
    assert collect_sorted_rows(
        skew_join(rows, int_key_df, "key", spread="id")
    ) == collect_sorted_rows(rows.join(int_key_df, "key"))


def test_skew_join_rejects_join_types_incompatible_with_salting(rows, table):
    with pytest.raises(ValueError, match="full"):
        skew_join(rows, table, "key", "full", spread="id")


@pytest.mark.parametrize("threshold", ["-1", "10m"])
@pytest.mark.parametrize(
    "own_type, other_type", [("string COLLATE UNICODE_CI",) * 2, ("string", "int")]
)
def test_skew_join_rejects_hash_incompatible_keys_regardless_of_broadcast_threshold(
    spark, rows, table, threshold, own_type, other_type
):
    join_inputs = rows.selectExpr("id", f"CAST(key AS {own_type})"), table.selectExpr(
        f"CAST(key AS {other_type})"
    )
    with sql_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
    ), pytest.raises(TypeError):
        skew_join(*join_inputs, "key", spread="id")


@pytest.mark.parametrize("threshold", ["-1", "10m"])
def test_finds_all_spelling_variants_with_collated_key(spark, threshold):
    genres = [
        (movie_id, f"Film Noir{group}") for group in range(10) for movie_id in range(5)
    ]
    genres += [
        (9, f"film{sep}noir{group}")
        for group in range(10)
        for sep in (" ", "  ", "\t", "\N{NO-BREAK SPACE}")
    ]
    conf = {
        "spark.sql.autoBroadcastJoinThreshold": threshold,
        "spark.sql.shuffle.partitions": "200",
    }
    with sql_settings(spark, conf):
        assert (
            find_spelling_variants(
                spark.createDataFrame(genres, "movie_id long, genre_name string")
            ).count()
            == 40
        )


def test_salted_join_matches_builtin_join_and_distributes_hot_key(spark, rows, table):
    with sql_settings(spark, MANY_PARTITIONS_CONF):
        joined_df = salted_join(rows, table, "key", spread="id")
        assert collect_sorted_rows(joined_df) == collect_sorted_rows(
            rows.join(table, "key")
        )
        assert (
            get_max_partition_fraction(joined_df)
            < 0.2
            < get_max_partition_fraction(rows.join(table, "key")) / 3
        )


def test_skew_join_distributes_hot_and_null_keys(spark, rows, table):
    with sql_settings(spark, MANY_PARTITIONS_CONF):
        assert get_max_partition_fraction(rows.join(table, "key", "left")) > 1 / 3
        assert (
            get_max_partition_fraction(
                skew_join(rows, table, "key", "left", spread="id")
            )
            < 0.1
        )


def test_skew_join_tolerates_stale_sketch_but_rejects_sketch_of_different_key(
    rows, table
):
    stale_sketch = HotKeySketch(rows.withColumn("key", F.col("key") + 1), "key")
    assert collect_sorted_rows(
        skew_join(rows, table, "key", spread="id", sketch=stale_sketch)
    ) == collect_sorted_rows(rows.join(table, "key"))
    with pytest.raises(ValueError, match="sketch"):
        skew_join(rows, table, "key", spread="id", sketch=HotKeySketch(rows, "id"))


@pytest.mark.parametrize("key_type", ["long", "int"])
@pytest.mark.parametrize("cells", [1, bloom.MAX_CELLS])
def test_bloom_anti_join_matches_builtin_anti_join(
    rows, table, monkeypatch, cells, key_type
):
    monkeypatch.setattr(bloom, "MAX_CELLS", cells)
    right_df = table.withColumn("key", F.col("key").cast(key_type))
    assert collect_sorted_rows(
        bloom.bloom_anti_join(rows, right_df, "key")
    ) == collect_sorted_rows(rows.join(right_df, "key", "left_anti"))


def test_bloom_anti_join_shuffles_only_matches_and_few_false_positives(
    spark, monkeypatch
):
    shuffled_counts = []

    def skew_join_spy(candidates_df, *args, **kwargs):
        shuffled_counts.append(candidates_df.count())
        return skew_join(candidates_df, *args, **kwargs)

    monkeypatch.setattr(bloom, "skew_join", skew_join_spy)
    assert (
        bloom.bloom_anti_join(
            spark.range(100_000), spark.range(0, 100_000, 100), "id"
        ).count()
        == 99_000
    )
    assert 1000 <= sum(shuffled_counts) < 1100


def test_join_movies_distributes_duplicate_votes(spark):
    votes_df = spark.range(6000, numPartitions=48).selectExpr(
        "if(id % 3 = 0, 7L, id) AS movie_id", "1L AS user_id"
    )
    with sql_settings(spark, MANY_PARTITIONS_CONF):
        assert (
            get_max_partition_fraction(
                join_movies(votes_df, spark.range(6000).toDF("movie_id"))
            )
            < 0.1
        )


def test_global_row_numbers_are_consecutive_ordered_and_evenly_partitioned(spark, rows):
    order_by = [F.desc("value"), "id"]
    with sql_settings(spark, MANY_PARTITIONS_CONF):
        numbered_df = ordering.with_global_row_number(rows, order_by)
        assert get_max_partition_fraction(numbered_df) < 0.1
    expected = sorted(rows.collect(), key=lambda row: (-row.value, row.id))
    assert collect_sorted_rows(numbered_df.select("position", "id")) == [
        (row_number, row.id) for row_number, row in enumerate(expected, start=1)
    ]


def test_group_row_number_matches_window_row_number(rows, monkeypatch):
    monkeypatch.setattr(ordering, "ROWS_PER_BLOCK", 100)
    non_null_df = rows.dropna()
    expected_df = non_null_df.withColumn(
        "place", F.row_number().over(Window.partitionBy("key").orderBy("value", "id"))
    )
    assert collect_sorted_rows(
        ordering.with_group_row_number(non_null_df, ["key"], ["value", "id"], "place")
    ) == collect_sorted_rows(expected_df)


def test_medians_are_exact(rows):
    non_null_df = rows.dropna()
    expected_df = non_null_df.groupBy("key").agg(F.median("value"))
    assert_same_rows(
        ordering.compute_exact_medians(
            non_null_df, ["key"], "value", "id", "median"
        ).collect(),
        expected_df.collect(),
    )
