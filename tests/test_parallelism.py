import threading

import pytest

from reelmart.concurrency import ensure_min_parallelism, run_concurrently
from reelmart.session import (
    ROWS_PER_PARTITION,
    SHUFFLE_PARTITIONS,
    can_broadcast,
    choose_num_partitions,
    sql_settings,
)


def test_actions_run_concurrently_and_return_results_in_order(spark):
    both_started = threading.Barrier(2, timeout=30)

    def count_rows(num_rows: int) -> int:
        both_started.wait()
        return spark.range(num_rows).count()

    assert run_concurrently(spark, lambda: count_rows(5), lambda: count_rows(3)) == [
        5,
        3,
    ]


def test_error_is_raised_only_after_other_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(5).count())
        )
    assert counts == [5]


def test_scan_is_repartitioned_only_below_default_parallelism(spark):
    num_cores = spark.sparkContext.defaultParallelism
    assert (
        ensure_min_parallelism(spark.range(100, numPartitions=1)).rdd.getNumPartitions()
        == num_cores
    )
    partitioned_df = spark.range(100, numPartitions=num_cores)
    assert ensure_min_parallelism(partitioned_df) is partitioned_df


def test_partition_count_scales_with_rows_up_to_shuffle_partitions(spark):
    with sql_settings(spark, {SHUFFLE_PARTITIONS: "5000"}):
        partition_counts = [
            choose_num_partitions(spark, n * ROWS_PER_PARTITION)
            for n in (0, 1000, 9000)
        ]
    assert partition_counts == [spark.sparkContext.defaultParallelism, 1000, 5000]


def test_can_broadcast_respects_auto_broadcast_threshold(spark):
    assert can_broadcast(spark.range(1000)) and not can_broadcast(spark.range(10**9))
    with sql_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert not can_broadcast(spark.range(1000))
