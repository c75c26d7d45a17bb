"""Test that intermediate results use shared storage and recomputation after executor loss is deterministic."""

from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from reelmart import scratch
from reelmart.operators.ordering import with_global_row_number
from reelmart.operators.skew import skew_join
from tests.support import collect_sorted_rows


def simulate_executor_loss(spark) -> None:
    """Unregister the executor's shuffle map outputs, as Spark does when an executor is lost."""
    spark_env = spark.sparkContext._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


@pytest.mark.usefixtures("like_a_large_cluster")
@pytest.mark.parametrize(
    "freeze",
    [
        scratch.materialize,
        scratch.checkpoint,
        lambda df: with_global_row_number(df, ["id"]),
    ],
)
def test_materialized_rows_survive_executor_loss(spark, freeze):
    # Unlike Spark's built-in uuid(), this returns a new value each time a row is recomputed.
    random_uuid = F.reflect(F.lit("java.util.UUID"), F.lit("randomUUID"))
    df = spark.range(600).withColumns(
        {"key": F.greatest("id", F.lit(200)), "token": random_uuid}
    )
    joined_df = skew_join(freeze(df), spark.range(600).toDF("key"), "key", spread="id")
    before = collect_sorted_rows(joined_df)
    simulate_executor_loss(spark)
    assert len(before) == 600 and collect_sorted_rows(joined_df) == before


def test_intermediate_tables_are_written_to_shared_scratch_dir(spark):
    files = scratch.materialize(spark.range(3)).inputFiles()
    assert files and all(
        scratch.get_scratch_root(spark).removeprefix("file:") in path for path in files
    )


def test_cluster_does_not_fall_back_to_local_scratch_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=scratch.CHECKPOINT_DIR):
        scratch.get_scratch_root(SimpleNamespace(sparkContext=spark_context, conf={}))
