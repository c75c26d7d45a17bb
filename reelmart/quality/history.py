"""Warehouse health over time: validation outcomes, drift between batches, and changed rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.operators.ordering import (
    with_group_start,
    with_global_row_number,
    with_group_row_number,
)
from reelmart.operators.skew import skew_join
from reelmart.quality.checks import FAIL, FAILED, PASS, WARN, overall
from reelmart.schemas import MONEY_TOTAL, Table
from reelmart.scratch import materialize
from reelmart.sources.tables import TableSource


def summarize_validation_runs(validation_log: DataFrame) -> DataFrame:
    """Return each logged run's outcome, attempt number and consecutive failure count as of that run."""
    runs = validation_log.groupBy("batch_id", "run_timestamp").agg(
        *[
            F.count_if(F.col("status") == status).alias(f"{status.lower()}_count")
            for status in (PASS, WARN, FAIL)
        ]
    )
    runs = runs.withColumn("overall", overall(F.col("fail_count") > 0))
    runs = with_group_row_number(runs, ["batch_id"], ["run_timestamp"], "attempt")
    runs = with_global_row_number(runs, ["run_timestamp", "batch_id"], "run_no")
    # Gaps and islands: the difference between the two row numbers is constant within a streak, so it identifies it.
    runs = with_global_row_number(runs, ["overall", "run_no"], "no_by_outcome")
    runs = runs.withColumn("streak", F.col("run_no") - F.col("no_by_outcome"))
    return with_group_start(
        runs, ["overall", "streak"], "run_no", "streak_start"
    ).selectExpr(
        "batch_id",
        "CAST(attempt AS int) AS attempt",
        "run_timestamp",
        "pass_count",
        "warn_count",
        "fail_count",
        "overall",
        f"CAST(if(overall = '{FAILED}', run_no - streak_start + 1, 0) AS int) AS failed_in_a_row",
    )


def batch_drift(facts: DataFrame) -> DataFrame:
    """For each batch except the first, count the movies added, dropped and changed since the previous batch.

    Each fact is replicated to every comparison involving its batch, so a single aggregation both selects a
    movie's latest fact in each batch and pairs the two.
    """
    batches = facts.groupBy("load_batch_id").agg(
        F.max("loaded_at").alias("finished_at")
    )
    batches = with_global_row_number(batches, ["finished_at", "load_batch_id"])
    predecessors = batches.selectExpr(
        "load_batch_id AS earlier", "position + 1 AS position"
    )
    comparisons = materialize(
        batches.selectExpr("load_batch_id AS later", "position").join(
            predecessors, "position"
        )
    )
    comparison_sides = comparisons.withColumn(
        "load_batch_id", F.explode(F.array("earlier", "later"))
    ).selectExpr("load_batch_id", "position", "load_batch_id = later AS is_later")

    def build_batch_aggs(prefix: str, in_batch: Column) -> list[Column]:
        key = F.when(in_batch, F.col("fact_key"))
        return [
            F.bool_or(in_batch).alias(f"in_{prefix}"),
            F.max_by("revenue_usd", key).alias(f"{prefix}_revenue"),
            F.max_by("avg_rating", key).alias(f"{prefix}_rating"),
        ]

    fact_pairs = (
        skew_join(facts, comparison_sides, "load_batch_id", spread="fact_key")
        .groupBy("position", "movie_key")
        .agg(
            *build_batch_aggs("new", F.col("is_later")),
            *build_batch_aggs("old", ~F.col("is_later")),
        )
    )
    changes = fact_pairs.groupBy("position").agg(
        F.expr("count_if(NOT in_old) AS added"),
        F.expr("count_if(NOT in_new) AS dropped"),
        F.expr(
            "count_if(in_old AND in_new AND NOT old_revenue <=> new_revenue) AS revenue_changed"
        ),
        F.expr(
            "count_if(in_old AND in_new AND NOT old_rating <=> new_rating) AS rating_changed"
        ),
        F.expr("sum(nvl(new_revenue, 0) - nvl(old_revenue, 0))")
        .cast(MONEY_TOTAL)
        .alias("revenue_delta"),
    )
    batch_pairs = comparisons.withColumnsRenamed(
        {"later": "load_batch_id", "earlier": "previous_batch_id"}
    )
    return batch_pairs.join(changes, "position").drop("position")


def changed_rows(
    before: TableSource, after: TableSource, tables: Sequence[Table]
) -> DataFrame:
    """Return each table's row_count after a change and the number of rows present in only one of the two snapshots."""

    def diff_table(table: Table) -> DataFrame:
        old = before.read(table).selectExpr("*", "0 AS is_new")
        new = after.read(table).selectExpr("*", "1")
        counts = (
            old.union(new)
            .groupBy(*table.columns)
            .agg(F.sum("is_new").alias("new"), F.count("*").alias("both"))
        )
        return counts.agg(
            F.lit(table.name).alias("table_name"),
            F.expr("nvl(sum(new), 0) AS row_count"),
            F.expr("nvl(sum(abs(2 * new - both)), 0) AS changed_rows"),
        )

    return reduce(DataFrame.union, map(diff_table, tables))
