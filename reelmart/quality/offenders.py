"""Find the rows that violate the warehouse checks, so that they can be repaired."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.operators.dimensions import build_month_key_lookup
from reelmart.operators.skew import skew_join
from reelmart.quality import checks
from reelmart.quality.counts import Rows
from reelmart.schemas import DIM_CPI, DIM_DATE, DIM_MOVIE, FACTS, Table
from reelmart.sources.tables import TableSource


def failing_rows(star: TableSource) -> DataFrame:
    """Return the movies and facts that violate the warehouse checks, one row per check and violating row."""
    dim_movie = star.read(DIM_MOVIE)
    duplicate_ids = (
        dim_movie.groupBy("movie_id")
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    movies = skew_join(dim_movie, duplicate_ids, "movie_id", "left", spread="movie_key")
    id_lookup = dim_movie.select("movie_key", "movie_id")
    facts = skew_join(
        star.read(FACTS), id_lookup, "movie_key", "left", spread="fact_key"
    )
    movie_violations = _find_violations(
        movies, DIM_MOVIE, {checks.UNIQUE_MOVIE_IDS.name: "copies > 1"}
    )
    fact_violations = _find_violations(
        facts, FACTS, {checks.NO_ORPHANED_FACTS.name: "movie_id IS NULL"}
    )
    return movie_violations.union(fact_violations)


def _find_violations(
    df: DataFrame, table: Table, post_join_conditions: Mapping[str, str]
) -> DataFrame:
    """Evaluate each row against all zero-count checks on its table in one pass.

    ``post_join_conditions`` maps check names to SQL conditions for the checks that depend on joined columns.
    """
    violations = []
    for check in checks.WAREHOUSE_CHECKS:
        if check.count.table is table and isinstance(check.rule, checks.ZeroCountRule):
            condition = (
                check.count.condition
                if isinstance(check.count, Rows)
                else post_join_conditions[check.name]
            )
            violation = F.struct(
                F.lit(check.name).alias("check_name"),
                F.lit(check.rule.severity).alias("severity"),
            )
            violations.append(F.when(F.expr(condition), violation))
    row_key = F.col(table.columns[0]).alias("row_key")
    return (
        df.withColumn("objection", F.explode(F.array(*violations)))
        .filter("objection IS NOT NULL")
        .select(
            "objection.check_name",
            row_key,
            "movie_key",
            "movie_id",
            "objection.severity",
        )
    )


def cpi_gaps(star: TableSource) -> DataFrame:
    """Summarize facts with a date but no CPI key by month, including any key now available to backfill them."""
    gaps = (
        star.read(FACTS)
        .filter(checks.CPI_COVERAGE.count.condition)
        .groupBy("date_key")
        .agg(
            F.count("*").alias("fact_count"),
            F.count_distinct("movie_key").alias("movie_count"),
            F.sum("revenue_usd").alias("revenue_usd"),
        )
    )
    dim_date = star.read(DIM_DATE)
    cpi_keys = build_month_key_lookup(dim_date, star.read(DIM_CPI)).selectExpr(
        "year_month", "cpi_key AS found_cpi_key"
    )
    return gaps.join(dim_date.join(cpi_keys, "year_month"), "date_key", "left").select(
        "date_key",
        "year_month",
        "fact_count",
        "movie_count",
        "revenue_usd",
        "found_cpi_key",
    )
