"""Data quality checks. Each has a name, a count, and a rule that maps the count to a status."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.quality.counts import Count, Orphans, Duplicates, Rows, compute_counts
from reelmart.schemas import DIM_MOVIE, FACTS, RAW_MOVIES, RAW_RATINGS
from reelmart.sources.tables import TableSource

PASS, WARN, FAIL = "PASS", "WARN", "FAIL"
PASSED, FAILED = "PASSED", "FAILED"
MIN_ROWS = 1000


@dataclass(frozen=True)
class MinCountRule:
    """Rule that passes when the count is at least ``minimum``."""

    minimum: int
    severity: str = FAIL

    def __call__(self, count: Column) -> Column:
        return F.when(count >= self.minimum, PASS).otherwise(self.severity)


@dataclass(frozen=True)
class ZeroCountRule:
    """Rule that passes when the count is 0."""

    severity: str = FAIL

    def __call__(self, count: Column) -> Column:
        return F.when(count == 0, PASS).otherwise(self.severity)


@dataclass(frozen=True)
class Check:
    """A data quality check. ``unit`` is the text that follows the count in the result's ``details``."""

    name: str
    count: Count
    rule: Callable[[Column], Column] = ZeroCountRule()
    unit: str = "rows"


# Run after every load. The names and units appear in the validation log and on the dashboard.
MIN_MOVIE_COUNT = Check(
    "row_count_min_threshold",
    Rows(DIM_MOVIE),
    MinCountRule(MIN_ROWS),
    unit="movies loaded",
)
NO_BLANK_TITLES = Check(
    "no_null_movie_titles",
    Rows(DIM_MOVIE, "nvl(title, '') = ''"),
    unit="rows with null/blank title",
)
NO_ORPHANED_FACTS = Check(
    "fact_referential_integrity",
    Orphans(FACTS, "movie_key", DIM_MOVIE),
    unit="orphaned fact rows",
)
NO_NEGATIVE_REVENUE = Check(
    "revenue_non_negative", Rows(FACTS, "revenue_usd < 0"), unit="negative revenue rows"
)
RATINGS_IN_BOUNDS = Check(
    "rating_within_bounds",
    Rows(FACTS, "avg_rating < 0 OR avg_rating > 5"),
    unit="ratings outside [0,5]",
)
CPI_COVERAGE = Check(
    "cpi_coverage",
    Rows(FACTS, "date_key IS NOT NULL AND cpi_key IS NULL"),
    ZeroCountRule(WARN),
    unit="fact rows missing a CPI match",
)
UNIQUE_MOVIE_IDS = Check(
    "duplicate_movie_ids", Duplicates(DIM_MOVIE, "movie_id"), unit="duplicate movie_ids"
)

WAREHOUSE_CHECKS = (
    MIN_MOVIE_COUNT,
    NO_BLANK_TITLES,
    NO_ORPHANED_FACTS,
    NO_NEGATIVE_REVENUE,
    RATINGS_IN_BOUNDS,
    CPI_COVERAGE,
    UNIQUE_MOVIE_IDS,
)

# Run on deliveries, before anything is loaded.
DELIVERY_CHECKS = (
    Check("ratings_present", Rows(RAW_RATINGS), MinCountRule(MIN_ROWS)),
    Check(
        "rating_ids_filled", Rows(RAW_RATINGS, "movie_id IS NULL OR user_id IS NULL")
    ),
    Check(
        "rating_on_scale",
        Rows(
            RAW_RATINGS,
            "rating NOT BETWEEN 0.5 AND 5 OR rating * 2 <> rint(rating * 2)",
        ),
    ),
    Check(
        "rating_movie_known",
        Orphans(RAW_RATINGS, "movie_id", RAW_MOVIES),
        ZeroCountRule(WARN),
    ),
    Check(
        "movie_ids_unique",
        Duplicates(RAW_MOVIES, "movie_id"),
        ZeroCountRule(WARN),
        unit="ids",
    ),
    Check("movie_money_non_negative", Rows(RAW_MOVIES, "budget < 0 OR revenue < 0")),
)


def overall(any_failed: Column) -> Column:
    """Return the overall status of a run. Warnings do not fail it."""
    return F.when(any_failed, FAILED).otherwise(PASSED)


def run_checks(tables: TableSource, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check: check_no (1-based, in input order), check_name, n, status, details and overall."""
    if not checks:
        raise ValueError("There are no checks to run")
    checks_by_column = {f"n{index}": check for index, check in enumerate(checks)}
    result_schema = (
        "struct<check_name: string, n: bigint, status: string, unit: string>"
    )
    results = [
        F.struct(
            F.lit(check.name), column, check.rule(F.col(column)), F.lit(check.unit)
        ).cast(result_schema)
        for column, check in checks_by_column.items()
    ]
    return (
        compute_counts(
            tables, {column: check.count for column, check in checks_by_column.items()}
        )
        .select(F.array(*results).alias("results"))
        .withColumn("overall", overall(F.array_contains("results.status", FAIL)))
        .selectExpr("posexplode(results) AS (place, result)", "overall")
        .selectExpr(
            "place + 1 AS check_no",
            "result.check_name",
            "result.n",
            "result.status",
            "concat_ws(' ', result.n, result.unit) AS details",
            "overall",
        )
    )
