from pathlib import Path

import pytest
from pyspark.sql import functions as F

from reelmart.analytics.views import latest_validation_report
from reelmart.plans.validate import (
    ValidationFailedError,
    validate,
    validate_with_retries,
)
from reelmart.quality.checks import WAREHOUSE_CHECKS, Check, run_checks
from reelmart.quality.counts import Rows
from reelmart.quality.report import LATEST_REPORT, get_report_filename
from reelmart.schemas import DIM_MOVIE, VALIDATION_LOG
from reelmart.sources.tables import ParquetFolder
from tests.deliveries import (
    OLD_TIMESTAMP,
    collect_tables,
    fact,
    make_stored_movie,
    make_warehouse,
)
from tests.support import collect_sorted_rows, write_tables

MOVIES = [make_stored_movie(i, i, title=" ") for i in range(1000)]
VALID_FACTS = [
    fact(1, 1),
    fact(2, 1, revenue_usd="0", avg_rating="5", date_key=1, cpi_key=1),
    fact(3, 2, avg_rating="0"),
]
STORED_LOG = [(40, "earlier", OLD_TIMESTAMP, "cpi_coverage", "PASS", None)]

VIOLATION_CASES = {
    "row_count_min_threshold": (MOVIES[:-1], [], "FAIL", "999 movies loaded"),
    "no_null_movie_titles": (
        [*MOVIES, make_stored_movie(-1, -1, title="")],
        [],
        "FAIL",
        "1 rows with null/blank title",
    ),
    "fact_referential_integrity": (
        MOVIES,
        [fact(8, -1), fact(9, -1)],
        "FAIL",
        "2 orphaned fact rows",
    ),
    "revenue_non_negative": (
        MOVIES,
        [fact(9, 1, revenue_usd="-0.01")],
        "FAIL",
        "1 negative revenue rows",
    ),
    "rating_within_bounds": (
        MOVIES,
        [fact(9, 1, avg_rating="5.001")],
        "FAIL",
        "1 ratings outside [0,5]",
    ),
    "cpi_coverage": (
        MOVIES,
        [fact(9, 1, date_key=1)],
        "WARN",
        "1 fact rows missing a CPI match",
    ),
    "duplicate_movie_ids": (
        [*MOVIES, make_stored_movie(-1, 5), make_stored_movie(-2, 5)],
        [],
        "FAIL",
        "1 duplicate movie_ids",
    ),
}


@pytest.mark.parametrize("name", VIOLATION_CASES)
def test_each_check_detects_only_its_own_violation(spark, tmp_path, name):
    movies, facts, status, details = VIOLATION_CASES[name]
    tables = ParquetFolder(
        spark,
        write_tables(
            tmp_path, dim_movie=movies, fact_movie_performance=VALID_FACTS + facts
        ),
    )
    violations_df = run_checks(tables, WAREHOUSE_CHECKS).filter("status <> 'PASS'")
    overall_status = "FAILED" if status == "FAIL" else "PASSED"
    assert collect_sorted_rows(violations_df.drop("check_no", "n")) == [
        (name, status, details, overall_status)
    ]


def test_warning_is_logged_once_and_does_not_fail_validation(spark, tmp_path):
    warehouse = make_warehouse(
        spark,
        tmp_path,
        dim_movie=MOVIES,
        fact_movie_performance=[fact(1, 1, date_key=1)],
    )
    assert (
        collect_sorted_rows(validate_with_retries(warehouse).select("overall"))
        == [("PASSED",)] * 7
    )
    assert collect_sorted_rows(
        warehouse.read(VALIDATION_LOG).select("run_id", "batch_id", "check_name")
    ) == [
        (run_id, "manual", check.name)
        for run_id, check in enumerate(WAREHOUSE_CHECKS, start=1)
    ]


def test_failed_validation_raises_after_writing_log_and_reports(spark, tmp_path):
    warehouse = make_warehouse(
        spark, tmp_path, dim_movie=MOVIES[:3], etl_validation_log=STORED_LOG
    )
    tables_before = collect_tables(warehouse)
    batch_id = "../<b>2024-04-01T00:00:00+00:00"
    with pytest.raises(
        ValidationFailedError, match="row_count_min_threshold"
    ) as exc_info:
        validate(warehouse, batch_id)

    assert exc_info.value.results.count() == 7
    assert collect_tables(warehouse) == tables_before
    report_rows = latest_validation_report(warehouse.snapshot()).collect()
    assert [(row.batch_id, row.check_name) for row in report_rows] == [
        (batch_id, name) for name in sorted(VIOLATION_CASES)
    ]
    report_html = Path(warehouse.root, "reports", LATEST_REPORT).read_text()
    assert (
        report_html
        == Path(warehouse.root, "reports", get_report_filename(batch_id)).read_text()
    )
    assert (
        "FAILED" in report_html
        and "3 movies loaded" in report_html
        and "<b>" not in report_html
    )


def test_each_retry_is_logged_with_distinct_timestamp_and_new_run_ids(spark, tmp_path):
    warehouse = make_warehouse(spark, tmp_path, etl_validation_log=STORED_LOG)
    existing_rows = collect_sorted_rows(warehouse.read(VALIDATION_LOG))
    with pytest.raises(ValidationFailedError):
        validate_with_retries(warehouse, "today")

    first_row, *new_rows = collect_sorted_rows(warehouse.read(VALIDATION_LOG))
    assert [first_row] == existing_rows
    assert [run_id for run_id, *_ in new_rows] == list(range(41, 62))
    assert len({run_timestamp for _, _, run_timestamp, *_ in new_rows}) == 3


def test_checks_support_custom_counts_and_rules(spark, tmp_path):
    custom_checks = [
        Check("no_movies_at_all", Rows(DIM_MOVIE)),
        Check(
            "ids_stay_small",
            count=lambda tables: tables.read(DIM_MOVIE).agg(F.max("movie_id")),
            rule=lambda max_id: F.when(max_id < 500, "PASS").otherwise("WARN"),
            unit="is the highest id",
        ),
    ]
    results_df = run_checks(
        ParquetFolder(spark, write_tables(tmp_path, dim_movie=MOVIES)), custom_checks
    )
    assert collect_sorted_rows(results_df) == [
        (1, "no_movies_at_all", 1000, "FAIL", "1000 rows", "FAILED"),
        (2, "ids_stay_small", 999, "WARN", "999 is the highest id", "FAILED"),
    ]
