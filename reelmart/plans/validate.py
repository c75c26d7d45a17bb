"""Validate the warehouse, logging and reporting the results before raising on any failure."""

from __future__ import annotations

import logging
import time
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.functions.dates import utc_now, utc_timestamp_literal
from reelmart.operators.merge import max_key_subquery
from reelmart.quality.checks import FAIL, WAREHOUSE_CHECKS, Check, run_checks
from reelmart.quality.report import write_reports
from reelmart.schemas import VALIDATION_LOG
from reelmart.scratch import checkpoint
from reelmart.sources.paths import SharedPath
from reelmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

MANUAL_BATCH = "manual"
MAX_RETRIES = 2


class ValidationFailedError(RuntimeError):
    """At least one check failed. The log and report are already written, and the load is not rolled back."""

    def __init__(self, batch_id: str, failed_checks: Sequence[str], results: DataFrame):
        super().__init__(f"Batch {batch_id} failed {', '.join(failed_checks)}")
        self.results = results


def validate(
    warehouse: Warehouse,
    batch_id: str = MANUAL_BATCH,
    reports_dir: str | None = None,
    checks: Sequence[Check] = WAREHOUSE_CHECKS,
) -> DataFrame:
    """Run the checks and return their results, or raise ``ValidationFailedError`` with them if any check fails.

    Reports are written to ``reports_dir``, which defaults to ``reports`` under the warehouse root.
    """
    run_time = utc_now()
    results = checkpoint(run_checks(warehouse.snapshot(), checks))
    with warehouse.transaction() as star:
        log_columns = {
            "run_id": max_key_subquery("run_id", star.read(VALIDATION_LOG))
            + F.col("check_no"),
            "batch_id": F.lit(batch_id),
            "run_timestamp": utc_timestamp_literal(run_time),
        }
        star.append(VALIDATION_LOG, results.withColumns(log_columns))
    rows = sorted(results.collect())
    for row in rows:
        log.info("%s %s: %s", row.status, row.check_name, row.details)
    write_reports(
        SharedPath(warehouse.spark, reports_dir or f"{warehouse.root}/reports"),
        rows,
        batch_id,
        run_time,
    )
    results = results.drop("check_no")
    if failed_checks := [row.check_name for row in rows if row.status == FAIL]:
        raise ValidationFailedError(batch_id, failed_checks, results)
    return results


def validate_with_retries(
    warehouse: Warehouse,
    batch_id: str = MANUAL_BATCH,
    reports_dir: str | None = None,
    retries: int = MAX_RETRIES,
    retry_delay_seconds: float = 0,
) -> DataFrame:
    """Validate, retrying on failure in case a repair has been committed in the meantime. Every attempt is logged.

    Each attempt holds the run lock, because its commit to the log would cause a concurrent load's commit to fail.
    """

    def validate_with_lock() -> DataFrame:
        with warehouse.run_lock(f"validation of batch {batch_id}"):
            return validate(warehouse, batch_id, reports_dir)

    for _ in range(retries):
        try:
            return validate_with_lock()
        except ValidationFailedError as error:
            log.info("%s; trying again in %s seconds", error, retry_delay_seconds)
            time.sleep(retry_delay_seconds)
    return validate_with_lock()
