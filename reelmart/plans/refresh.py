"""End-to-end pipelines: the daily refresh and the full rebuild. Scheduling is handled externally."""

from __future__ import annotations

import json
import logging

from pyspark.sql import DataFrame

from reelmart.operators.merge import DuplicateMergeKeyError
from reelmart.plans.extract import Delivery, extract
from reelmart.plans.load import StepListener, load, load_files
from reelmart.plans.transform import ProcessedData, transform, transform_files
from reelmart.plans.validate import ValidationFailedError, validate
from reelmart.quality.checks import PASSED
from reelmart.sources.paths import SharedPath
from reelmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


class RunProgress:
    """Tracks the stages completed by the latest run in a work directory.

    Runs share the directory's raw and processed data, so only the latest one can be resumed.
    """

    def __init__(self, warehouse: Warehouse, work_dir: str, batch_id: str):
        self._file = SharedPath(warehouse.spark, f"{work_dir}/progress.json")
        self._run = {"warehouse": warehouse.root, "batch_id": batch_id}

    def finished(self) -> list[str]:
        """Return the completed stages that this run can skip."""
        try:
            state = json.loads(self._file.read_text()) if self._file.exists() else {}
        except json.JSONDecodeError:
            log.warning("%s was cut short; all stages will run again", self._file)
            return []
        return (
            state["finished"]
            if state.get("run") == self._run and not state.get("verdict")
            else []
        )

    def save(self, completed_stages: list[str], verdict: str | None = None) -> None:
        self._file.write_text(
            json.dumps(
                {"run": self._run, "finished": completed_stages, "verdict": verdict}
            )
        )


def refresh(
    delivery: Delivery,
    work_dir: str,
    warehouse: Warehouse,
    batch_id: str,
    on_step: StepListener = log.info,
    take_over: bool = False,
) -> DataFrame:
    """Extract, transform, load and validate one batch, and return the validation results.

    An interrupted run resumes after its last completed stage. A run that already passed or was rejected starts over,
    so that a corrected delivery is reread. Raises ``DuplicateMergeKeyError`` if the load rejects the delivery,
    ``ValidationFailedError`` if a check fails, and ``AlreadyLockedError`` if another run holds the warehouse lock.
    Set ``take_over`` to override a stale lock left by a dead run.
    """
    raw_dir = f"{work_dir}/raw"
    processed_dir = f"{work_dir}/processed"
    stages = {
        "extract": lambda: extract(delivery, raw_dir),
        "transform": lambda: transform_files(warehouse.spark, raw_dir, processed_dir),
        "load": lambda: load_files(processed_dir, warehouse, batch_id, on_step),
    }
    with warehouse.run_lock(f"refresh of batch {batch_id}", take_over):
        progress = RunProgress(warehouse, work_dir, batch_id)
        completed_stages = progress.finished()
        # This run now owns the work directory's data, so prevent earlier runs from resuming from it.
        progress.save(completed_stages)
        try:
            for name, run_stage in stages.items():
                if name not in completed_stages:
                    run_stage()
                    completed_stages.append(name)
                    progress.save(completed_stages)
                    on_step(f"{name} finished")
            results_df = validate(warehouse, batch_id)
        except (DuplicateMergeKeyError, ValidationFailedError) as error:
            progress.save(completed_stages, verdict=str(error))
            raise
        progress.save(completed_stages, verdict=PASSED)
        return results_df


def rebuild(
    delivery: Delivery,
    work_dir: str,
    warehouse: Warehouse,
    batch_id: str,
    take_over: bool = False,
) -> DataFrame:
    """Truncate the warehouse, reload it from one delivery, and validate it.

    The truncate and load share one transaction, so an unreadable or rejected delivery causes no data loss.
    """
    processed_dir = f"{work_dir}/processed"
    with warehouse.run_lock(f"rebuild as batch {batch_id}", take_over):
        RunProgress(warehouse, work_dir, batch_id).save([])
        transform(delivery, processed_dir)
        load(
            ProcessedData.read(warehouse.spark, processed_dir),
            warehouse,
            batch_id,
            afresh=True,
        )
        return validate(warehouse, batch_id)
