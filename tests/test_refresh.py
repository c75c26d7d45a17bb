import pytest
from reelmart.operators.merge import DuplicateMergeKeyError
from reelmart.plans.load import DIMENSIONS_STAGED, FACTS_STAGED, load
from reelmart.plans.refresh import rebuild, refresh
from reelmart.plans.validate import ValidationFailedError
from reelmart.schemas import DIM_MOVIE, FACTS, VALIDATION_LOG, WAREHOUSE_TABLES
from reelmart.sources.paths import AlreadyLockedError
from reelmart.sources.warehouse import Warehouse
from tests.deliveries import (
    CPI,
    OLD_TIMESTAMP,
    collect_tables,
    make_delivery,
    fact,
    movie,
    make_stored_movie,
    make_warehouse,
)
from tests.support import InjectedFailure, inject_failure_at, collect_sorted_rows

LOAD_STEPS = [DIMENSIONS_STAGED, FACTS_STAGED, "load finished"]
ALL_STEPS = ["extract finished", "transform finished", *LOAD_STEPS]


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return make_warehouse(
        spark,
        tmp_path,
        dim_movie=[make_stored_movie(5, -10)],
        fact_movie_performance=[fact(5, 5)],
        etl_validation_log=[
            (40, "earlier", OLD_TIMESTAMP, "cpi_coverage", "PASS", None)
        ],
    )


def test_interrupted_run_resumes_after_last_stage_and_completed_run_restarts(
    spark, warehouse, tmp_path
):
    refresh_args = (
        make_delivery(spark, map(movie, range(999))),
        str(tmp_path / "work"),
        warehouse,
        "today",
    )
    tables_before = collect_tables(warehouse, WAREHOUSE_TABLES)
    with pytest.raises(InjectedFailure):
        refresh(*refresh_args, inject_failure_at(DIMENSIONS_STAGED))
    assert collect_tables(warehouse, WAREHOUSE_TABLES) == tables_before

    resumed_steps, rerun_steps = [], []
    results = collect_sorted_rows(refresh(*refresh_args, resumed_steps.append))
    assert {overall_status for *_, overall_status in results} == {"PASSED"}
    assert collect_sorted_rows(refresh(*refresh_args, rerun_steps.append)) == results
    assert (resumed_steps, rerun_steps) == (LOAD_STEPS, ALL_STEPS)
    assert (warehouse.read(FACTS).count(), warehouse.read(VALIDATION_LOG).count()) == (
        1000,
        15,
    )


def test_new_batch_ignores_previous_progress_and_failed_validation_keeps_loaded_data(
    spark, warehouse, tmp_path
):
    work_dir = str(tmp_path / "work")
    with pytest.raises(InjectedFailure):
        refresh(
            make_delivery(spark, [movie(1)]),
            work_dir,
            warehouse,
            "yesterday",
            inject_failure_at("extract finished"),
        )
    with pytest.raises(ValidationFailedError):
        refresh(make_delivery(spark, [movie(2)]), work_dir, warehouse, "today")
    assert collect_sorted_rows(warehouse.read(DIM_MOVIE).select("movie_id")) == [
        (-10,),
        (2,),
    ]


def test_rejected_delivery_is_reextracted_after_correction(spark, warehouse, tmp_path):
    refresh_args = (str(tmp_path / "work"), warehouse, "today")
    with pytest.raises(DuplicateMergeKeyError):
        refresh(
            make_delivery(spark, map(movie, range(999)), cpi=CPI * 2), *refresh_args
        )
    refresh(make_delivery(spark, map(movie, range(999)), cpi=CPI), *refresh_args)
    assert warehouse.read(FACTS).count() == 1000


@pytest.mark.parametrize("job", [refresh, rebuild])
def test_concurrent_run_is_rejected_before_writing(spark, warehouse, tmp_path, job):
    with warehouse.run_lock("another run"), pytest.raises(AlreadyLockedError):
        job(
            make_delivery(spark, [movie(1)]), str(tmp_path / "work"), warehouse, "today"
        )
    assert not (tmp_path / "work").exists()


def test_rebuild_discards_all_existing_data(spark, warehouse, tmp_path):
    with pytest.raises(ValidationFailedError):
        rebuild(
            make_delivery(spark, [movie(2)]), str(tmp_path / "work"), warehouse, "today"
        )
    keys_by_table = {
        name: [row[0] for row in rows]
        for name, rows in collect_tables(warehouse, WAREHOUSE_TABLES).items()
    }
    assert keys_by_table == {
        **dict.fromkeys(
            [
                "dim_movie",
                "dim_genre",
                "dim_movie_genre",
                "dim_date",
                "fact_movie_performance",
            ],
            [1],
        ),
        "dim_cpi": [1, 2],
        "etl_validation_log": list(range(1, 8)),
    }
    assert collect_sorted_rows(
        warehouse.read(FACTS).select("movie_key", "date_key", "cpi_key")
    ) == [(1, 1, 1)]


def test_rejected_rebuild_leaves_warehouse_unchanged(spark, warehouse, tmp_path):
    tables_before = collect_tables(warehouse, WAREHOUSE_TABLES)
    with pytest.raises(DuplicateMergeKeyError):
        rebuild(
            make_delivery(spark, [movie(2)], cpi=CPI * 2),
            str(tmp_path / "work"),
            warehouse,
            "today",
        )
    assert collect_tables(warehouse, WAREHOUSE_TABLES) == tables_before
