import pyarrow.parquet as pq
import pytest

from reelmart import cli
from reelmart.reports import REPORTS
from reelmart.schemas import FACT_ARCHIVE, FACTS, RAW_RATINGS
from reelmart.session import sql_settings
from reelmart.sources.database import URL_SETTING, JdbcDatabase
from reelmart.sources.warehouse import Warehouse
from tests.deliveries import CPI, fact, movie, make_stored_movie, vote
from tests.support import make_arrow_table, collect_sorted_rows, write_tables


@pytest.fixture
def run(spark, tmp_path):
    """Return a CLI runner that expands ``@`` to the test's temporary directory."""
    return lambda command: cli.main(
        [arg.replace("@", f"{tmp_path}/") for arg in command.split()]
    )


@pytest.fixture
def warehouse(spark, run, tmp_path) -> Warehouse:
    write_tables(
        tmp_path / "in",
        raw_movies=[movie(10)],
        raw_cpi=CPI,
        movie_updates=[movie(10, update_id=1, batch_date="2024-04-02")],
        dim_movie=[make_stored_movie(1, 10), make_stored_movie(2, 20)],
        fact_movie_performance=[fact(1, 1)],
    )
    assert run("adopt --source @in --warehouse @star") == 0
    return Warehouse(spark, str(tmp_path / "star"))


def test_stages_run_individually_on_synthetic_data(spark, run, tmp_path):
    assert (
        run("extract --source @nowhere --raw @raw --stand-ins --stand-in-movies 1000")
        == 0
    )
    assert run("transform --raw @raw --processed @processed") == 0
    assert run("load --processed @processed --warehouse @star --batch first") == 0
    assert run("validate --warehouse @star --reports @reports") == 0
    assert (
        run("report genre_revenue --warehouse @star --batch first --output @genres")
        == 0
    )
    assert "PASSED" in (tmp_path / "reports" / "latest.html").read_text()
    assert spark.read.parquet(str(tmp_path / "genres")).count() == 18


def test_exit_code_distinguishes_failed_check_from_locked_warehouse(run, warehouse):
    options = "--source @in --work @work --warehouse @star --batch today"
    with warehouse.run_lock("a run that was killed"):
        assert run(f"rebuild {options}") == cli.EXIT_TEMPFAIL
        assert run("validate --warehouse @star") == cli.EXIT_TEMPFAIL
        assert run(f"refresh {options} --take-over") == cli.EXIT_FAILED
    assert warehouse.read(FACTS).count() == 2


def test_wrong_path_is_neither_read_as_empty_nor_overwritten(run, warehouse, tmp_path):
    assert run("validate --warehouse @mistyped") == cli.EXIT_FAILED
    assert run("adopt --source @in --warehouse @star") == cli.EXIT_FAILED
    assert run("adopt --source @mistyped --warehouse @new") == cli.EXIT_FAILED
    assert warehouse.version() == 1
    assert sorted(path.name for path in tmp_path.iterdir()) == ["in", "star"]


@pytest.mark.parametrize("job", ["refresh", "rebuild"])
def test_mistyped_source_does_not_load_synthetic_data(run, warehouse, job):
    assert (
        run(f"{job} --source @mistyped --work @work --warehouse @star --batch today")
        == cli.EXIT_FAILED
    )
    assert run("extract --source @mistyped --raw @raw") == cli.EXIT_FAILED
    assert warehouse.version() == 1


def test_maintenance_and_publish_commands(spark, run, warehouse, tmp_path, capsys):
    assert run("serve --warehouse @star") == 0
    assert run("history --source @in --warehouse @star --output @history") == 0
    assert spark.read.parquet(str(tmp_path / "history")).count() == 3
    assert run("catch-up --source @in --warehouse @star") == 0
    assert spark.table("top_rated_clusters").count() == 2
    assert run("maintain repair --warehouse @star") == 0
    assert run("maintain compact --warehouse @star") == 0
    assert run("retire movies --source @in --warehouse @star") == 0
    assert "deleted" in capsys.readouterr().out
    assert warehouse.read(FACT_ARCHIVE).count() == 1

    assert run("unused-folders --warehouse @star --keep 1") == 0
    assert {
        line.partition("/data/")[0] for line in capsys.readouterr().out.splitlines()
    } == {warehouse.root}
    assert run("export-mart --warehouse @star --output @mart") == 0
    assert (tmp_path / "mart" / "movie_mart" / "cal_year=2001").is_dir()
    database = JdbcDatabase.for_rehearsal(spark)
    with sql_settings(spark, {URL_SETTING: database.url}):
        assert run("publish --warehouse @star") == 0
        assert run("publish --warehouse @star --views") == 0
    assert (
        database.read("dim_movie").count()
        == database.read("top_rated_clusters").count()
        == 1
    )


def test_stream_processes_available_files_and_stops(spark, run, warehouse, tmp_path):
    (tmp_path / "inbox").mkdir()
    for rating in (2.0, 3.0):
        pq.write_table(
            make_arrow_table(RAW_RATINGS, [vote(10, rating)]),
            tmp_path / "inbox" / f"{rating}.parquet",
        )
        assert (
            run("stream movie_ratings --inbox @inbox --store @live --warehouse @star")
            == 0
        )
    assert run("stream-result movie_ratings --store @live --output @ratings") == 0
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "ratings")).drop("last_rated_at")
    ) == [(10, 2.5, 2)]


def test_add_votes_is_idempotent_per_batch_id(spark, run, tmp_path):
    for day, votes in (
        ("monday", [vote(1, 2.0)]),
        ("tuesday", [vote(1, 3.0), vote(2, None)]),
    ):
        write_tables(tmp_path / day, raw_ratings=votes)
        assert run(f"add-votes --source @{day} --store @totals --batch {day}") == 0
    assert (
        run(
            "add-votes --source @tuesday --store @totals --batch tuesday --output @ratings"
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "ratings"))) == [
        (1, 2.5, 2, 1, False),
        (2, None, 0, 0, True),
    ]


def test_ingest_parses_raw_feed_lines(spark, run, tmp_path):
    write_tables(
        tmp_path / "in",
        raw_feed=[(7, "ratings", "a.csv", "2024-04-02 00:00:00", "1,2,3.5")],
    )
    assert run("ingest ratings --source @in --output @typed") == 0
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "typed" / "ratings.parquet"))
    ) == [(7, 1, 2, 3.5)]


@pytest.mark.parametrize("name", REPORTS)
def test_every_report_runs_on_a_warehouse(run, warehouse, name):
    assert run(f"report {name} --warehouse @star") == 0


def test_query_prints_results(run, small_tables, capsys):
    assert cli.main(["query", "constraint_report", "--source", small_tables]) == 0
    assert "once_per_batch" in capsys.readouterr().out
