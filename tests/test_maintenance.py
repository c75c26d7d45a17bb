"""Test table contents after maintenance jobs. The jobs' audit reports are compared with SQL elsewhere."""

import pytest
from pyspark.sql import functions as F

from reelmart.plans import maintenance
from reelmart.plans.history import record_history
from reelmart.plans.repair import repair
from reelmart.quality.checks import WAREHOUSE_CHECKS, run_checks
from reelmart.schemas import (
    BRIDGE,
    DIM_GENRE,
    DIM_MOVIE,
    FACT_ARCHIVE,
    FACTS,
    MOVIE_UPDATES,
    QUARANTINE,
    RAW_MOVIES,
)
from tests.deliveries import (
    collect_tables,
    fact,
    movie,
    make_stored_movie,
    make_warehouse,
)
from tests.support import make_df, collect_sorted_rows


def test_compaction_is_lossless_and_idempotent(spark, tmp_path):
    facts = [
        fact(1, 1, loaded_at="2024-01-01 00:00:00"),
        fact(2, 1, revenue_usd="5"),
        fact(3, 2),
        fact(4, 2),
    ]
    warehouse = make_warehouse(spark, tmp_path, fact_movie_performance=facts)
    first, second, third, fourth = collect_sorted_rows(warehouse.read(FACTS))
    for _ in range(2):
        maintenance.compact_facts(warehouse)
        assert list(collect_tables(warehouse, [FACTS, FACT_ARCHIVE]).values()) == [
            [first, fourth],
            [second, third],
        ]


def test_retire_movies_cascades_to_bridge_unless_referenced_by_facts(spark, tmp_path):
    warehouse = make_warehouse(
        spark,
        tmp_path,
        dim_movie=[
            make_stored_movie(1, 10),
            make_stored_movie(2, 20),
            make_stored_movie(3, 30),
        ],
        dim_movie_genre=[(1, 7), (2, 7), (3, 7), (3, 8)],
        fact_movie_performance=[fact(1, 2)],
    )
    version = warehouse.version()
    audit_df = maintenance.retire_movies(
        warehouse, make_df(spark, RAW_MOVIES, [movie(10, title=None), movie(None)])
    )

    assert collect_sorted_rows(audit_df) == [
        (2, 20, 1, "blocked", 0),
        (3, 30, 0, "deleted", 2),
    ]
    assert collect_sorted_rows(warehouse.read(DIM_MOVIE).select("movie_key")) == [
        (1,),
        (2,),
    ]
    assert collect_sorted_rows(warehouse.read(BRIDGE)) == [(1, 7), (2, 7)]
    assert warehouse.version() == version + 1


def test_retire_genres_cascades_to_bridge(spark, tmp_path):
    genres = [(1, "Drama"), (2, "drama")]
    warehouse = make_warehouse(
        spark,
        tmp_path,
        dim_genre=genres,
        dim_movie_genre=[(5, 1), (5, 2), (6, 2), (6, 3)],
    )
    maintenance.retire_genres(
        warehouse, make_df(spark, RAW_MOVIES, [movie(1, genres=" Drama |Noir")])
    )
    assert list(collect_tables(warehouse, [DIM_GENRE, BRIDGE]).values()) == [
        [(1, "Drama")],
        [(5, 1), (6, 3)],
    ]


@pytest.mark.parametrize("delivered", [[], [movie(1, genres=None)]])
def test_retire_genres_rejects_delivery_without_genres(spark, tmp_path, delivered):
    warehouse = make_warehouse(
        spark, tmp_path, dim_genre=[(1, "Drama")], dim_movie_genre=[(5, 1)]
    )
    with pytest.raises(maintenance.EmptyDeliveryError):
        maintenance.retire_genres(warehouse, make_df(spark, RAW_MOVIES, delivered))
    assert warehouse.version() == 1


def test_repair_fixes_violations_quarantines_originals_and_is_idempotent(
    spark, tmp_path
):
    movies = [
        make_stored_movie(1, 10, title=""),
        make_stored_movie(2, 10, title=" "),
        make_stored_movie(3, 10),
    ]
    invalid_values = {
        "date_key": 9,
        "cpi_key": 9,
        "revenue_usd": "-1",
        "roi": "2",
        "avg_rating": "5.001",
        "rating_cluster": 1,
    }
    valid_fact = fact(
        9,
        2,
        load_batch_id="OLD",
        revenue_usd="0",
        roi="2",
        avg_rating="5",
        rating_cluster=1,
    )
    warehouse = make_warehouse(
        spark,
        tmp_path,
        dim_movie=[*movies, make_stored_movie(4, 20, title=None)],
        dim_genre=[(7, "Drama"), (8, "Noir")],
        dim_movie_genre=[(1, 8), (2, 7), (3, 7), (2, 99), (4, 7), (5, 7)],
        fact_movie_performance=[
            fact(1, 2),
            fact(2, 3, **invalid_values),
            fact(3, 4),
            fact(4, 5),
            valid_fact,
        ],
    )
    original_facts = collect_sorted_rows(warehouse.read(FACTS))
    assert collect_sorted_rows(repair(warehouse)) == [
        ("dim_movie", "stored_twice", 1),
        ("dim_movie", "untitled", 2),
        ("dim_movie_genre", "moved", 2),
        ("dim_movie_genre", "no_movie", 2),
        ("dim_movie_genre", "unknown_genre", 1),
        (
            "fact_movie_performance",
            "moved,unknown_date,unknown_cpi,negative_revenue,rating_out_of_bounds",
            1,
        ),
        ("fact_movie_performance", "no_movie", 2),
        ("fact_movie_performance", "twice_in_batch", 1),
    ]
    repaired_tables = collect_tables(warehouse, [DIM_MOVIE, BRIDGE, FACTS, QUARANTINE])
    assert [row[0] for row in repaired_tables[DIM_MOVIE.name]] == [2]
    assert repaired_tables[BRIDGE.name] == [(2, 7), (2, 8)]
    assert repaired_tables[FACTS.name] == [
        (2, 2, *[None] * 8, *original_facts[1][-2:]),
        original_facts[-1],
    ]
    quarantined_df = warehouse.read(QUARANTINE).filter(
        F.col("table_name") == FACTS.name
    )
    assert (
        collect_sorted_rows(
            quarantined_df.select(
                F.inline(F.array(F.from_json("original_row", FACTS.schema)))
            )
        )
        == original_facts[:4]
    )
    failed_checks_df = run_checks(warehouse.snapshot(), WAREHOUSE_CHECKS).filter(
        "status = 'FAIL'"
    )
    assert [row.check_name for row in failed_checks_df.collect()] == [
        "row_count_min_threshold"
    ]

    assert repair(warehouse).isEmpty()
    assert (
        collect_tables(warehouse, [DIM_MOVIE, BRIDGE, FACTS, QUARANTINE])
        == repaired_tables
    )


def test_record_history_versions_only_tracked_changes_and_is_idempotent(
    spark, tmp_path
):
    def make_update(movie_id: int, day: int, update_id: int, **overrides) -> dict:
        return movie(
            movie_id, batch_date=f"2024-04-0{day}", update_id=update_id, **overrides
        )

    warehouse = make_warehouse(
        spark,
        tmp_path,
        dim_movie=[make_stored_movie(2, 10, title="Copy"), make_stored_movie(1, 10)],
    )
    earlier_updates = [
        make_update(10, 2, 5, title="A"),
        make_update(10, 2, 4, title="Loses"),
        make_update(10, 2, 6, title=""),
    ]
    later_updates = [
        make_update(10, 3, 1, title="A", popularity=9.0),
        make_update(10, 4, 7, title="B"),
        make_update(10, 5, 8, title="A"),
    ]
    record_history(warehouse, make_df(spark, MOVIE_UPDATES, earlier_updates))
    for updates in (
        [*later_updates, make_update(20, 3, 9)],
        earlier_updates + later_updates,
    ):
        history_df = record_history(warehouse, make_df(spark, MOVIE_UPDATES, updates))
        assert collect_sorted_rows(
            history_df.select(
                "movie_id", "version", F.day("valid_from"), F.day("valid_to"), "title"
            )
        ) == [
            (10, 1, None, 2, "Stored"),
            (10, 2, 2, 4, "A"),
            (10, 3, 4, 5, "B"),
            (10, 4, 5, None, "A"),
            (20, 1, 3, None, "Movie 20"),
        ]


def test_link_late_cpi_backfills_only_missing_cpi_keys(spark, tmp_path):
    warehouse = make_warehouse(
        spark,
        tmp_path,
        dim_date=[
            (1, "2001-02-01", 2001, 2, 1, "2001-02"),
            (2, "2001-03-01", 2001, 3, 1, "2001-03"),
        ],
        dim_cpi=[(8, "2001-02", "100", None)],
        fact_movie_performance=[
            fact(1, 1, date_key=1),
            fact(2, 1, date_key=1, cpi_key=9),
            fact(3, 1, date_key=2),
        ],
    )
    before = collect_sorted_rows(warehouse.read(FACTS).drop("cpi_key"))
    maintenance.link_late_cpi(warehouse)
    assert collect_sorted_rows(warehouse.read(FACTS).select("fact_key", "cpi_key")) == [
        (1, 8),
        (2, 9),
        (3, None),
    ]
    assert collect_sorted_rows(warehouse.read(FACTS).drop("cpi_key")) == before


def test_relabel_tiers_orders_each_batch_by_rating_and_is_idempotent(spark, tmp_path):
    facts = [
        fact(1, 1, rating_cluster=0, avg_rating="4"),
        fact(2, 2, rating_cluster=7, avg_rating="1"),
        fact(3, 3, rating_cluster=-1),
        fact(4, 4, avg_rating="2"),
        fact(5, 1, rating_cluster=0, avg_rating="4", load_batch_id="new"),
    ]
    warehouse = make_warehouse(spark, tmp_path, fact_movie_performance=facts)
    before = collect_sorted_rows(warehouse.read(FACTS).drop("rating_cluster"))
    for _ in range(2):
        maintenance.relabel_tiers(warehouse)
        labels = collect_sorted_rows(
            warehouse.read(FACTS).select("fact_key", "rating_cluster")
        )
        assert labels == [(1, 1), (2, 0), (3, 2), (4, None), (5, 0)]
    assert collect_sorted_rows(warehouse.read(FACTS).drop("rating_cluster")) == before
