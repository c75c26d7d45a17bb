from datetime import datetime
from decimal import Decimal

import pytest

from reelmart.functions.dates import utc_now
from reelmart.operators.merge import DuplicateMergeKeyError
from reelmart.operators.skew import HotKeys
from reelmart.plans.load import (
    DIMENSIONS_STAGED,
    FACTS_STAGED,
    catch_up,
    load,
    loaded_batches,
)
from reelmart.plans.transform import ProcessedData
from reelmart.queries import load as load_queries
from reelmart.queries import load_sql
from reelmart.schemas import (
    BRIDGE,
    DIM_CPI,
    DIM_DATE,
    DIM_GENRE,
    DIM_MOVIE,
    FACTS,
    MOVIE_UPDATES,
)
from reelmart.sources.warehouse import Warehouse
from tests.deliveries import (
    CPI,
    OLD_TIMESTAMP,
    collect_tables,
    make_delivery,
    fact,
    movie,
    make_processed,
    make_stored_movie,
    make_warehouse,
)
from tests.support import (
    InjectedFailure,
    assert_matches_sql,
    make_df,
    inject_failure_at,
    collect_sorted_rows,
    corrupt_files,
    fetch_sql_rows,
)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    """Return a warehouse with two movies, plus orphaned movie keys 7 (bridge table) and 8 (fact table)."""
    return make_warehouse(
        spark,
        tmp_path,
        dim_movie=[
            make_stored_movie(1, 10, budget_usd="9000"),
            make_stored_movie(3, 30),
        ],
        dim_genre=[(4, "Noir")],
        dim_movie_genre=[(1, 4), (7, 4)],
        fact_movie_performance=[
            fact(5, 1),
            fact(6, 8),
            fact(50, 3, load_batch_id="0042"),
        ],
    )


def test_loaded_facts_reference_correct_movie_date_and_cpi_rows(spark, tables_dir):
    loaded_df = load_queries.load_warehouse(spark, tables_dir)
    assert_matches_sql(
        loaded_df.drop("fact_key", "rating_cluster"),
        tables_dir,
        load_sql.LOADED_BATCH_WITHOUT_KEYS,
    )

    keys = [row.fact_key for row in loaded_df.collect()]
    ((max_existing_key,),) = fetch_sql_rows(
        tables_dir, "SELECT max(fact_key) FROM fact_movie_performance"
    )
    assert len(set(keys)) == len(keys) and min(keys) > max_existing_key


def test_movie_upsert_preserves_key_and_created_at_and_skips_orphaned_keys(
    spark, warehouse
):
    started_at = utc_now()
    load(
        make_processed(make_delivery(spark, [movie(10, budget=0), movie(20)])),
        warehouse,
        "today",
    )

    (loaded_at,) = {
        row.loaded_at
        for row in warehouse.read(FACTS).filter("load_batch_id = 'today'").collect()
    }
    assert started_at <= loaded_at <= utc_now()
    assert collect_sorted_rows(
        warehouse.read(DIM_MOVIE).select(
            "movie_key", "movie_id", "title", "budget_usd", "created_at"
        )
    ) == [
        (1, 10, "Movie 10", None, datetime.fromisoformat(OLD_TIMESTAMP)),
        (3, 30, "Stored", None, datetime.fromisoformat(OLD_TIMESTAMP)),
        (9, 20, "Movie 20", Decimal(2000), loaded_at),
    ]
    assert collect_sorted_rows(warehouse.read(BRIDGE)) == [
        (1, 4),
        (1, 5),
        (7, 4),
        (9, 5),
    ]


def test_reloading_batch_replaces_only_its_facts(spark, warehouse):
    def collect_other_batches() -> list[tuple]:
        return collect_sorted_rows(
            warehouse.read(FACTS).filter("load_batch_id <> '0042'")
        )

    other_facts = collect_other_batches()
    processed = make_processed(make_delivery(spark, [movie(10), movie(20)]))
    load(processed, warehouse, "0042")
    after_first_load = collect_tables(warehouse)
    load(processed, warehouse, "0042")

    assert {
        name
        for name, rows in collect_tables(warehouse).items()
        if rows != after_first_load[name]
    } == {FACTS.name}
    assert collect_other_batches() == other_facts
    assert collect_sorted_rows(
        warehouse.read(FACTS).filter("load_batch_id = '0042'").select("movie_key")
    ) == [(1,), (9,)]


def test_hashed_movie_keys_do_not_exhaust_fact_key_range(spark, tmp_path):
    warehouse = make_warehouse(
        spark,
        tmp_path,
        dim_movie=[make_stored_movie(2**62, 10), make_stored_movie(-(2**62), 20)],
    )
    load(
        make_processed(make_delivery(spark, [movie(10), movie(20)])), warehouse, "today"
    )
    assert collect_sorted_rows(
        warehouse.read(FACTS).select("fact_key", "movie_key")
    ) == [(1, -(2**62)), (2, 2**62)]


def test_second_load_continues_key_sequences_without_reading_existing_facts(
    spark, warehouse
):
    load(
        make_processed(make_delivery(spark, [movie(10), movie(20)])), warehouse, "first"
    )
    corrupt_files(warehouse.read(FACTS).inputFiles())
    load(
        make_processed(make_delivery(spark, [movie(30), movie(40)])),
        warehouse,
        "second",
    )

    latest_part = warehouse.snapshot().parts(FACTS)[-1]
    loaded_df = spark.read.parquet(f"{warehouse.root}/{latest_part.path}")
    assert collect_sorted_rows(loaded_df.select("fact_key", "movie_key")) == [
        (53, 3),
        (54, 10),
    ]


def test_load_writes_only_changed_dimension_rows(spark, warehouse):
    def load_titles(**titles: str) -> list[tuple]:
        """Load 20 movies and return the movie IDs in the newly written dimension files."""
        dimensions = (DIM_MOVIE, DIM_CPI, DIM_DATE, DIM_GENRE)
        existing_files = {
            file for table in dimensions for file in warehouse.read(table).inputFiles()
        }
        raw_movies = [
            movie(movie_id, title=titles.get(f"movie_{movie_id}", "Same"))
            for movie_id in range(20)
        ]
        load(make_processed(make_delivery(spark, raw_movies)), warehouse, "today")
        stored_titles = dict(
            warehouse.read(DIM_MOVIE)
            .filter("movie_id < 20")
            .select("movie_id", "title")
            .collect()
        )
        assert stored_titles == {row["movie_id"]: row["title"] for row in raw_movies}
        assert warehouse.read(DIM_MOVIE).count() == 21
        new_files = {
            file for table in dimensions for file in warehouse.read(table).inputFiles()
        } - existing_files
        return (
            collect_sorted_rows(spark.read.schema("movie_id long").parquet(*new_files))
            if new_files
            else []
        )

    load_titles()
    assert load_titles() == []
    assert load_titles(movie_3="New") == [(3,)]
    assert load_titles(movie_3="Newer", movie_4="New") == [(3,), (4,)]
    assert (
        len(load_titles(**{f"movie_{movie_id}": "Newest" for movie_id in range(10)}))
        == 21
    )


@pytest.mark.usefixtures("like_a_large_cluster")
def test_load_reuses_movie_id_sketch_across_joins(spark, tmp_path, monkeypatch):
    warehouse = make_warehouse(
        spark, tmp_path, dim_movie=[make_stored_movie(key, 10) for key in range(1, 31)]
    )
    processed = make_processed(make_delivery(spark, [movie(10), movie(20)]))
    sketched_keys, original_find = [], HotKeys.find

    def find_spy(df, keys, partitions):
        sketched_keys.extend(keys)
        return original_find(df, keys, partitions)

    monkeypatch.setattr(HotKeys, "find", find_spy)
    load(processed, warehouse, "today")
    assert sketched_keys.count("movie_id") == 1
    for table in (FACTS, BRIDGE):
        assert collect_sorted_rows(warehouse.read(table).select("movie_key")) == [
            (key,) for key in range(1, 32)
        ]


@pytest.mark.parametrize("repeated", ["movie_facts", "cpi"])
def test_duplicate_merge_key_aborts_load(spark, warehouse, repeated):
    datasets = vars(make_processed(make_delivery(spark, [movie(20)])))
    before = collect_tables(warehouse)
    with pytest.raises(DuplicateMergeKeyError):
        load(
            ProcessedData(
                **datasets | {repeated: datasets[repeated].union(datasets[repeated])}
            ),
            warehouse,
            "0042",
        )
    assert collect_tables(warehouse) == before


@pytest.mark.parametrize("step", [DIMENSIONS_STAGED, FACTS_STAGED])
def test_interrupted_load_leaves_tables_unchanged_and_retry_succeeds(
    spark, warehouse, step
):
    processed = make_processed(make_delivery(spark, [movie(20)]))
    before = collect_tables(warehouse)
    with pytest.raises(InjectedFailure):
        load(processed, warehouse, "0042", inject_failure_at(step))
    assert collect_tables(warehouse) == before

    load(processed, warehouse, "0042")
    assert warehouse.read(DIM_MOVIE).count() == 3


def test_catch_up_resumes_from_first_uncommitted_batch(spark, warehouse):
    updates = [
        movie(20, update_id=9, batch_date="2024-04-02", title="First"),
        movie(20, update_id=1, batch_date="2024-04-03", title="Second"),
    ]
    delivery = make_delivery(spark, [], [], CPI)
    inputs = (
        make_df(spark, MOVIE_UPDATES, updates),
        delivery.ratings,
        delivery.cpi,
        warehouse,
    )
    with pytest.raises(InjectedFailure):
        catch_up(*inputs, inject_failure_at(FACTS_STAGED, skip=1))
    assert loaded_batches(warehouse.snapshot()) == ["2024-04-02"]
    facts_after_first_batch = collect_sorted_rows(warehouse.read(FACTS))

    assert catch_up(*inputs) == ["2024-04-02", "2024-04-03"]
    assert (
        collect_sorted_rows(
            warehouse.read(FACTS).filter("load_batch_id <> '2024-04-03'")
        )
        == facts_after_first_batch
    )
    assert collect_sorted_rows(
        warehouse.read(DIM_MOVIE).filter("movie_id = 20").select("movie_key", "title")
    ) == [(9, "Second")]
