from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pytest

from reelmart.schemas import BIGINT, TEXT, define_table
from reelmart.sources.paths import AlreadyLockedError
from reelmart.sources.store import ConcurrentWriteError, TableStore
from reelmart.sources.warehouse import Warehouse
from tests.support import make_df, collect_sorted_rows

NUMBERS = define_table("numbers", number=BIGINT)
BATCHED = define_table("batched", batch_column="batch", number=BIGINT, batch=TEXT)


@pytest.fixture
def store(spark, tmp_path) -> TableStore:
    new_store = TableStore(spark, str(tmp_path / "store"))
    with new_store.transaction() as txn:
        txn.append(NUMBERS, make_df(spark, NUMBERS, [(1,)]))
    return new_store


def test_unwritten_table_reads_as_empty_with_declared_schema(store):
    assert store.read(BATCHED).dtypes == [("number", "bigint"), ("batch", "string")]
    assert store.read(BATCHED).isEmpty()


def test_multi_table_transaction_commits_atomically(spark, store):
    snapshot_before = store.snapshot()
    with store.transaction() as txn:
        txn.overwrite(NUMBERS, txn.read(NUMBERS).selectExpr("number + 1 AS number"))
        txn.append_batch(BATCHED, "0042", txn.read(NUMBERS))
        assert (
            collect_sorted_rows(store.read(NUMBERS)),
            collect_sorted_rows(store.read(BATCHED)),
        ) == ([(1,)], [])

    reader = TableStore(spark, store.root)
    assert (
        collect_sorted_rows(reader.read(NUMBERS)),
        collect_sorted_rows(reader.read(BATCHED)),
    ) == ([(2,)], [(2, "0042")])
    assert (
        collect_sorted_rows(snapshot_before.read(NUMBERS))
        == collect_sorted_rows(store.snapshot(version=1).read(NUMBERS))
        == [(1,)]
    )


def test_failed_transaction_cleans_up_its_files(spark, store, tmp_path):
    files_before = set(tmp_path.rglob("*"))
    with pytest.raises(ZeroDivisionError), store.transaction() as txn:
        txn.append(NUMBERS, make_df(spark, NUMBERS, [(2,)]))
        txn.marks["note"] = 1 / 0
    assert set(tmp_path.rglob("*")) == files_before


def test_later_commit_fails_when_transactions_overlap(spark, store):
    with pytest.raises(ConcurrentWriteError), store.transaction() as slow_txn:
        slow_txn.append(NUMBERS, make_df(spark, NUMBERS, [(2,)]))
        with store.transaction() as fast_txn:
            fast_txn.append(NUMBERS, make_df(spark, NUMBERS, [(3,)]))
    assert collect_sorted_rows(store.read(NUMBERS)) == [(1,), (3,)]


def test_replacing_batch_does_not_modify_external_files(spark, store, tmp_path):
    external_path = str(tmp_path / "adopted")
    original_rows = [(1, "0042"), (2, "42"), (3, None)]
    make_df(spark, BATCHED, original_rows).write.parquet(external_path)
    with store.transaction() as txn:
        txn.adopt(BATCHED, external_path)
    for number in (4, 5):
        with store.transaction() as txn:
            txn.drop_batch(BATCHED, "0042")
            txn.append_batch(BATCHED, "0042", make_df(spark, NUMBERS, [(number,)]))

    assert collect_sorted_rows(store.read(BATCHED)) == [
        (2, "42"),
        (3, None),
        (5, "0042"),
    ]
    assert collect_sorted_rows(spark.read.parquet(external_path)) == original_rows


def test_latest_version_is_found_after_each_commit(store):
    for expected_version in range(2, 20):
        with store.transaction() as txn:
            txn.marks["commits"] = expected_version
        assert store.version() == store.snapshot().marks["commits"] == expected_version


def test_unused_folders_exclude_those_referenced_by_retained_commits(spark, store):
    for write_mode in ("append", "overwrite"):
        with store.transaction() as txn:
            getattr(txn, write_mode)(
                NUMBERS, make_df(spark, NUMBERS, [(len(write_mode),)])
            )
    assert store.unused_folders(keep=2) == []
    assert collect_sorted_rows(spark.read.parquet(*store.unused_folders(keep=1))) == [
        (1,),
        (len("append"),),
    ]


def test_run_lock_is_exclusive_unless_taken_over(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    with warehouse.run_lock("first"):
        with pytest.raises(AlreadyLockedError, match="first"), warehouse.run_lock(
            "second"
        ):
            pass
        with warehouse.run_lock("third", take_over=True):
            with pytest.raises(AlreadyLockedError, match="third"), warehouse.run_lock(
                "fourth"
            ):
                pass
    with warehouse.run_lock("fifth"):
        pass


def count_race_winners(worker, num_races: int = 200) -> list[int]:
    """Race two ``worker`` threads and return the success count per race. Each gets a callback to wait at a shared barrier."""
    barrier = Barrier(2, timeout=60)
    with ThreadPoolExecutor(2) as pool:
        return [sum(pool.map(worker, [barrier.wait] * 2)) for _ in range(num_races)]


def test_exactly_one_concurrent_run_acquires_lock(spark, tmp_path):
    def try_acquire_lock(wait_at_barrier) -> bool:
        wait_at_barrier()
        try:
            with Warehouse(spark, str(tmp_path)).run_lock("a racer"):
                wait_at_barrier()
                return True
        except AlreadyLockedError:
            wait_at_barrier()
            return False

    assert set(count_race_winners(try_acquire_lock)) == {1}


def test_exactly_one_concurrent_commit_succeeds(store):
    def try_commit(wait_at_barrier) -> bool:
        try:
            with store.transaction():
                wait_at_barrier()
            return True
        except ConcurrentWriteError:
            return False

    assert set(count_race_winners(try_commit)) == {1}
    assert store.version() == 201
