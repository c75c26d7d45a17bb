import os
import time
from dataclasses import replace
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from reelmart.queries import streams, streams_sql
from reelmart.schemas import BIGINT, define_table
from reelmart.sources.store import TableStore
from reelmart.sources.tables import ParquetFolder
from reelmart.streaming import votes, warehouse
from reelmart.streaming.jobs import STREAM_JOBS, StreamJob
from reelmart.streaming.replay import read_parquet_stream
from reelmart.streaming.sinks import KeyedTable, create_store_writer
from tests.deliveries import fact, movie, make_stored_movie, vote
from tests.support import (
    InjectedFailure,
    Record,
    make_arrow_table,
    assert_matches_sql,
    collect_sorted_rows,
    corrupt_files,
    fetch_sql_rows,
    write_tables,
)

PAIRS = define_table("pairs", key=BIGINT, value=BIGINT)


class StreamHarness:
    """Restart a streaming job for each new input file. The warehouse is seeded with movie 10 (Drama, surrogate key 1)."""

    def __init__(self, spark, folder: Path, job: StreamJob):
        seed_tables = {
            "dim_movie": [make_stored_movie(1, 10)],
            "dim_genre": [(2, "Drama")],
            "dim_movie_genre": [(1, 2)],
        }
        self.star = ParquetFolder(spark, write_tables(folder / "star", **seed_tables))
        self.store = TableStore(spark, str(folder / "store"))
        self.job = job
        self.inbox = folder / "inbox"
        self.inbox.mkdir()

    def receive(self, *records: Record) -> list[tuple]:
        pq.write_table(
            make_arrow_table(self.job.source, records),
            self.inbox / f"{len(list(self.inbox.iterdir()))}.parquet",
        )
        return self.run()

    def run(self) -> list[tuple]:
        stream_df = read_parquet_stream(
            self.store.spark, str(self.inbox), self.job.source.schema
        )
        self.job.writer(stream_df, self.star, self.store).trigger(
            availableNow=True
        ).start().awaitTermination()
        return collect_sorted_rows(self.job.result(self.store))

    def forget_micro_batch(self, batch_id: int) -> None:
        """Delete the batch's checkpoint commit to simulate a crash after the table commits but before Spark does."""
        for filename in (str(batch_id), f".{batch_id}.crc"):
            Path(self.store.root, "stream-progress", "commits", filename).unlink()


def test_streaming_upserts_match_single_batch_merge(spark, tables_dir):
    dim_movie_df = streams.stream_movie_upserts(spark, tables_dir)
    ((max_existing_key,),) = fetch_sql_rows(
        tables_dir, "SELECT max(movie_key) FROM dim_movie"
    )
    existing_key = F.when(F.col("movie_key") <= max_existing_key, F.col("movie_key"))
    assert_matches_sql(
        dim_movie_df.withColumn("movie_key", existing_key),
        tables_dir,
        streams_sql.UPDATED_MOVIES,
    )
    assert (
        dim_movie_df.select("movie_key").dropna().distinct().count()
        == dim_movie_df.count()
    )


def test_stale_update_is_ignored_and_surrogate_keys_are_stable(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, STREAM_JOBS["movie_upserts"])
    stream.receive(movie(30, title="Newer", batch_date="2024-04-03", update_id=1))
    dimension_rows = stream.receive(
        movie(30, title="Older", batch_date="2024-04-02", update_id=9),
        movie(20, batch_date="2024-04-02", update_id=2),
    )
    assert [row[:3] for row in dimension_rows] == [
        (1, 10, "Stored"),
        (2, 30, "Newer"),
        (3, 20, "Movie 20"),
    ]


def test_micro_batch_writes_only_upserted_movies(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, STREAM_JOBS["movie_upserts"])
    versions = warehouse.LIVE_DIM_MOVIE.versions
    stream.receive(
        *(
            movie(movie_id, batch_date="2024-04-02", update_id=movie_id)
            for movie_id in range(20)
        )
    )
    files_before = set(stream.store.read(versions).inputFiles())
    assert (
        len(
            stream.receive(
                movie(7, title="Changed", batch_date="2024-04-03", update_id=50)
            )
        )
        == 20
    )
    written_df = spark.read.parquet(
        *set(stream.store.read(versions).inputFiles()) - files_before
    )
    assert collect_sorted_rows(written_df.select("movie_id", "title")) == [
        (7, "Changed")
    ]


def test_micro_batch_prunes_day_partitions_and_still_drops_late_duplicates(
    spark, tmp_path
):
    def read_affected_partitions(store: TableStore):
        return store.snapshot().read_days(
            votes.DISTINCT_VOTES, ["2020-01-01", "2030-01-01", "none"]
        )

    stream = StreamHarness(
        spark,
        tmp_path,
        replace(STREAM_JOBS["distinct_votes"], result=read_affected_partitions),
    )
    vote_2020, vote_2025, vote_2030 = (
        vote(10, 2.0, rated_at=f"{year}-01-01 00:00:00") for year in (2020, 2025, 2030)
    )
    undated_vote = vote(10, 2.0, rated_at=None)
    assert len(stream.receive(vote_2020, vote_2025, undated_vote)) == 2
    corrupt_files(
        file
        for file in stream.store.read(votes.DISTINCT_VOTES).inputFiles()
        if "day=2025-01-01" in file
    )
    assert len(stream.receive(vote_2020, vote_2030, undated_vote)) == 3


def test_genre_revenue_uses_latest_fact_regardless_of_arrival_order(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, STREAM_JOBS["genre_revenue"])
    assert stream.receive(fact(5, 1, revenue_usd="50", avg_rating="4")) == [
        ("Drama", 1, 50, 50.0, 4.0)
    ]
    assert stream.receive(fact(4, 1, revenue_usd="40")) == [("Drama", 1, 50, 50.0, 4.0)]
    assert stream.receive(fact(6, 1, revenue_usd="60")) == [
        ("Drama", 1, 60, 60.0, None)
    ]
    assert stream.receive(fact(7, 1)) == []


def test_late_or_malformed_response_does_not_overwrite_latest_cpi_value(
    spark, tmp_path
):
    # The responses are synthetic, and the last one is deliberately truncated.
    def make_response(day: int, value: str, end: str = "]}") -> tuple:
        payload = f'{{"observations":[{{"date":"2001-01-01","value":"{value}"}}{end}'
        return day, "cpi", "cpi.json", f"2024-04-0{day} 00:00:00", payload

    stream = StreamHarness(spark, tmp_path, STREAM_JOBS["cpi_months"])
    stream.receive(make_response(2, "2.5"))
    monthly_rows = stream.receive(
        make_response(1, "9"), make_response(3, "."), make_response(4, "1", end="")
    )
    assert monthly_rows == [("2001-01", 2.5, 2, 2, 2.5, 9.0)]


def test_late_vote_updates_aggregate_for_its_event_date(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, STREAM_JOBS["genre_days"])
    stream.receive(vote(10, 2.0), vote(10, 5.0, rated_at="2030-01-01 00:00:00"))
    daily_rows = stream.receive(vote(10, 3.0, user_id=None))
    assert [(str(day), *measures) for _, day, *measures in daily_rows] == [
        ("2024-01-01", 2, 2.5),
        ("2030-01-01", 1, 5.0),
    ]


def test_backfill_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, STREAM_JOBS["distinct_votes"])
    stream.receive(vote(10, 2.0))
    pq.write_table(
        make_arrow_table(stream.job.source, [vote(10, 3.0)]),
        stream.inbox / "backfill.parquet",
    )
    one_year_ago = time.time() - 365 * 24 * 3600
    os.utime(stream.inbox / "backfill.parquet", (one_year_ago, one_year_ago))
    assert [rating for _, _, rating, _ in stream.run()] == [2.0, 3.0]


def test_every_vote_is_accepted_or_quarantined_with_reason(spark, tmp_path):
    stream = StreamHarness(spark, tmp_path, STREAM_JOBS["vote_checks"])
    stream.receive(vote(10, 9.0), vote(99, None))
    stream.receive(vote(10, 0.0), vote(10, 0.0), vote(99, 3.0))
    assert (
        collect_sorted_rows(
            stream.store.read(votes.ACCEPTED_VOTES).select("movie_id", "rating")
        )
        == [(10, 0.0)] * 2
    )
    assert collect_sorted_rows(
        stream.store.read(votes.QUARANTINED_VOTES).select("movie_id", "vote_class")
    ) == [
        (10, "out_of_bounds"),
        (99, "missing"),
        (99, "unknown_movie"),
    ]


@pytest.mark.parametrize(
    "name, count_column", [("movie_ratings", 2), ("genre_days", 2), ("vote_checks", 1)]
)
def test_micro_batch_replay_after_crash_is_idempotent(
    spark, tmp_path, name, count_column
):
    stream = StreamHarness(spark, tmp_path, STREAM_JOBS[name])
    stream.receive(vote(10, 2.0))
    rows_before_crash = stream.receive(vote(10, 3.0))
    stream.forget_micro_batch(1)
    assert stream.run() == rows_before_crash
    assert [row[count_column] for row in stream.receive(vote(10, 4.0))] == [3]


def test_failed_micro_batch_is_rolled_back_and_fully_reprocessed(spark, tmp_path):
    failures = [InjectedFailure()]

    def append_and_fail_once(batch_df, txn):
        txn.append(PAIRS, batch_df)
        if failures:
            raise failures.pop()

    job = StreamJob(
        PAIRS,
        lambda df, star, store: create_store_writer(df, store, append_and_fail_once),
        lambda store: store.read(PAIRS),
    )
    stream = StreamHarness(spark, tmp_path, job)
    with pytest.raises(StreamingQueryException):
        stream.receive((1, 1))
    assert stream.store.read(PAIRS).isEmpty()
    assert stream.run() == [(1, 1)]


def test_keyed_table_compaction_preserves_all_keys(spark, tmp_path):
    table = KeyedTable(PAIRS, ["key"], max_parts=2)
    job = StreamJob(
        PAIRS,
        lambda df, star, store: create_store_writer(df, store, table.upsert),
        table.read,
    )
    stream = StreamHarness(spark, tmp_path, job)
    for batch_num in range(1, 5):
        assert stream.receive((0, -batch_num), (batch_num, 0)) == [
            (0, -batch_num),
            *[(key + 1, 0) for key in range(batch_num)],
        ]
        assert len(stream.store.snapshot().parts(table.versions)) <= 2
