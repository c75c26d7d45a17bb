"""Test that bias fitting is exact on skewed votes, with low shuffle volume and small tasks. All votes are synthetic."""

import json
from collections.abc import Callable
from pathlib import Path

import pandas as pd
import pytest
from pyspark.sql import DataFrame

from reelmart.models import raters
from reelmart.queries import models, models_sql
from reelmart.schemas import RAW_RATINGS
from reelmart.session import ROWS_PER_PARTITION, SHUFFLE_PARTITIONS, sql_settings
from tests.deliveries import vote
from tests.support import assert_matches_sql, assert_same_rows, make_df, write_tables

pytestmark = pytest.mark.usefixtures("like_a_large_cluster")


def collect_task_metrics(
    spark, log_dir: Path, action: Callable[[], object]
) -> list[dict]:
    """Run ``action`` and return its task metrics from an event log written to the new directory ``log_dir``."""
    log_dir.mkdir()
    jvm = spark._jvm
    spark_context = spark.sparkContext._jsc.sc()
    conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(log_dir.as_uri()), conf
    )
    listener.start()
    spark_context.listenerBus().waitUntilEmpty()
    spark_context.addSparkListener(listener)
    try:
        action()
        spark_context.listenerBus().waitUntilEmpty()
    finally:
        spark_context.removeSparkListener(listener)
        listener.stop()
    events = map(json.loads, (log_dir / "events").read_text().splitlines())
    return [event["Task Metrics"] for event in events if "Task Metrics" in event]


def generate_uniform_votes(spark, num_votes: int, movies: int, users: int) -> DataFrame:
    return spark.range(num_votes, numPartitions=4).selectExpr(
        f"pmod(xxhash64(id, 1), {movies}) AS movie_id",
        f"pmod(xxhash64(id, 2), {users}) AS user_id",
        "(1 + pmod(xxhash64(id, 3), 10)) / 2 AS rating",
        "date_add(DATE '2023-01-01', int(id % 365)) AS received_on",
    )


def generate_skewed_votes() -> list[dict]:
    """Return votes dominated by one hot user and one hot movie, with many duplicates of one vote for that pair."""
    base_votes = [vote(n % 41, 0.5 + n % 10 / 2, user_id=n % 67) for n in range(400)]
    hot_user_votes = [vote(n % 53 - 5, 0.5 + n % 3, user_id=-1) for n in range(500)]
    hot_movie_votes = [vote(7, 3.0 + n % 3, user_id=n) for n in range(300)]
    return [
        *base_votes,
        *hot_user_votes,
        *hot_movie_votes,
        *[vote(7, 5.0, user_id=-1)] * 200,
    ]


def test_shuffle_bytes_per_iteration_scale_with_movies_not_users(spark, tmp_path):
    votes_df = generate_uniform_votes(spark, 100_000, movies=5000, users=30_000)

    def measure_shuffle_bytes(iterations: int) -> int:
        tasks = collect_task_metrics(
            spark,
            tmp_path / f"{iterations}",
            lambda: raters.compute_adjusted_ratings(votes_df, iterations),
        )
        return sum(
            task["Shuffle Write Metrics"]["Shuffle Bytes Written"] for task in tasks
        )

    assert 0 < measure_shuffle_bytes(3) - measure_shuffle_bytes(2) < 5000 * 80


def test_adjusted_ratings_are_exact_when_user_spans_multiple_blocks(spark, tmp_path):
    tables_dir = write_tables(tmp_path, raw_ratings=generate_skewed_votes())
    assert_matches_sql(
        models.rater_adjusted_ratings(spark, tables_dir),
        tables_dir,
        models_sql.RATER_ADJUSTED_RATINGS,
    )


def test_forecast_tasks_do_not_exceed_partition_row_limit(spark, tmp_path):
    votes_df = generate_uniform_votes(
        spark, ROWS_PER_PARTITION * 6 // 5, movies=2000, users=2000
    )
    with sql_settings(spark, {SHUFFLE_PARTITIONS: "1"}):
        tasks = collect_task_metrics(
            spark,
            tmp_path / "log",
            lambda: raters.predict_latest_month(votes_df, iterations=1),
        )
    assert (
        0
        < max(task["Shuffle Read Metrics"]["Total Records Read"] for task in tasks)
        <= ROWS_PER_PARTITION
    )


def test_forecasts_are_exact_when_user_spans_multiple_blocks(spark):
    train_pdf = pd.DataFrame(generate_skewed_votes())
    global_mean = train_pdf.rating.mean()

    def fit_biases(key: str, other_biases: pd.Series | float) -> pd.Series:
        residuals = (train_pdf.rating - global_mean - other_biases).groupby(
            train_pdf[key]
        )
        return residuals.sum() / (residuals.size() + raters.FORECAST_DAMPING)

    user_biases = fit_biases(
        "user_id", train_pdf.movie_id.map(fit_biases("movie_id", 0.0))
    )
    movie_biases = fit_biases("movie_id", train_pdf.user_id.map(user_biases))
    user_biases = fit_biases("user_id", train_pdf.movie_id.map(movie_biases))

    pairs = [(movie, user) for movie in (3, 7, 999) for user in (-1, 5, 999)]
    holdout_votes = [
        vote(movie, 4.0, user_id=user, received_on="2024-02-01")
        for movie, user in pairs
    ]
    predictions_df = raters.predict_latest_month(
        make_df(spark, RAW_RATINGS, generate_skewed_votes() + holdout_votes)
    ).predictions
    expected = [
        (
            movie,
            user,
            4.0,
            global_mean + movie_biases.get(movie, 0) + user_biases.get(user, 0),
        )
        for movie, user in pairs
    ]
    assert_same_rows(predictions_df.collect(), expected)
