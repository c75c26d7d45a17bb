"""Model a rating as the global mean plus a movie offset and a user offset (rater bias)."""

from __future__ import annotations

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.concurrency import run_concurrently
from reelmart.functions.values import RATING_SCALE, clamp_rating
from reelmart.models.evaluation import EvaluationResult, evaluate
from reelmart.models.offsets import offset_model
from reelmart.operators.skew import skew_join
from reelmart.scratch import materialize
from reelmart.session import (
    ROWS_PER_PARTITION,
    SHUFFLE_PARTITIONS,
    get_shuffle_partitions,
    sql_settings,
)

# Damping shrinks an offset towards 0 as if it had this many extra votes at the mean. Ranking needs
# stronger regularization of small samples than forecasting does.
RANKING_DAMPING = 5
FORECAST_DAMPING = 2
RANKING_ITERATIONS = 10
FORECAST_ITERATIONS = 2
# Fewer, larger blocks shuffle fewer copies of each movie's offset, which pays off over many iterations.
RANKING_VOTES_PER_BLOCK = 8_000_000


def filter_valid_votes(ratings: DataFrame) -> DataFrame:
    """Keep votes with a non-null movie_id and user_id and a rating within the rating scale."""
    return ratings.filter("movie_id IS NOT NULL AND user_id IS NOT NULL").filter(
        F.col("rating").between(*RATING_SCALE)
    )


def compute_adjusted_ratings(
    ratings: DataFrame,
    iterations: int = RANKING_ITERATIONS,
    damping: float = RANKING_DAMPING,
) -> DataFrame:
    """Return each movie's raw mean rating and a rating adjusted for rater bias and low vote counts.

    Fitting alternates between user and movie offsets, holding the other set fixed.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed")
    with offset_model(
        filter_valid_votes(ratings), damping, RANKING_VOTES_PER_BLOCK
    ) as model:
        movie_offsets = model.fit_movies(iterations)
    return movie_offsets.withColumn(
        "adjusted_rating", F.col("offset") + model.mean
    ).drop("offset")


def predict_latest_month(
    ratings: DataFrame,
    iterations: int = FORECAST_ITERATIONS,
    damping: float = FORECAST_DAMPING,
) -> EvaluationResult:
    """Train on all earlier months, predict the latest month and evaluate against a movie-mean baseline.

    Each iteration updates the movie offsets and then the user offsets, holding the other set fixed.
    The partition count grows with the vote count to bound task size, even if the session's setting is low.
    """
    if iterations < 1:
        raise ValueError("At least one iteration is needed")
    spark = ratings.sparkSession
    votes = filter_valid_votes(ratings)
    num_votes, latest_month = votes.agg(
        F.count("*"), F.trunc(F.max("received_on"), "month").cast("string")
    ).first()
    is_test = F.col("received_on") >= F.lit(latest_month).cast("date")
    test_pairs = (
        votes.filter(is_test)
        .groupBy("movie_id", "user_id")
        .agg(F.avg("rating").alias("actual_rating"))
    )
    num_partitions = max(
        get_shuffle_partitions(spark), math.ceil(num_votes / ROWS_PER_PARTITION)
    )
    with sql_settings(spark, {SHUFFLE_PARTITIONS: str(num_partitions)}):
        with offset_model(votes.filter(~is_test), damping, ROWS_PER_PARTITION) as model:
            movie_offsets = model.fit_movies(iterations)
            user_offsets, actuals = run_concurrently(
                spark,
                partial(model.fit_users, movie_offsets),
                partial(materialize, test_pairs),
            )
        predictions = materialize(
            _score_pairs(actuals, movie_offsets, user_offsets, model.mean)
        )
    metrics = evaluate(predictions, "actual_rating", "predicted_rating", "movie_mean")
    return EvaluationResult(predictions.drop("movie_mean"), metrics)


def _score_pairs(
    pairs: DataFrame,
    movie_offsets: DataFrame,
    user_offsets: DataFrame,
    global_mean: float,
) -> DataFrame:
    """Add predicted_rating and movie_mean to each movie-user pair. Unseen movies and users get a zero offset."""
    movie_offsets = movie_offsets.withColumnRenamed("offset", "movie_offset")
    user_offsets = user_offsets.withColumnRenamed("offset", "user_offset")
    with_movie_offsets = skew_join(
        pairs, movie_offsets.drop("vote_count"), "movie_id", "left", spread="user_id"
    )
    return skew_join(
        with_movie_offsets, user_offsets, "user_id", "left", spread="movie_id"
    ).select(
        *pairs.columns,
        clamp_rating(
            F.expr("nvl(movie_offset, 0) + nvl(user_offset, 0)") + global_mean
        ).alias("predicted_rating"),
        F.coalesce("avg_rating", F.lit(global_mean)).alias("movie_mean"),
    )
