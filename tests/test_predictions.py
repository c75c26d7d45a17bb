"""Test the predictive models against their baselines on held-out rows and check for data leakage."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from reelmart.models import raters, revenue
from reelmart.queries import models, models_sql, transform_sql
from reelmart.queries.workspace import get_movie_measures
from reelmart.schemas import MOVIE_FACTS, RAW_RATINGS
from reelmart.sources.tables import ParquetFolder
from tests.deliveries import vote
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    make_df,
    collect_sorted_rows,
    fetch_sql_df,
)


def rmse(actual: pd.Series, predicted: pd.Series) -> float:
    return float(np.sqrt(np.mean((actual - predicted) ** 2)))


def test_every_held_out_pair_gets_a_rating_within_bounds(spark, tables_dir):
    predictions_df = models.predict_ratings(spark, tables_dir)
    expected_sql = f"SELECT * EXCLUDE (movie_mean) FROM ({models_sql.HELD_OUT_RATINGS})"
    assert_matches_sql(
        predictions_df.drop("predicted_rating"), tables_dir, expected_sql
    )
    assert all(0.5 <= row.predicted_rating <= 5 for row in predictions_df.collect())


@pytest.mark.parametrize("size", ["sample_tables", "large_tables"])
def test_rating_model_outperforms_movie_mean_baseline(spark, request, size):
    tables_dir = request.getfixturevalue(size)
    model = raters.predict_latest_month(
        ParquetFolder(spark, tables_dir).read(RAW_RATINGS)
    )
    predictions = model.predictions.toPandas()
    held_out = fetch_sql_df(tables_dir, models_sql.HELD_OUT_RATINGS)
    assert model.errors.model_rmse == pytest.approx(
        rmse(predictions.actual_rating, predictions.predicted_rating)
    )
    assert model.errors.baseline_rmse == pytest.approx(
        rmse(held_out.actual_rating, held_out.movie_mean)
    )
    assert model.errors.model_rmse < model.errors.baseline_rmse


def test_default_iterations_give_lower_rmse_than_single_iteration(spark, large_tables):
    votes_df = ParquetFolder(spark, large_tables).read(RAW_RATINGS)
    single_iteration_model = raters.predict_latest_month(votes_df, iterations=1)
    assert (
        raters.predict_latest_month(votes_df).errors.model_rmse
        < single_iteration_model.errors.model_rmse
    )


def test_held_out_ratings_do_not_affect_predictions(spark, small_tables):
    votes_df = raters.filter_valid_votes(
        ParquetFolder(spark, small_tables).read(RAW_RATINGS)
    )
    latest_month = votes_df.agg(F.trunc(F.max("received_on"), "month")).first()[0]
    altered_df = votes_df.withColumn(
        "rating",
        F.when(F.col("received_on") >= latest_month, 0.5).otherwise(F.col("rating")),
    )
    expected_df, actual_df = (
        raters.predict_latest_month(df).predictions.drop("actual_rating")
        for df in (votes_df, altered_df)
    )
    assert_same_rows(expected_df.collect(), actual_df.collect())


def test_predicts_scale_midpoint_without_training_votes(spark):
    model = raters.predict_latest_month(
        make_df(spark, RAW_RATINGS, [vote(1, 5.0), vote(1, 4.0)])
    )
    assert collect_sorted_rows(model.predictions) == [(1, 1, 4.5, 2.75)]


def test_every_movie_with_a_budget_gets_a_finite_revenue_estimate(spark, tables_dir):
    predictions_df = models.estimate_missing_revenue(spark, tables_dir)
    assert_matches_sql(
        predictions_df.drop("predicted_log_revenue"),
        tables_dir,
        models_sql.REVENUE_MODEL_SETS,
    )
    assert np.isfinite(predictions_df.toPandas().predicted_log_revenue).all()


@pytest.mark.parametrize(
    "size, allowance", [("sample_tables", 1.05), ("large_tables", 1.0)]
)
def test_revenue_rmse_is_within_tolerance_of_budget_regression_baseline(
    spark, request, size, allowance
):
    tables_dir = request.getfixturevalue(size)
    model = revenue.estimate(get_movie_measures(spark, tables_dir))
    log_amounts_sql = f"SELECT movie_id, ln(budget) AS log_budget, ln(revenue) AS log_revenue FROM ({transform_sql.CLEAN_MOVIES})"
    movies = model.predictions.toPandas().merge(
        fetch_sql_df(tables_dir, log_amounts_sql)
    )
    train, test = (movies[movies.movie_set == split] for split in ("train", "test"))
    baseline = np.polyval(
        np.polyfit(train.log_budget, train.log_revenue, 1), test.log_budget
    )

    assert model.errors.model_rmse == pytest.approx(
        rmse(test.log_revenue, test.predicted_log_revenue)
    )
    assert model.errors.baseline_rmse == pytest.approx(rmse(test.log_revenue, baseline))
    assert model.errors.model_rmse < allowance * model.errors.baseline_rmse


def test_held_out_revenues_do_not_affect_estimates(spark, small_tables):
    measures_df = get_movie_measures(spark, small_tables)
    altered_df = measures_df.withColumn(
        "revenue", F.expr("if(year(release_date) >= 2020, revenue * 7, revenue)")
    )
    expected_df, actual_df = (
        revenue.estimate(df).predictions.drop("revenue")
        for df in (measures_df, altered_df)
    )
    assert_same_rows(expected_df.collect(), actual_df.collect())


@pytest.mark.parametrize(
    "known, expected",
    [([], None), ([5000], np.log(5000)), ([5000, 5000], np.log(5000))],
)
def test_revenue_estimates_with_little_or_no_training_data(spark, known, expected):
    movies = [
        {"movie_id": movie_id, "budget": 2000, "revenue": amount}
        for movie_id, amount in enumerate([None, *known])
    ]
    predictions_df = revenue.estimate(make_df(spark, MOVIE_FACTS, movies)).predictions
    assert [
        row.predicted_log_revenue for row in predictions_df.collect()
    ] == pytest.approx([expected] * len(movies))
