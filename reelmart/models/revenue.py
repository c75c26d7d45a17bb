"""Estimate missing revenue with ridge regression on budget, popularity and ratings."""

from __future__ import annotations

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.models.evaluation import EvaluationResult, evaluate
from reelmart.operators.scaling import fit_z_scores
from reelmart.scratch import checkpoint

FIRST_TEST_YEAR = 2020
RIDGE_PENALTY = 0.01
# Values more than this many standard deviations from the mean are likely data entry errors.
OUTLIER_STDDEVS = 4
FEATURE_EXPRESSIONS = {
    "budget": "ln(budget)",
    "popularity": "ln(if(popularity >= 0, popularity + 1, NULL))",
    "rating": "if(avg_rating BETWEEN 0 AND 5, avg_rating, NULL)",
    "votes": "ln(nvl(rating_count, 0) + 1)",
}


def estimate(
    measures: DataFrame, first_test_year: int = FIRST_TEST_YEAR
) -> EvaluationResult:
    """Predict log revenue for every movie with a budget, training on releases before ``first_test_year``.

    Later releases form the test set. The baseline is a least-squares fit on log budget alone.
    """
    split_expr = (
        F.when(F.col("revenue").isNull(), "missing")
        .when(F.year("release_date") >= first_test_year, "test")
        .otherwise("train")
    )
    movies = checkpoint(
        measures.filter("budget IS NOT NULL").select(
            "movie_id",
            split_expr.alias("movie_set"),
            "revenue",
            F.log("revenue").alias("log_revenue"),
            *[
                F.expr(feature_sql).alias(name)
                for name, feature_sql in FEATURE_EXPRESSIONS.items()
            ],
        )
    )
    train_df = movies.filter("movie_set = 'train'")
    train_count, slope, intercept = train_df.selectExpr(
        "count(*)",
        "nvl(regr_slope(log_revenue, budget), 0)",
        "nvl(regr_intercept(log_revenue, budget), avg(log_revenue))",
    ).first()
    predictions = movies.withColumns(
        {
            "predicted_log_revenue": (
                _fit(train_df) if train_count else F.lit(None).cast("double")
            ),
            "budget_line": F.col("budget") * slope + F.lit(intercept),
        }
    )
    metrics = evaluate(
        predictions.filter("movie_set = 'test'"),
        "log_revenue",
        "predicted_log_revenue",
        "budget_line",
    )
    return EvaluationResult(
        predictions.select("movie_id", "movie_set", "revenue", "predicted_log_revenue"),
        metrics,
    )


def _fit(train_df: DataFrame) -> Column:
    """Fit the ridge regression and return its prediction expression.

    Outliers get separate coefficients so they do not distort the main ones.
    """
    features = []
    for z_score in fit_z_scores(
        train_df, {name: name for name in FEATURE_EXPRESSIONS}
    ).values():
        is_outlier = F.abs(z_score) > OUTLIER_STDDEVS
        features += [
            F.when(~is_outlier, z_score).otherwise(0.0),
            F.when(is_outlier, z_score).otherwise(0.0),
        ]
    train_vectors = train_df.select(
        array_to_vector(F.array(*features)).alias("features"), "log_revenue"
    )
    model = LinearRegression(labelCol="log_revenue", regParam=RIDGE_PENALTY).fit(
        train_vectors
    )
    feature_weights = zip(features, model.coefficients.toArray().tolist(), strict=True)
    return sum(
        (feature * weight for feature, weight in feature_weights),
        F.lit(model.intercept),
    )
