"""Evaluate a model against a simple baseline on held-out data."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class ErrorMetrics:
    """Model and baseline RMSE. Both are None if the test set is empty."""

    test_rows: int
    model_rmse: float | None
    baseline: str
    baseline_rmse: float | None


@dataclass(frozen=True)
class EvaluationResult:
    predictions: DataFrame
    errors: ErrorMetrics


def evaluate(
    test_df: DataFrame, label_col: str, prediction_col: str, baseline_col: str
) -> ErrorMetrics:
    def rmse(column: str) -> Column:
        return F.sqrt(F.avg((F.col(column) - F.col(label_col)) ** 2))

    row_count, model_rmse, baseline_rmse = test_df.agg(
        F.count("*"), rmse(prediction_col), rmse(baseline_col)
    ).first()
    return ErrorMetrics(row_count, model_rmse, baseline_col, baseline_rmse)
