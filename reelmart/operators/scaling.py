"""Feature standardization, so that no feature dominates a distance metric because of its scale."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.aggregates import deviation
from reelmart.functions.values import as_column


def fit_z_scores(
    df: DataFrame, features: Mapping[str, Column | str]
) -> dict[str, Column]:
    """Compute each feature's mean and sample standard deviation in one pass, and return z-score columns.

    Constant features map to 0 and nulls are preserved. The columns can also be applied to other DataFrames.
    """
    feature_cols = {
        name: as_column(feature).cast("double") for name, feature in features.items()
    }
    stats = df.agg(
        *[F.array(F.avg(column), deviation(column)) for column in feature_cols.values()]
    ).first()
    z_scores = {}
    for (name, column), (mean, stddev) in zip(feature_cols.items(), stats, strict=True):
        can_scale = bool(stddev) and math.isfinite(stddev)
        z_scores[name] = (
            (column - mean) / stddev if can_scale else F.when(column.isNotNull(), 0.0)
        )
    return z_scores
