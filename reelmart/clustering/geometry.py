"""Row-to-centroid distances, expressed as SQL strings because they are rebuilt on every iteration."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

Point = tuple[float, ...]


def squared_distance(features: Sequence[str], centroid: Sequence[float | str]) -> str:
    """Build SQL for a row's squared Euclidean distance to a centroid given as numbers or SQL expressions."""
    coordinates = [
        value if isinstance(value, str) else f"({value!r}D)" for value in centroid
    ]
    diffs = [
        f"({feature} - {coordinate})"
        for feature, coordinate in zip(features, coordinates, strict=True)
    ]
    return " + ".join(f"{diff} * {diff}" for diff in diffs)


def aggregate_per_feature(agg_name: str, features: Sequence[str]) -> str:
    """Build a SQL array expression that applies the named aggregate function to each feature."""
    return "array(" + ", ".join(f"{agg_name}({feature})" for feature in features) + ")"


def with_nearest_centroid(
    df: DataFrame, distance_exprs: Mapping[int, str], output_col: str
) -> DataFrame:
    """Add the nearest centroid's index as ``output_col`` and the distance to it as ``<output_col>_distance``.

    Ties go to the first centroid listed. Both columns are null if there are no centroids.
    """
    min_distance_col = f"{output_col}_distance"
    if not distance_exprs:
        return df.selectExpr(
            "*", f"double(NULL) AS {min_distance_col}", f"int(NULL) AS {output_col}"
        )
    distance_cols = {index: f"_distance_{index}" for index in distance_exprs}
    when_clauses = " ".join(
        f"WHEN {column} THEN {index}" for index, column in distance_cols.items()
    )
    return (
        df.selectExpr(
            "*",
            *[
                f"{distance_exprs[index]} AS {column}"
                for index, column in distance_cols.items()
            ],
        )
        .selectExpr(
            "*",
            f"least(NULL, {', '.join(distance_cols.values())}) AS {min_distance_col}",
        )
        .selectExpr("*", f"CASE {min_distance_col} {when_clauses} END AS {output_col}")
        .drop(*distance_cols.values())
    )


def apply_momentum(
    centroids: Sequence[Point], prev_centroids: Sequence[Point], momentum: float
) -> list[Point]:
    """Extrapolate each centroid by ``momentum`` times its displacement from its previous position."""
    return [
        tuple(
            curr + momentum * (curr - prev)
            for curr, prev in zip(centroid, prev_centroid, strict=True)
        )
        for centroid, prev_centroid in zip(centroids, prev_centroids, strict=True)
    ]


def ranks(values: Sequence[float]) -> list[int]:
    """Return each value's zero-based ascending rank, breaking ties by input order."""
    sorted_indices = sorted(range(len(values)), key=values.__getitem__)
    return [sorted_indices.index(index) for index in range(len(values))]
