"""Centroid initialization for k-means."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from reelmart.clustering.geometry import Point

BINS_PER_SIDE = 2048
# The inner half of the bins covers this many standard deviations on either side of the mean.
INNER_RANGE_LIMIT = 2


def init_quantile_centroids(
    points: DataFrame, features: Sequence[str], k_values: Sequence[int]
) -> list[list[Point]]:
    """For each k, split the standardized points into k quantile buckets on the first feature and return their means.

    Buckets are derived from a histogram to avoid sorting the points. Bins widen with distance from the mean, so
    outliers need no extra bins. If ties leave fewer than k buckets, the last mean is repeated.
    """
    split_col = features[0]
    bin_id = F.expr(
        f"floor({split_col} / (abs({split_col}) + {INNER_RANGE_LIMIT}) * {BINS_PER_SIDE} + 0.5) AS bin"
    )
    histogram = points.groupBy(bin_id).agg(
        F.count("*").alias("size"), *(F.sum(col).alias(col) for col in features)
    )
    k_window = Window.partitionBy("k")
    midpoint_rank = F.sum("size").over(k_window.orderBy("bin")) - F.col("size") / 2
    bucket_means = (
        histogram.withColumn("k", F.explode(F.lit(sorted(set(k_values)))))
        .withColumn(
            "band", F.floor(F.col("k") * midpoint_rank / F.sum("size").over(k_window))
        )
        .groupBy("k", "band")
        .agg(*(F.sum(col) / F.sum("size") for col in features))
    )
    centroids_by_k: dict[int, list[Point]] = {k: [] for k in k_values}
    for k, _, *mean in sorted(bucket_means.collect()):
        centroids_by_k[k].append(tuple(mean))
    return [
        centroids_by_k[k] + centroids_by_k[k][-1:] * (k - len(centroids_by_k[k]))
        for k in k_values
    ]
