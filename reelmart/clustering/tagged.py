"""K-means over numeric features plus multi-hot encoded tags, such as genre names.

Tags are free text, so their cardinality is unbounded. A centroid's coordinate for a tag is its share: the
fraction of the cluster's points that have the tag. Shares are kept in a DataFrame. The tag component of a
point's squared distance to a centroid is::

    (number of its tags) - 2 * (sum of the shares of its tags) + (sum of all squared shares)

This is computed once per distinct tag set. The points themselves are cached and never staged.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from reelmart.clustering.geometry import (
    aggregate_per_feature,
    apply_momentum,
    ranks,
    squared_distance,
    with_nearest_centroid,
)
from reelmart.clustering.kmeans import MAX_ITERATIONS, MOMENTUM_FACTORS
from reelmart.clustering.starts import init_quantile_centroids
from reelmart.functions.constants import constant_array
from reelmart.functions.draws import DeterministicRandom
from reelmart.operators.skew import skew_join
from reelmart.scratch import Stage, cached, materialize, staging

log = logging.getLogger(__name__)

# Squared distances below this are floating-point error from adding and subtracting tag shares.
DISTANCE_TOLERANCE = 1e-12


def cluster_tagged_points(
    points: DataFrame,
    key: str,
    features: Sequence[str],
    rank_by: str,
    k: int,
    seed: int,
    output_col: str,
) -> DataFrame:
    """Run k-means to convergence and return each unique ``key`` with its cluster label.

    Clusters are numbered by ascending mean of ``rank_by``. ``points`` must have standardized, non-null
    ``features`` and an array column ``tags``.
    """
    tags = F.array_sort(F.array_distinct(F.coalesce("tags", F.array()))).alias("tags")
    prepared = points.select(key, *features, F.col(rank_by).alias("rank_value"), tags)
    with cached(prepared), staging(points.sparkSession, "k-means") as stage:
        assignments, clusters = _TaggedFit(prepared, key, features, stage).run(k, seed)
        labels = ranks([cluster.rank_value for cluster in clusters])
        label_mapping = {
            cluster.cluster: label
            for cluster, label in zip(clusters, labels, strict=True)
        }
        return materialize(
            assignments.replace(label_mapping, subset="cluster").select(
                key, F.col("cluster").alias(output_col)
            )
        )


@dataclass(frozen=True)
class _ClusterState:
    """One summary row per non-empty cluster, and a DataFrame of ``(cluster, tag, share)``."""

    clusters: Sequence[Row]
    shares: DataFrame

    @property
    def membership(self) -> list[tuple]:
        return [(cluster.cluster, cluster.checksum) for cluster in self.clusters]

    @property
    def explained(self) -> float:
        """The sum of squares explained by the centroids. Maximizing it minimizes the k-means cost."""
        return sum(
            c.size * sum(x * x for x in c.mean) + c.squared_tag_counts / c.size
            for c in self.clusters
        )


class _TaggedFit:
    def __init__(
        self, points: DataFrame, key: str, features: Sequence[str], stage: Stage
    ):
        self.points = points
        self.key = key
        self.features = features
        self.stage = stage
        self.tag_sets = stage(
            points.select("tags").distinct().withColumn("tag", F.explode_outer("tags"))
        )

    def run(self, k: int, seed: int) -> tuple[DataFrame, Sequence[Row]]:
        """Return the points with their final ``cluster`` assignment, and one summary row per cluster."""
        (initial_centroids,) = init_quantile_centroids(self.points, self.features, [k])
        distances = {
            i: squared_distance(self.features, centroid)
            for i, centroid in enumerate(initial_centroids)
        }
        assignments = with_nearest_centroid(
            self.points, distances, "cluster"
        ).withColumn("trial", F.lit(0))
        if not initial_centroids:
            return assignments, []
        previous = current = self._partitions(assignments)[0]
        for _ in range(MAX_ITERATIONS):
            empty_clusters = set(distances) - {
                cluster.cluster for cluster in current.clusters
            }
            use_momentum = (
                previous is not current
                and not empty_clusters
                and len(previous.clusters) == k
            )
            assignments = self._assign(
                current,
                previous if use_momentum else current,
                MOMENTUM_FACTORS if use_momentum else MOMENTUM_FACTORS[:1],
            )
            if empty_clusters:
                assignments = self._refill(assignments, min(empty_clusters), seed)
            baseline, *momentum_trials = self._partitions(assignments)
            if baseline.membership == current.membership:
                break
            valid_trials = [
                trial for trial in momentum_trials if len(trial.clusters) == k
            ]
            previous, current = current, max(
                [baseline, *valid_trials], key=lambda trial: trial.explained
            )
        else:
            log.warning("K-means has not settled in %d passes", MAX_ITERATIONS)
        return assignments.filter("trial = 0"), baseline.clusters

    def _partitions(self, assignments: DataFrame) -> list[_ClusterState]:
        """Compute every trial's cluster state in one pass over the points. A null tag marks cluster-level totals."""
        sum_cols = ["size", "rank_value", *self.features]
        agg_exprs = [
            *(F.sum(name).alias(name) for name in sum_cols),
            F.bit_xor("checksum").alias("checksum"),
        ]
        tag_totals = self.stage(
            assignments.withColumns(
                {"size": F.lit(1), "checksum": F.xxhash64(self.key)}
            )
            .groupBy("trial", "cluster", "tags")
            .agg(*agg_exprs)
            .withColumn("tag", F.explode(F.array_prepend("tags", None)))
            .groupBy("trial", "cluster", "tag")
            .agg(*agg_exprs)
        )
        mean_exprs = [f"if(tag IS NULL, {name} / size, NULL)" for name in self.features]
        cluster_stats = tag_totals.groupBy("trial", "cluster").agg(
            F.expr("max(size) AS size"),
            F.expr("max(checksum) FILTER (WHERE tag IS NULL) AS checksum"),
            F.expr("max(rank_value / size) FILTER (WHERE tag IS NULL) AS rank_value"),
            F.expr(f"{aggregate_per_feature('max', mean_exprs)} AS mean"),
            F.expr("sum(if(tag IS NULL, 0, pow(size, 2))) AS squared_tag_counts"),
        )
        clusters_by_trial: dict[int, list[Row]] = {}
        for cluster in sorted(cluster_stats.collect()):
            clusters_by_trial.setdefault(cluster.trial, []).append(cluster)

        def compute_tag_shares(trial: int) -> DataFrame:
            size_cases = " ".join(
                f"WHEN {cluster.cluster} THEN {cluster.size}"
                for cluster in clusters_by_trial[trial]
            )
            trial_totals = tag_totals.filter(f"trial = {trial} AND tag IS NOT NULL")
            return trial_totals.selectExpr(
                "cluster", "tag", f"size / CASE cluster {size_cases} END AS share"
            )

        return [
            _ClusterState(clusters, compute_tag_shares(trial))
            for trial, clusters in clusters_by_trial.items()
        ]

    def _assign(
        self,
        current: _ClusterState,
        previous: _ClusterState,
        momentum_factors: Sequence[float],
    ) -> DataFrame:
        """Assign each point to its nearest momentum-adjusted centroid, returning one row per point and trial."""
        cluster_ids = [cluster.cluster for cluster in current.clusters]
        num_features = len(self.features)
        means, previous_means = (
            [cluster.mean for cluster in state.clusters]
            for state in (current, previous)
        )
        trials = [
            {
                "trial": trial,
                "centres": [
                    value
                    for centroid in apply_momentum(means, previous_means, momentum)
                    for value in centroid
                ],
            }
            for trial, momentum in enumerate(momentum_factors)
        ]
        distances = {
            cluster_id: squared_distance(
                self.features,
                [f"centres[{i * num_features + axis}]" for axis in range(num_features)],
            )
            + f" + by_tags[trial * {len(cluster_ids)} + {i}]"
            for i, cluster_id in enumerate(cluster_ids)
        }
        points = skew_join(
            self.points,
            self._tag_distances(current, previous, momentum_factors),
            "tags",
            spread=self.key,
        )
        trial_points = points.select(
            "*",
            F.inline(
                constant_array(trials, "struct<trial: int, centres: array<double>>")
            ),
        )
        return with_nearest_centroid(trial_points, distances, "cluster")

    def _tag_distances(
        self,
        current: _ClusterState,
        previous: _ClusterState,
        momentum_factors: Sequence[float],
    ) -> DataFrame:
        """Compute ``by_tags``: each distinct tag set's component of the squared distance, per trial and centroid."""
        previous_shares = previous.shares.selectExpr(
            "cluster", "tag", "0 AS share", "-share AS step"
        )
        combined_shares = current.shares.selectExpr("*", "share AS step").union(
            previous_shares
        )
        centroid_exprs = [
            f"if(cluster = {cluster.cluster}, share + {momentum} * step, 0)"
            for momentum in momentum_factors
            for cluster in current.clusters
        ]
        shares_by_tag = combined_shares.groupBy("tag").agg(
            F.expr(f"{aggregate_per_feature('sum', centroid_exprs)} AS shares")
        )
        share_exprs = [f"nvl(shares[{i}], 0)" for i in range(len(centroid_exprs))]
        squared_norms = shares_by_tag.selectExpr(
            aggregate_per_feature("sum", [f"pow({share}, 2)" for share in share_exprs])
        ).scalar()
        dot_products = skew_join(
            self.tag_sets, shares_by_tag, "tag", "left", spread="tags"
        ).groupBy("tags")
        dot_products = dot_products.agg(
            F.expr(f"{aggregate_per_feature('sum', share_exprs)} AS overlaps")
        ).withColumn("squared", squared_norms)
        distance_expr = "zip_with(overlaps, squared, (overlap, square) -> size(tags) - 2 * overlap + nvl(square, 0))"
        return self.stage(
            dot_products.selectExpr("tags", f"{distance_expr} AS by_tags")
        )

    def _refill(
        self, assignments: DataFrame, empty_cluster: int, seed: int
    ) -> DataFrame:
        """Reseed an empty cluster by k-means++ sampling, unless every point already coincides with a centroid."""
        distance = F.col("cluster_distance")
        sample_expr = F.min_by(
            self.key,
            DeterministicRandom(seed, self.key).exponential(
                f"centre {empty_cluster}", distance
            ),
        )
        sampled_key = (
            assignments.filter(distance > DISTANCE_TOLERANCE)
            .agg(sample_expr)
            .first()[0]
        )
        return assignments.withColumn(
            "cluster",
            F.when(F.col(self.key) == F.lit(sampled_key), empty_cluster).otherwise(
                F.col("cluster")
            ),
        )
