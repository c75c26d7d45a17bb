"""Lloyd's algorithm over all points, iterated until cluster assignments stop changing.

Each pass is a single aggregation shared by any number of fits, and only one row per cluster is collected to the driver.
Centroids tend to drift in one direction for many iterations, so each pass also evaluates momentum trials that
extrapolate the last step, then continues from the lowest-cost trial. This roughly halves the number of passes.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.clustering.geometry import (
    Point,
    aggregate_per_feature,
    apply_momentum,
    ranks,
    squared_distance,
    with_nearest_centroid,
)
from reelmart.functions.constants import constant_array
from reelmart.functions.draws import DeterministicRandom

log = logging.getLogger(__name__)

# Every pass lowers the cost, so a fit converges on its own. This limit only guards against cycles caused by rounding.
MAX_ITERATIONS = 1000
# One trial per factor in each pass, as a multiple of the last step. The first is the standard Lloyd iteration.
MOMENTUM_FACTORS = (0, 1, 3)
# Squared distances below this are floating-point error between a point and the mean of its duplicates.
DISTANCE_TOLERANCE = 1e-22


@dataclass(frozen=True)
class Cluster:
    """Summary statistics for the points assigned to the centroid ``centre``.

    ``cost`` is the sum of their squared distances to ``mean``. ``checksum`` detects membership changes
    between passes.
    """

    centre: Point
    mean: Point
    size: int
    cost: float
    rank_value: float
    checksum: int


@dataclass(frozen=True)
class Clustering:
    """The non-empty clusters of a fit, labelled from 0 by ascending ``rank_value``."""

    features: Sequence[str]
    clusters: Sequence[Cluster]

    @property
    def cost(self) -> float:
        return float(sum(cluster.cost for cluster in self.clusters))

    def assign(self, df: DataFrame, output_col: str) -> DataFrame:
        """Add a struct with the label, size, rank_value and mean of each row's cluster; null if any feature is null."""
        labels = ranks([cluster.rank_value for cluster in self.clusters])
        cluster_structs = constant_array(
            [
                {"label": label, **vars(cluster)}
                for label, cluster in zip(labels, self.clusters, strict=True)
            ],
            "struct<label: int, size: bigint, rank_value: double, mean: array<double>>",
        )
        distance_exprs = [
            squared_distance(self.features, cluster.centre) for cluster in self.clusters
        ]
        assignments = with_nearest_centroid(
            df, dict(enumerate(distance_exprs)), output_col
        )
        return assignments.select(
            *df.columns, F.get(cluster_structs, F.col(output_col)).alias(output_col)
        )


@dataclass
class _FitState:
    """State of one fit: its current clusters, the next centroids to evaluate, and their previous positions."""

    centres: list[Point]
    earlier: list[Point] | None = None
    clusters: dict[int, Cluster] = field(default_factory=dict)
    settled: bool = False

    def trials(self) -> list[list[Point]]:
        if not self.earlier:
            return [self.centres]
        return [
            apply_momentum(self.centres, self.earlier, momentum)
            for momentum in MOMENTUM_FACTORS
        ]


class KMeans:
    """K-means estimator for ``points``, which must have a unique ``key`` and non-null ``features``.

    Cache ``points`` first, because every pass scans them.
    """

    def __init__(
        self, points: DataFrame, key: str, features: Sequence[str], rank_by: str
    ):
        self.points = points.select(
            *features,
            F.col(rank_by).alias("rank_value"),
            F.xxhash64(key).alias("checksum"),
        )
        self.features = features

    def fit(
        self, initializations: Sequence[Sequence[Point]], seed: int
    ) -> list[Clustering]:
        """Iterate from each initialization until assignments stop changing. Empty clusters are reinitialized."""
        states = self._iterate(initializations, seed, MAX_ITERATIONS)
        if not all(state.settled for state in states):
            log.warning("K-means has not settled in %d passes", MAX_ITERATIONS)
        return [
            Clustering(self.features, list(state.clusters.values())) for state in states
        ]

    def run(self, start: Sequence[Point], iterations: int) -> Clustering:
        """Run a fixed number of iterations without momentum. Empty clusters keep their centroids."""
        (state,) = self._iterate([start], None, iterations)
        return Clustering(self.features, list(state.clusters.values()))

    def drawn_start(self, k: int, seed: int) -> list[Point]:
        """Choose up to k initial centroids with k-means++, using the origin as the first.

        Any prefix of the result is the initialization for a smaller k.
        """
        return self._draw_centres([(0.0,) * len(self.features)], k, seed)

    def _iterate(
        self,
        initializations: Sequence[Sequence[Point]],
        seed: int | None,
        max_iter: int,
    ) -> list[_FitState]:
        states = [
            _FitState(list(start), settled=not start) for start in initializations
        ]
        for _ in range(max_iter):
            active_fits = [
                (state, state.trials()) for state in states if not state.settled
            ]
            if not active_fits:
                break
            results = iter(
                self._clusters_around(
                    [centroids for _, trials in active_fits for centroids in trials]
                )
            )
            for state, trials in active_fits:
                self._advance(state, [next(results) for _ in trials], seed)
        return states

    def _advance(
        self, state: _FitState, results: list[dict[int, Cluster]], seed: int | None
    ) -> None:
        """Update ``state`` from the lowest-cost trial, or from the standard Lloyd step if that has converged.

        Momentum is disabled when ``seed`` is None.
        """
        baseline, *momentum_results = results
        k = len(state.centres)
        prev_clusters = state.clusters
        state.settled = _membership_checksums(baseline) == _membership_checksums(
            prev_clusters
        )
        candidates = (
            []
            if state.settled
            else [result for result in momentum_results if len(result) == k]
        )
        best = state.clusters = min(
            [baseline, *candidates],
            key=lambda result: sum(c.cost for c in result.values()),
        )
        if seed is None:
            state.centres = [
                best[i].mean if i in best else centroid
                for i, centroid in enumerate(state.centres)
            ]
        elif not state.settled:
            state.earlier = (
                [c.mean for c in prev_clusters.values()]
                if len(prev_clusters) == len(best) == k
                else None
            )
            state.centres = self._draw_centres([c.mean for c in best.values()], k, seed)

    def _draw_centres(self, centroids: list[Point], k: int, seed: int) -> list[Point]:
        """Sample centroids with k-means++ until there are k. Stop early only if every point is already a centroid."""
        while len(centroids) < k:
            rng = DeterministicRandom(seed, "checksum")
            sq_dist = F.col("centre_distance")
            distance_exprs = {
                i: squared_distance(self.features, centroid)
                for i, centroid in enumerate(centroids)
            }
            eligible = with_nearest_centroid(
                self.points, distance_exprs, "centre"
            ).filter(sq_dist > DISTANCE_TOLERANCE)
            weighted_sample = F.min_by(
                F.array(*self.features),
                rng.exponential(f"centre {len(centroids)}", sq_dist),
            )
            sampled_point = eligible.agg(weighted_sample).first()[0]
            if sampled_point is None:
                break
            centroids = [*centroids, tuple(sampled_point)]
        return centroids

    def _clusters_around(
        self, trials: Sequence[list[Point]]
    ) -> list[dict[int, Cluster]]:
        """Compute each trial's non-empty clusters, keyed by centroid index, in one pass over the points."""
        variance_expr = " + ".join(f"var_pop({feature})" for feature in self.features)
        stats_expr = (
            f"struct({aggregate_per_feature('avg', self.features)}, count(*), count(*) * ({variance_expr}), avg(rank_value),"
            " bit_xor(checksum))"
        )
        cluster_stats = (
            self._assign(trials).groupBy("trial", "cluster").agg(F.expr(stats_expr))
        )
        clusters_by_trial: list[dict[int, Cluster]] = [{} for _ in trials]
        for trial_id, cluster_id, (mean, *stats) in sorted(cluster_stats.collect()):
            clusters_by_trial[trial_id][cluster_id] = Cluster(
                trials[trial_id][cluster_id], tuple(mean), *stats
            )
        return clusters_by_trial

    def _assign(self, trials: Sequence[list[Point]]) -> DataFrame:
        """Return one row per point and trial, with its nearest centroid.

        Centroids are passed as data rather than inlined in generated code, so all passes reuse one compiled stage.
        Shorter lists are padded with their last centroid; the padding is never selected because ties go to the
        lowest index.
        """
        k = max(map(len, trials))
        n_features = len(self.features)
        padded_trials = [
            centroids + centroids[-1:] * (k - len(centroids)) for centroids in trials
        ]
        centroid_arrays = constant_array(
            [sum(centroids, ()) for centroids in padded_trials], "array<double>"
        )
        distance_exprs = {
            i: squared_distance(
                self.features,
                [f"centres[{i * n_features + axis}]" for axis in range(n_features)],
            )
            for i in range(k)
        }
        trial_points = self.points.select(
            "*", F.posexplode(centroid_arrays).alias("trial", "centres")
        )
        return with_nearest_centroid(trial_points, distance_exprs, "cluster")


def _membership_checksums(clusters: dict[int, Cluster]) -> set[int]:
    return {cluster.checksum for cluster in clusters.values()}
