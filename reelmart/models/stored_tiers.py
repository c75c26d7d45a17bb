"""Build a model from the tiers stored in the warehouse, to classify new movies and evaluate cluster quality."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from reelmart.functions.aggregates import deviation, has_multiple_values
from reelmart.models.tiers import HAS_MEASURES, MEASURES, TIER_COUNT
from reelmart.operators import facts
from reelmart.schemas import BIGINT, DIM_MOVIE, DOUBLE, INT, define_table
from reelmart.scratch import materialize
from reelmart.sources.tables import TableSource

# One row per tier, plus a grand total row with a null tier. Array elements are in MEASURES order.
TIER_STATISTICS = define_table(
    "tier_statistics",
    rating_cluster=INT,
    size=BIGINT,
    means=ArrayType(DOUBLE),
    variances=ArrayType(DOUBLE),
    deviations=ArrayType(DOUBLE),
)


def get_tier_members(star: TableSource) -> DataFrame:
    """Return the current tier and measures of each movie that has a valid tier and all three measures."""
    popularity = star.read(DIM_MOVIE).selectExpr(
        "movie_key", "popularity_score AS popularity"
    )
    return (
        facts.get_current_facts(star, "rating_cluster", "avg_rating", "rating_count")
        .join(popularity, "movie_key")
        .filter(f"rating_cluster BETWEEN 0 AND {TIER_COUNT - 1} AND {HAS_MEASURES}")
        .select("rating_cluster", *[F.col(name).cast("double") for name in MEASURES])
    )


def compute_tier_statistics(tier_members: DataFrame) -> DataFrame:
    """Compute ``TIER_STATISTICS`` in one pass. The mean of a constant measure has no floating-point error."""
    means = [
        F.when(has_multiple_values(name), F.avg(name)).otherwise(F.min(name))
        for name in MEASURES
    ]
    variances = [
        F.when(has_multiple_values(name), F.var_pop(name)).otherwise(0.0)
        for name in MEASURES
    ]
    return tier_members.rollup("rating_cluster").agg(
        F.count("*").alias("size"),
        F.array(*means).alias("means"),
        F.array(*variances).alias("variances"),
        F.array(*map(deviation, MEASURES)).alias("deviations"),
    )


@dataclass(frozen=True)
class TierModel:
    """Nearest-centroid model that scales each measure by its overall standard deviation, ignoring constant ones."""

    tiers: Sequence[Row]
    deviations: Sequence[float | None]

    @classmethod
    def from_statistics(cls, tier_statistics: DataFrame) -> TierModel:
        rows = tier_statistics.collect()
        overall_stddevs = [row.deviations for row in rows if row.rating_cluster is None]
        tiers = sorted(row for row in rows if row.rating_cluster is not None)
        return cls(tiers, overall_stddevs[0] if overall_stddevs else [])

    def distance(self, tier: Row) -> Column:
        """Return a row's squared distance to the tier's centroid."""
        measure_stats = zip(MEASURES, tier.means, self.deviations, strict=True)
        return sum(
            (
                ((F.col(name) - mean) / stddev) ** 2
                for name, mean, stddev in measure_stats
                if stddev
            ),
            F.lit(0.0),
        )

    def mean_distance(self, tier: Row) -> Column:
        """Return a row's mean squared distance to the tier's movies: squared centroid distance plus tier variance."""
        measure_stats = zip(tier.variances, self.deviations, strict=True)
        return self.distance(tier) + sum(
            variance / stddev**2 for variance, stddev in measure_stats if stddev
        )

    def classify(self, measures: DataFrame) -> DataFrame:
        """Assign each movie with all three measures to its nearest tier. The result is empty if there are no tiers."""
        candidates = [
            F.struct(
                self.distance(tier).alias("sq_distance"),
                F.lit(tier.rating_cluster).alias("rating_cluster"),
            )
            for tier in self.tiers
        ]
        nearest = F.array_min(
            F.array(*candidates).cast(
                "array<struct<sq_distance: double, rating_cluster: int>>"
            )
        )
        return (
            measures.filter(F.expr(HAS_MEASURES) & F.lit(bool(self.tiers)))
            .withColumn("nearest", nearest)
            .select("movie_id", "nearest.rating_cluster", "nearest.sq_distance")
        )


def silhouettes(star: TableSource) -> DataFrame:
    """Compute each tier's exact mean silhouette score using squared distance, in two passes with no pairwise join."""
    movies = materialize(get_tier_members(star))
    model = TierModel.from_statistics(compute_tier_statistics(movies))
    silhouette = F.lit(0.0)
    for tier in model.tiers:
        inter_distances = [
            model.mean_distance(other) for other in model.tiers if other is not tier
        ]
        if inter_distances and tier.size > 1:
            intra_distance = model.mean_distance(tier) * (tier.size / (tier.size - 1))
            neighbor_distance = F.array_min(F.array(*inter_distances))
            score = F.coalesce(
                F.try_divide(
                    neighbor_distance - intra_distance,
                    F.greatest(intra_distance, neighbor_distance),
                ),
                F.lit(0.0),
            )
            silhouette = F.when(
                F.col("rating_cluster") == tier.rating_cluster, score
            ).otherwise(silhouette)
    return movies.groupBy("rating_cluster").agg(
        F.count("*").alias("movie_count"), F.avg(silhouette).alias("silhouette")
    )
