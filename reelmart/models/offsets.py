"""Fit movie and user offsets (bias terms) by alternating updates, shuffling the votes only once.

Votes are partitioned into blocks by user, so user offsets are computed and applied locally. Each iteration shuffles
only two values per movie and block: the movie's offset to the block, and its residual sum back. These are packed into
one array per block and movie group. Both sides know each movie's array index, so no ids are shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.values import RATING_SCALE
from reelmart.operators.ratings import rating_salt_expr
from reelmart.operators.skew import HotKeys
from reelmart.scratch import cached, materialize, staging
from reelmart.session import choose_num_partitions, sql_settings

MAX_HASHED_OFFSETS = 2_000_000
MOVIES_PER_GROUP = 512

# Avoid a shuffle when joining on a superset of the partition key, and use sort aggregation on already sorted input.
PRESERVE_PARTITIONING_CONF = {
    "spark.sql.requireAllClusterKeysForCoPartition": "false",
    "spark.sql.execution.replaceHashWithSortAgg": "true",
}


@contextmanager
def offset_model(
    votes: DataFrame, damping: float, votes_per_block: int
) -> Iterator[OffsetModel]:
    """Partition and cache valid votes for fitting.

    Larger blocks shuffle less per iteration but need more memory per task.
    """
    spark = votes.sparkSession
    votes = votes.select("movie_id", "user_id", "rating")
    distinct_counts = [F.approx_count_distinct(key) for key in ("movie_id", "user_id")]
    num_votes, mean, num_movies, num_users = votes.agg(
        F.count("*"), F.avg("rating"), *distinct_counts
    ).first()
    min_blocks = math.ceil(
        max(
            num_votes / votes_per_block, max(num_movies, num_users) / MAX_HASHED_OFFSETS
        )
    )
    num_blocks = max(choose_num_partitions(spark, 0), min_blocks)
    group_expr = F.pmod(
        F.xxhash64("movie_id"), F.lit(max(num_blocks, num_movies // MOVIES_PER_GROUP))
    )

    hot_users = HotKeys.find(votes, ["user_id"], num_blocks)
    partitioned_votes = (
        hot_users.salt(votes, rating_salt_expr())
        .select(
            *votes.columns,
            F.pmod(F.hash(*hot_users.join_keys), F.lit(num_blocks)).alias("block"),
        )
        .repartitionById(num_blocks, "block")
        .withColumn("group", group_expr)
        .withColumn(
            "place",
            F.dense_rank().over(
                Window.partitionBy("block", "group").orderBy("movie_id")
            ),
        )
    )
    with sql_settings(spark, PRESERVE_PARTITIONING_CONF), _eager_cache(
        partitioned_votes
    ) as cached_votes:
        totals = cached_votes.groupBy("block", "group", "movie_id").agg(
            F.min("place").alias("place"),
            F.count("*").alias("vote_count"),
            F.sum("rating").alias("stars"),
        )
        with _eager_cache(
            totals.repartition(num_blocks, "group").sortWithinPartitions(
                "block", "group"
            )
        ) as cached_totals:
            yield OffsetModel(
                cached_votes,
                cached_totals,
                num_blocks,
                group_expr,
                hot_users,
                mean if num_votes else sum(RATING_SCALE) / 2,
                damping,
            )


@dataclass(frozen=True)
class OffsetModel:
    """Additive model of movie and user rating offsets.

    ``votes`` is partitioned by block. ``totals`` has one row per movie and block, and is partitioned by group.
    """

    votes: DataFrame
    totals: DataFrame
    blocks: int
    group: Column
    hot_users: HotKeys
    mean: float
    damping: float

    def fit_movies(self, iterations: int) -> DataFrame:
        """Return each movie's vote_count, avg_rating and fitted offset, with user offsets initialized to zero.

        Each iteration is written to shared storage, so executor loss recomputes at most one iteration.
        """
        movie_offsets = self._per_movie(
            self.totals, F.col("stars") - F.col("vote_count") * self.mean
        )
        with staging(self.votes.sparkSession, "offsets") as stage:
            for _ in range(iterations - 1):
                movie_offsets = self._movies_given(
                    self._users_given(stage(movie_offsets.select("movie_id", "offset")))
                )
            return materialize(movie_offsets)

    def fit_users(self, movie_offsets: DataFrame) -> DataFrame:
        """Fit each user's offset from the result of ``fit_movies``."""
        user_offsets = (
            self._users_given(movie_offsets)
            .drop("block")
            .repartition(self.blocks, "user_id")
        )
        return materialize(user_offsets.dropDuplicates(["user_id"]))

    def _users_given(self, movie_offsets: DataFrame) -> DataFrame:
        """Compute user offsets, with one row per user and block. Only hot users span multiple blocks."""
        offsets_by_group = movie_offsets.select(
            self.group.alias("group"), "movie_id", "offset"
        ).repartition(self.blocks, "group")
        block_offsets = self.totals.join(
            offsets_by_group.hint("shuffle_hash"), ["group", "movie_id"]
        )
        votes_with_offsets = _unpack(
            self.votes,
            _pack(block_offsets, "offset").repartitionById(self.blocks, "block"),
            "offset",
        )
        offset_expr = self._residual() / (F.count("*") + self.damping)
        user_offsets = votes_with_offsets.groupBy("block", "user_id").agg(
            offset_expr.alias("offset")
        )
        hot_hashes = [
            key_hash
            for hashes in self.hot_users.hashes_by_slices.values()
            for key_hash in hashes
        ]
        if not hot_hashes:
            return user_offsets
        hot_offsets = (
            votes_with_offsets.filter(F.expr(self.hot_users.key_hash).isin(hot_hashes))
            .groupBy("user_id")
            .agg(offset_expr.alias("hot"))
        )
        joined = user_offsets.join(F.broadcast(hot_offsets), "user_id", "left")
        return joined.select(
            "block", "user_id", F.coalesce("hot", "offset").alias("offset")
        )

    def _movies_given(self, user_offsets: DataFrame) -> DataFrame:
        votes_with_offsets = self.votes.join(
            user_offsets.hint("shuffle_hash"), ["block", "user_id"]
        )
        residual_sums = votes_with_offsets.groupBy("block", "group", "movie_id").agg(
            self._residual().alias("residual")
        )
        totals_with_residuals = _unpack(
            self.totals,
            _pack(residual_sums, "residual").repartition(self.blocks, "group"),
            "residual",
        )
        return self._per_movie(totals_with_residuals, F.col("residual"))

    def _per_movie(self, totals: DataFrame, residual: Column) -> DataFrame:
        vote_count = F.sum("vote_count")
        offset_expr = F.sum(residual) / (vote_count + self.damping)
        agg_exprs = [
            vote_count.alias("vote_count"),
            (F.sum("stars") / vote_count).alias("avg_rating"),
            offset_expr.alias("offset"),
        ]
        return totals.groupBy("group", "movie_id").agg(*agg_exprs).drop("group")

    def _residual(self) -> Column:
        """Sum the rating residuals after subtracting the global mean and the joined movie or user ``offset``."""
        return F.sum(F.col("rating") - self.mean - F.col("offset"))


@contextmanager
def _eager_cache(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` eagerly. Spark only uses a cache's partitioning and sort order once it is materialized."""
    with cached(rows) as cached_df:
        cached_df.count()
        yield cached_df


def _pack(rows: DataFrame, value_col: str) -> DataFrame:
    """Collect ``value_col`` into one array per block and group, ordered by movie_id."""
    sorted_structs = F.sort_array(F.collect_list(F.struct("movie_id", value_col)))
    return (
        rows.sortWithinPartitions("block", "group")
        .groupBy("block", "group")
        .agg(sorted_structs[value_col].alias(value_col))
    )


def _unpack(rows: DataFrame, packed: DataFrame, value_col: str) -> DataFrame:
    """Add ``value_col`` to each row by looking up its movie's index in the packed array."""
    joined = rows.join(packed.hint("shuffle_hash"), ["block", "group"])
    return joined.withColumn(value_col, F.element_at(value_col, F.col("place")))
