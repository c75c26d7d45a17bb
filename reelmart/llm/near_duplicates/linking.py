"""Cluster near-duplicate texts from their LSH buckets without enumerating every pair in a bucket.

The result is equivalent to verifying every pair in every bucket. A pair can be skipped once other edges have put
both texts in the same cluster, so candidate pairs are verified in three passes, most likely matches first:

1. each text's top-ranked candidates among its bucket neighbours and the bucket hubs (the most typical texts);
2. the rest of those candidates;
3. any pairs within a bucket that still span two clusters.

A group of near duplicates is connected by the first two passes, whose cost is linear in the group's size.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.llm.near_duplicates.components import connected_components
from reelmart.llm.near_duplicates.similarity import Similarity, verified
from reelmart.llm.near_duplicates.tfidf import PARITY_WORDS, SKETCH_BITS
from reelmart.operators.skew import salted_join
from reelmart.scratch import Stage

CLOSEST_PARTNERS = 2
TEXTS_PER_SLICE = 1024


def link_near_duplicates(
    vectors: DataFrame, similarity: Similarity, stage: Stage
) -> DataFrame:
    """Return ``(node, other)`` for each text clustered with a lower node ID, where ``other`` is the cluster label."""
    members = stage(_bucket_members(vectors, similarity))
    candidates = stage(_generate_candidate_pairs(members, similarity))
    rank = F.row_number().over(
        Window.partitionBy("node").orderBy(F.desc("agreement"), "other")
    )
    top_pairs = stage(
        _deduplicate_pairs(
            candidates.withColumn("rank", rank).filter(
                F.col("rank") <= CLOSEST_PARTNERS
            )
        )
    )
    clusters = connected_components(verified(top_pairs, vectors, similarity), stage)

    def merge_clusters(
        clusters: DataFrame, pairs: DataFrame, checked_pairs: DataFrame
    ) -> DataFrame:
        new_pairs = stage(
            _deduplicate_pairs(pairs).join(
                checked_pairs, ["node", "other"], "left_anti"
            )
        )
        if new_pairs.isEmpty():
            return clusters
        return connected_components(
            clusters.union(verified(new_pairs, vectors, similarity)), stage
        )

    clusters = merge_clusters(
        clusters, _filter_cross_cluster_pairs(candidates, vectors, clusters), top_pairs
    )
    labelled_members = stage(with_cluster_label(members, clusters))
    return merge_clusters(
        clusters,
        _remaining_pairs(labelled_members, similarity),
        _deduplicate_pairs(candidates),
    )


def with_cluster_label(texts: DataFrame, clusters: DataFrame) -> DataFrame:
    """Add a ``label`` column with the smallest node ID in the cluster of ``node``."""
    labelled = texts.join(clusters.withColumnRenamed("other", "label"), "node", "left")
    return labelled.withColumn("label", F.coalesce("label", "node"))


def _bucket_members(vectors: DataFrame, similarity: Similarity) -> DataFrame:
    """Return the texts that could have a near duplicate in their bucket.

    A bucket's ``hub`` is the text with the most common shingles.

    The union weight of a pair is at least either text's total weight plus the other's unshared weight. Substituting
    the bucket minimums for the other text gives a lower bound. Without any pairwise comparison, this prunes buckets
    whose texts share a long passage but each have some unique content.
    """
    members = vectors.select(
        "node",
        "buckets",
        F.struct("node", "total", "shared", "lightest", "sketch", "parity").alias(
            "text"
        ),
        "rarity",
        F.posexplode("buckets").alias("band", "bucket"),
    )
    next_buckets = F.slice(F.concat("buckets", "buckets"), F.col("band") + 2, 2)
    members = members.withColumn("next_buckets", next_buckets).drop("buckets", "band")
    buckets = members.groupBy("bucket").agg(
        F.count("*").alias("size"),
        F.min(F.struct("rarity", "text"))["text"].alias("hub"),
        F.expr(
            "struct(min(text.total) AS total, min(text.total - text.shared) AS unshared) AS least"
        ),
    )
    min_union_weight = F.expr(
        "text.total + greatest(least.unshared, least.total - text.shared)"
    )
    can_match = F.col("text.shared") >= similarity.least * min_union_weight
    eligible = salted_join(
        members.drop("rarity"), buckets.filter("size > 1"), "bucket", spread="node"
    ).filter(can_match)
    return eligible.withColumn("slices", _slice_count("size")).drop("size", "least")


def _generate_candidate_pairs(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Return up to two candidates per text and band: the hub, and the previous text when sorted by other bands."""
    window = Window.partitionBy("bucket", _slice_id("slices")).orderBy(
        "next_buckets", "node"
    )
    neighbours = members.select(
        "text", "hub", F.lag("text").over(window).alias("before")
    )
    pairs = neighbours.select(
        "text", F.explode(F.array("hub", "before")).alias("partner")
    )
    return _prune_candidate_pairs(
        pairs.filter("text.node != partner.node"), similarity
    ).distinct()


def _filter_cross_cluster_pairs(
    pairs: DataFrame, vectors: DataFrame, clusters: DataFrame
) -> DataFrame:
    labels = with_cluster_label(vectors.select("node"), clusters).selectExpr(
        "node AS other", "label AS other_label"
    )
    return with_cluster_label(
        salted_join(pairs, labels, "other", spread="node"), clusters
    ).filter("label != other_label")


def _remaining_pairs(members: DataFrame, similarity: Similarity) -> DataFrame:
    """Pair each text outside its bucket's largest cluster with the bucket's other clusters, in bounded-size tiles."""
    cluster_sizes = members.groupBy("bucket", "label").count()
    buckets = cluster_sizes.groupBy("bucket").agg(
        F.max(F.struct("count", "label"))["label"].alias("largest"),
        (F.sum("count") - F.max("count")).alias("outside"),
    )
    unresolved_members = salted_join(
        members, buckets.filter("outside > 0"), "bucket", spread="node"
    )
    unresolved_members = unresolved_members.withColumn(
        "outer_slices", _slice_count("outside")
    )
    minority_members = unresolved_members.filter("label != largest").select(
        "bucket",
        "text",
        "label",
        _slice_id("outer_slices").alias("row"),
        _explode_slice_ids("slices").alias("column"),
    )
    all_members = unresolved_members.select(
        "bucket",
        "largest",
        F.col("text").alias("partner"),
        F.col("label").alias("partner_label"),
        _explode_slice_ids("outer_slices").alias("row"),
        _slice_id("slices").alias("column"),
    )
    pairs = minority_members.join(all_members, ["bucket", "row", "column"])
    return _prune_candidate_pairs(
        pairs.filter("partner_label = largest OR partner_label < label"), similarity
    )


def _prune_candidate_pairs(pairs: DataFrame, similarity: Similarity) -> DataFrame:
    """Drop pairs whose overlap cannot reach the threshold or whose sketches match in too few samples."""
    combined_weight = F.col("text.total") + F.col("partner.total")
    can_match = _overlap_upper_bound() >= combined_weight * (
        similarity.least / (1 + similarity.least)
    )
    scored = pairs.filter(can_match).select(
        "text.node",
        F.col("partner.node").alias("other"),
        _count_sketch_matches(similarity.samples).alias("agreement"),
    )
    return scored.filter(F.col("agreement") >= similarity.min_agreement)


def _overlap_upper_bound() -> Column:
    """Return an upper bound on the weighted intersection of ``text`` and ``partner``.

    Each differing parity bit implies a shingle that occurs in only one of them. This separates variants of the same
    text that were edited in different places, even though their weights and MinHash samples are very similar.
    """
    bit_diffs = (
        F.bit_count(F.expr(f"text.parity[{word}] ^ partner.parity[{word}]"))
        for word in range(PARITY_WORDS)
    )
    diff_weight = reduce(add, bit_diffs) * F.least("text.lightest", "partner.lightest")
    return F.least(
        "text.shared",
        "partner.shared",
        (F.col("text.shared") + F.col("partner.shared") - diff_weight) / 2,
    )


def _count_sketch_matches(num_samples: int) -> Column:
    """Count the samples on which the sketches of ``text`` and ``partner`` match."""
    num_words = num_samples // 64

    def count_mismatches(word: int) -> Column:
        planes = (
            f"(text.sketch[{i}] ^ partner.sketch[{i}])"
            for i in range(word, num_words * SKETCH_BITS, num_words)
        )
        return F.bit_count(F.expr(" | ".join(planes)))

    return num_samples - reduce(add, map(count_mismatches, range(num_words)))


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.selectExpr(
        "greatest(node, other) AS node", "least(node, other) AS other"
    ).distinct()


def _slice_count(size: str) -> Column:
    return F.ceil(F.col(size) / TEXTS_PER_SLICE)


def _slice_id(slice_count_col: str) -> Column:
    return F.pmod(F.xxhash64("node"), slice_count_col)


def _explode_slice_ids(slice_count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(slice_count_col) - 1))
