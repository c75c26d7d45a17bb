"""Cluster near-duplicate documents.

1. Deduplicate identical texts, so each is counted and processed once however many copies it has.
2. Convert each distinct text to a TF-IDF vector of its word shingles (``tfidf``).
3. Split consistent weighted samples of each vector into LSH bands; texts that share a band are candidates.
4. Verify candidates by exact weighted Jaccard similarity (``linking``).
5. Form clusters from the connected components of the verified edges (``components``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmart.functions.values import unique_column_name
from reelmart.llm.near_duplicates.linking import (
    link_near_duplicates,
    with_cluster_label,
)
from reelmart.llm.near_duplicates.similarity import Similarity
from reelmart.llm.near_duplicates.tfidf import assign_blocks, build_tfidf_vectors
from reelmart.llm.workers import distribute_package
from reelmart.operators.skew import salted_join
from reelmart.scratch import materialize, staging


def near_duplicate_classes(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id``, ``class_id`` (the cluster's minimum id) and ``class_size`` (its row count) per input row.

    Case and punctuation are ignored. A text shorter than a shingle forms one shingle. A text with no words, including
    the empty string, matches only exact copies, and a null text matches only other null texts with the same id.
    Duplicate rows share a cluster. ``class_id`` is null only if every id in the cluster is null.
    Other columns are ignored, and empty input gives empty output.
    """
    doc_digests = docs.select("doc_id", _digest().alias("digest"))
    clusters = _find_duplicate_clusters(docs, similarity)
    return salted_join(
        materialize(doc_digests), clusters, "digest", spread="doc_id"
    ).select("doc_id", F.col("head.doc_id").alias("class_id"), "class_size")


def drop_near_duplicates(
    docs: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Keep exactly one row with the minimum id per ``near_duplicate_classes`` cluster, preserving all columns."""
    key_col = unique_column_name(docs, "head")
    rank_col = unique_column_name(docs, "place")
    canonical = (
        _find_duplicate_clusters(docs, similarity)
        .filter("head.digest = digest")
        .select(F.col("head").alias(key_col))
    )
    window = Window.partitionBy(key_col).orderBy(
        F.xxhash64(F.to_json(F.struct("*").dropFields("text")))
    )
    # Spark applies the top-1 window limit before the shuffle, so heavily duplicated rows do not cause skew.
    keyed = docs.withColumn(key_col, F.struct("doc_id", _digest().alias("digest")))
    deduplicated = keyed.withColumn(rank_col, F.row_number().over(window)).filter(
        F.col(rank_col) == 1
    )
    return deduplicated.join(canonical, key_col).drop(key_col, rank_col)


def _digest() -> Column:
    """Return the SHA-256 digest of ``text``, falling back to a key based on ``doc_id`` for null texts."""
    fallback_key = F.concat_ws(":", F.lit("no text"), F.col("doc_id")).cast("binary")
    return F.coalesce(F.unhex(F.sha2("text", 256)), fallback_key)


def _find_duplicate_clusters(docs: DataFrame, similarity: Similarity) -> DataFrame:
    """Map each ``digest`` to its cluster's ``head`` (the canonical document's id and digest) and ``class_size``."""
    spark = docs.sparkSession
    distribute_package(spark)
    with staging(spark, "near-duplicates") as stage:
        with staging(spark, "texts") as temp_stage:
            texts = temp_stage(assign_blocks(_deduplicate_texts(docs)))
            vectors = stage(
                build_tfidf_vectors(
                    texts.filter("text IS NOT NULL"), similarity, temp_stage
                )
            )
            nodes = stage(texts.select("node", "doc_id", "digest", "copies"))
        nodes = with_cluster_label(
            nodes, link_near_duplicates(vectors, similarity, stage)
        )
        min_doc = F.min(
            F.struct(F.isnull("doc_id"), F.struct("doc_id", "digest").alias("head"))
        )
        clusters = nodes.groupBy("label").agg(
            min_doc["head"].alias("head"), F.sum("copies").alias("class_size")
        )
        return materialize(
            salted_join(nodes, clusters, "label", spread="node").select(
                "digest", "head", "class_size"
            )
        )


def _deduplicate_texts(docs: DataFrame) -> DataFrame:
    id_if_no_text = F.when(F.col("text").isNull(), F.col("doc_id"))
    distinct_texts = docs.groupBy(
        F.col("text").cast("binary").alias("text"), id_if_no_text
    ).agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"))
    return distinct_texts.select(
        F.monotonically_increasing_id().alias("node"),
        "doc_id",
        "copies",
        _digest().alias("digest"),
        F.octet_length("text").alias("size"),
        F.make_valid_utf8(F.col("text").cast("string")).alias("text"),
    )
