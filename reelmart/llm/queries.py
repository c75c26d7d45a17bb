"""Corpus operators with their production settings, each exposed as a function of ``(spark, tables_dir)``.

``tables_dir`` contains ``documents``, ``benchmark``, ``embeddings`` and ``pages`` as ``<table>.parquet``.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.concurrency import ensure_min_parallelism
from reelmart.llm import recipe
from reelmart.llm.decontamination import flag_contaminated
from reelmart.llm.language import fit_language_model, identify_language
from reelmart.llm.license_templates import COPYLEFT, PERMISSIVE, RESTRICTED
from reelmart.llm.licenses import scan_licenses
from reelmart.llm.near_duplicates import near_duplicate_classes
from reelmart.llm.secret_scan import BASE_RULES, scan_secrets
from reelmart.llm.sharding import assign_shards, stored_size
from reelmart.llm.top_k import quantize, top_k_inner_product
from reelmart.llm.training_order import write_training_shards
from reelmart.llm.url_filter import classify_urls
from reelmart.llm.vocabulary import Vocabulary
from reelmart.scratch import new_scratch_dir
from reelmart.sources.paths import SharedPath

NUM_FOLDS = 4
HELD_OUT_FOLD = 2
QUERY_STRIDE = 50
NUM_NEIGHBOURS = 5
QUANTIZATION_SCALE = 256


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language. A quarter of the documents are held out of training to measure accuracy."""
    fold = F.crc32(F.col("doc_id").cast("string")) % NUM_FOLDS
    docs = read_table(spark, tables_dir, "documents").withColumn(
        "held_out", fold.eqNullSafe(HELD_OUT_FOLD)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    predictions = identify_language(ensure_min_parallelism(docs), model)
    return predictions.selectExpr(
        "doc_id",
        "held_out",
        "language.lang AS lang_pred",
        "language.score",
        "language.family",
    )


def training_sequences(
    spark: SparkSession, tables_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write all documents to shared storage as shuffled token shards and return the sequence index.

    ``tokenizer_dir`` is a local directory containing the vocabulary file. It defaults to the ``TOKENIZER_DIR``
    environment variable.
    """
    vocabulary_file = Path(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], recipe.VOCABULARY_FILE
    )
    vocabulary = Vocabulary.load(spark, f"file://{vocabulary_file.absolute()}")
    output_dir = new_scratch_dir(spark, "training-shards")
    docs = read_table(spark, tables_dir, "documents")
    shards = write_training_shards(docs, vocabulary, output_dir, key=recipe.SHUFFLE_KEY)
    SharedPath(spark, output_dir).remove_at_exit()
    doc_range_cols = {
        "first_doc_id": F.array_min("doc_ids"),
        "last_doc_id": F.array_max("doc_ids"),
    }
    return (
        shards.index(spark)
        .withColumns(doc_range_cols | {"n_docs": F.size("doc_ids")})
        .drop("doc_ids")
    )


def document_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document a shard and slot, balancing shards by byte size and co-locating identical texts.

    A null text is treated as empty, so its size is 1 and its checksum is 0.
    """
    manifest = read_table(spark, tables_dir, "documents").select(
        "doc_id",
        "lang",
        "source",
        stored_size("text").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"),
        F.xxhash64("text").alias("text_hash"),
    )
    size = F.col("size")
    sharded = assign_shards(
        manifest,
        recipe.shard_dimensions(size),
        shards=recipe.SHARDS,
        size=size,
        group="text_hash",
    )
    return sharded.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the top 5 neighbours of every 50th embedding by inner product, after flooring to multiples of 1/256."""
    embeddings = read_table(spark, tables_dir, "embeddings")
    vectors = embeddings.select(
        "vec_id", quantize("embedding", QUANTIZATION_SCALE).alias("vector")
    )
    return top_k_inner_product(
        vectors.filter(F.col("vec_id") % QUERY_STRIDE == 0), vectors, NUM_NEIGHBOURS
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates, and flag the one to keep."""
    clusters = near_duplicate_classes(read_table(spark, tables_dir, "documents"))
    return clusters.selectExpr("doc_id", "class_id", "doc_id <=> class_id AS keep")


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag documents that contain a passage from a benchmark item, and list the matching items and spans."""
    docs, benchmark = (
        read_table(spark, tables_dir, name) for name in ("documents", "benchmark")
    )
    spans = _format_records(F.col("overlaps"), "item_id", "start_word", "end_word")
    flagged = flag_contaminated(docs, benchmark)
    return flagged.select(
        "doc_id",
        "contaminated",
        F.size("overlaps").alias("n_items"),
        spans.alias("overlaps"),
    )


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each page's URL by the allow/block rules, falling back to path templates learned from their verdicts."""
    classified = classify_urls(read_table(spark, tables_dir, "pages"), recipe.URL_RULES)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "template", "purity"
    )


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix, including repeats."""
    docs = read_table(spark, tables_dir, "documents")
    mixed = recipe.plan_source_mix(docs).with_copies(docs, recipe.MIX_BUDGET)
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's detected licenses, most restrictive category, maximum coverage and match spans."""
    scanned = scan_licenses(
        ensure_min_parallelism(read_table(spark, tables_dir, "documents"))
    )
    categories = [
        F.when(F.array_contains("licenses.category", c), c)
        for c in (RESTRICTED, COPYLEFT, PERMISSIVE)
    ]
    return scanned.select(
        "doc_id",
        F.size("licenses").alias("n_matches"),
        F.array_join(F.array_sort(F.array_distinct("licenses.license")), ",").alias(
            "licenses"
        ),
        F.coalesce(*categories).alias("category"),
        F.array_max("licenses.coverage").alias("coverage"),
        _format_records(F.col("licenses"), "license", "start", "end").alias("spans"),
    )


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's suspected credential spans, with counts and a digest of the base rule matches."""
    scanned = scan_secrets(
        ensure_min_parallelism(read_table(spark, tables_dir, "documents"))
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret["kind"].isin(*kinds))

    return scanned.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(
            _format_records(filter_by_kind(*base_kinds), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_records(F.col("secrets"), "kind", "start", "end").alias("spans"),
    )


def _format_records(records: Column, *fields: str) -> Column:
    """Format an array of structs as a string, separating fields with colons and records with commas."""
    return F.array_join(
        F.transform(
            records, lambda record: F.concat_ws(":", *(record[name] for name in fields))
        ),
        ",",
    )
