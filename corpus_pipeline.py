"""Build a sharded training mix from raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` contains ``documents.parquet`` and ``benchmark.parquet``.
Every stage except the last returns rows from its input with the schema unchanged. All columns are nullable, duplicate
rows are allowed, and empty input produces empty output.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.values import unique_column_name
from reelmart.llm import recipe
from reelmart.llm.decontamination import drop_contaminated
from reelmart.llm.language import fit_language_model, identify_language
from reelmart.llm.near_duplicates import drop_near_duplicates
from reelmart.llm.queries import read_table
from reelmart.llm.sharding import assign_shards, stored_size, write_shards
from reelmart.scratch import materialize, staging
from reelmart.session import build_session


def keep_identified(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no letters or a low language score, and fill null ``lang`` values with the prediction.

    If there are no labelled documents to train on, only documents with no letters are dropped.
    """
    model = fit_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    pred_col = unique_column_name(docs, "language")
    identified = identify_language(docs, model, pred_col).filter(
        F.col(pred_col)["score"] >= recipe.MIN_LANGUAGE_SCORE
    )
    return identified.withColumn(
        "lang", F.coalesce("lang", F.col(pred_col)["lang"])
    ).drop(pred_col)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping one row with the lowest id from each duplicate group."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from a benchmark item. Documents with null or empty text are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights. Each document is sampled zero, one or two times."""
    return recipe.plan_source_mix(docs).take(docs, recipe.MIX_BUDGET)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add ``shard`` and ``slot`` columns, replacing any existing columns with those names."""
    return assign_shards(
        docs, recipe.shard_dimensions(stored_size("text")), shards=recipe.SHARDS
    )


STAGES = [
    ("language_id", keep_identified),
    ("near_dedup", keep_one_of_each),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, final_stage_fn) = STAGES
    with staging(spark, "corpus") as checkpoint:
        for _, stage_fn in upstream_stages:
            docs = checkpoint(stage_fn(spark, docs, sf_dir))
        return materialize(final_stage_fn(spark, docs, sf_dir))


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--source",
        required=True,
        help="the folder with documents.parquet and benchmark.parquet",
    )
    parser.add_argument("--output", required=True, help="a new folder for the shards")
    args = parser.parse_args()
    write_shards(run(build_session(), args.source), args.output)


if __name__ == "__main__":
    main()
