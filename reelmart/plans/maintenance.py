"""Warehouse maintenance jobs. Each runs in one transaction and returns a report of its changes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.analytics.tiers import rank_clusters_by_rating
from reelmart.concurrency import run_concurrently
from reelmart.operators.facts import LOAD_ORDER
from reelmart.operators.latest import get_latest_per_key
from reelmart.operators.movies import explode_genres
from reelmart.operators.skew import skew_join
from reelmart.plans.repair import repair
from reelmart.quality.offenders import cpi_gaps
from reelmart.schemas import BRIDGE, DIM_GENRE, DIM_MOVIE, FACT_ARCHIVE, FACTS, Table
from reelmart.scratch import materialize
from reelmart.sources.store import Transaction
from reelmart.sources.warehouse import Warehouse


class EmptyDeliveryError(ValueError):
    """Raised for an empty delivery, which is far more likely an upstream error than an empty catalogue."""


def compact_facts(warehouse: Warehouse) -> DataFrame:
    """Keep each movie's most recently loaded fact, and move all others to the archive."""
    with warehouse.transaction() as txn:
        facts_df = txn.read(FACTS)
        txn.overwrite(FACTS, get_latest_per_key(facts_df, ["movie_key"], LOAD_ORDER))
        latest_df = txn.read(FACTS)
        archived_df = txn.append(
            FACT_ARCHIVE, facts_df.join(latest_df, "fact_key", "left_anti")
        )
    counts_df = archived_df.groupBy("movie_key").agg(
        F.count("*").alias("archived_count")
    )
    return latest_df.join(counts_df, "movie_key", "left").fillna({"archived_count": 0})


def retire_movies(warehouse: Warehouse, delivered: DataFrame) -> DataFrame:
    """Delete movies missing from ``delivered``, along with their bridge rows, unless facts reference them.

    Archived facts also block deletion, so that they are never orphaned.
    """
    with warehouse.transaction() as txn:
        active_ids_df = delivered.select("movie_id").distinct()
        all_facts_df = txn.read(FACTS).union(txn.read(FACT_ARCHIVE))
        outcomes_df = materialize(
            skew_join(
                txn.read(DIM_MOVIE),
                active_ids_df,
                "movie_id",
                "left_anti",
                spread="movie_key",
            )
            .join(
                _count_references(all_facts_df, "movie_key", "facts"),
                "movie_key",
                "left",
            )
            .join(
                _count_references(txn.read(BRIDGE), "movie_key", "pairs"),
                "movie_key",
                "left",
            )
            .selectExpr(
                "movie_key",
                "movie_id",
                "nvl(facts, 0) AS fact_count",
                "if(facts IS NULL, 'deleted', 'blocked') AS outcome",
                "if(facts IS NULL, nvl(pairs, 0), 0) AS pairs_removed",
            )
        )
        _cascade_delete(
            txn,
            DIM_MOVIE,
            outcomes_df.filter("outcome = 'deleted'").select("movie_key"),
        )
    return outcomes_df


def retire_genres(warehouse: Warehouse, delivered: DataFrame) -> DataFrame:
    """Delete genres missing from ``delivered``, along with their bridge rows.

    Raises ``EmptyDeliveryError`` if the delivery has no genres but the dimension does.
    """
    with warehouse.transaction() as txn:
        if explode_genres(delivered).isEmpty() and not txn.read(DIM_GENRE).isEmpty():
            raise EmptyDeliveryError(
                "The delivery lists no genre, so all of them would be deleted"
            )
        active_genres_df = explode_genres(delivered).select("genre_name").distinct()
        retired_df = materialize(
            txn.read(DIM_GENRE)
            .join(active_genres_df, "genre_name", "left_anti")
            .join(
                _count_references(txn.read(BRIDGE), "genre_key", "pairs"),
                "genre_key",
                "left",
            )
            .selectExpr("genre_key", "genre_name", "nvl(pairs, 0) AS pairs_removed")
        )
        _cascade_delete(txn, DIM_GENRE, retired_df.select("genre_key"))
    return retired_df


def _count_references(df: DataFrame, key_col: str, count_col: str) -> DataFrame:
    return df.groupBy(key_col).agg(F.count("*").alias(count_col))


def _cascade_delete(txn: Transaction, dimension: Table, keys_df: DataFrame) -> None:
    remaining_pairs_df = skew_join(
        txn.read(BRIDGE),
        keys_df,
        keys_df.columns,
        "left_anti",
        spread=F.hash(*BRIDGE.columns),
    )
    run_concurrently(
        txn.spark,
        lambda: txn.overwrite(
            dimension, txn.read(dimension).join(keys_df, keys_df.columns, "left_anti")
        ),
        lambda: txn.overwrite(BRIDGE, remaining_pairs_df),
    )


def link_late_cpi(warehouse: Warehouse) -> DataFrame:
    """Backfill cpi_key on facts whose monthly CPI value arrived after they were loaded."""
    with warehouse.transaction() as txn:
        gaps_df = materialize(cpi_gaps(txn))
        cpi_keys_df = gaps_df.select("date_key", "found_cpi_key")
        joined_df = skew_join(
            txn.read(FACTS), cpi_keys_df, "date_key", "left", spread="fact_key"
        )
        txn.overwrite(
            FACTS,
            joined_df.withColumn("cpi_key", F.coalesce("cpi_key", "found_cpi_key")),
        )
    return gaps_df


def relabel_tiers(warehouse: Warehouse) -> DataFrame:
    """Renumber each batch's clusters by mean rating, so that labels are consistent across batches."""
    with warehouse.transaction() as txn:
        labels_df = materialize(rank_clusters_by_rating(txn))
        mapping_df = labels_df.selectExpr(
            "load_batch_id", "old_cluster AS rating_cluster", "new_cluster"
        )
        join_keys = ["load_batch_id", "rating_cluster"]
        joined_df = skew_join(
            txn.read(FACTS), mapping_df, join_keys, "left", spread="fact_key"
        )
        txn.overwrite(
            FACTS, joined_df.withColumn("rating_cluster", F.col("new_cluster"))
        )
    return labels_df


REPAIRS = {
    "compact": compact_facts,
    "link-cpi": link_late_cpi,
    "relabel": relabel_tiers,
    "repair": repair,
}
RETIREMENTS = {"movies": retire_movies, "genres": retire_genres}
