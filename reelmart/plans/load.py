"""Load: merge processed datasets into the star schema as one batch, in one transaction."""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.concurrency import run_concurrently
from reelmart.functions.dates import utc_now
from reelmart.operators import dimensions, facts, movies, ratings
from reelmart.operators.skew import HotKeySketch
from reelmart.plans.transform import ProcessedData
from reelmart.schemas import (
    BRIDGE,
    DIM_CPI,
    DIM_DATE,
    DIM_GENRE,
    DIM_MOVIE,
    FACT_ARCHIVE,
    FACTS,
    MOVIE_HISTORY,
    QUARANTINE,
    WAREHOUSE_TABLES,
    Table,
)
from reelmart.scratch import checkpoint, materialize
from reelmart.sources.keys import SurrogateKeySequence
from reelmart.sources.store import Snapshot, Transaction
from reelmart.sources.warehouse import SERVED_VIEWS, Warehouse

log = logging.getLogger(__name__)

MOVIE_KEY_TABLES = (DIM_MOVIE, BRIDGE, FACTS, FACT_ARCHIVE)
LOADED_BATCHES = "loaded_batches"
DIMENSIONS_STAGED = "dimensions staged"
FACTS_STAGED = "facts staged"

# Callback invoked after each step. Raising from it cancels the job and rolls back any uncommitted load.
StepListener = Callable[[str], None]


def load(
    processed: ProcessedData,
    warehouse: Warehouse,
    batch_id: str,
    on_step: StepListener = log.info,
    afresh: bool = False,
) -> None:
    """Update the dimensions and the bridge table, and replace the batch's facts. Other batches are unaffected.

    Only changes are written, and earlier facts are not read. If ``afresh`` is set, all tables are first
    truncated in the same transaction.
    """
    loaded_at = utc_now()
    with warehouse.transaction() as txn:
        if afresh:
            _truncate_star_schema(txn)
        # A load inserts each new id only once and cannot create hot keys, so one pre-load sketch serves all its joins.
        hot_ids = HotKeySketch(txn.read(DIM_MOVIE), "movie_id")
        run_concurrently(
            txn.spark,
            lambda: upsert_movies(
                txn, processed.movie_facts, loaded_at, hot_ids=hot_ids
            ),
            lambda: upsert_cpi(txn, processed.cpi),
            lambda: append_new_dates(txn, processed.movie_facts),
            lambda: append_new_genres(txn, processed.movie_genres),
        )
        on_step(DIMENSIONS_STAGED)
        run_concurrently(
            txn.spark,
            lambda: append_new_bridge_pairs(
                txn, resolve_bridge_pairs(txn, processed.movie_genres, hot_ids)
            ),
            lambda: replace_facts(
                txn, processed.movie_facts, batch_id, loaded_at, hot_ids
            ),
        )
        on_step(FACTS_STAGED)
        txn.marks[LOADED_BATCHES] = sorted({*loaded_batches(txn), batch_id})
    log.info("Batch %s is loaded into %s", batch_id, warehouse.root)


def _truncate_star_schema(txn: Transaction) -> None:
    for table in (*WAREHOUSE_TABLES, FACT_ARCHIVE, QUARANTINE, MOVIE_HISTORY):
        txn.clear(table)
    txn.marks = {
        name: value for name, value in txn.marks.items() if name == SERVED_VIEWS
    }


def upsert_movies(
    txn: Transaction,
    movies_df: DataFrame,
    loaded_at: datetime,
    key_holders: Sequence[Table] = MOVIE_KEY_TABLES,
    hot_ids: HotKeySketch | None = None,
) -> None:
    """Upsert cleaned movies. New surrogate keys start above every key used in ``key_holders``, including orphans."""
    key_sequence = SurrogateKeySequence(txn, "movie_key", key_holders)
    attributes_df = dimensions.select_movie_attributes(movies_df)
    upserts_df = materialize(
        dimensions.get_movie_upserts(
            attributes_df, txn.read(DIM_MOVIE), loaded_at, key_sequence.highest, hot_ids
        )
    )
    if row_count := key_sequence.count_in(upserts_df):
        txn.upsert(DIM_MOVIE, "movie_key", upserts_df, row_count)


def upsert_cpi(txn: Transaction, cpi_df: DataFrame | None) -> None:
    if cpi_df is None:
        return
    existing_df = txn.read(DIM_CPI)
    upserts_df = checkpoint(dimensions.get_cpi_upserts(cpi_df, existing_df))
    if not upserts_df.isEmpty():
        txn.overwrite(
            DIM_CPI,
            existing_df.join(upserts_df, "cpi_key", "left_anti").unionByName(
                upserts_df
            ),
        )


def append_new_dates(txn: Transaction, movies_df: DataFrame) -> None:
    _append_if_not_empty(
        txn, DIM_DATE, dimensions.get_new_dates(movies_df, txn.read(DIM_DATE))
    )


def append_new_genres(txn: Transaction, movie_genres_df: DataFrame) -> None:
    _append_if_not_empty(
        txn, DIM_GENRE, dimensions.get_new_genres(movie_genres_df, txn.read(DIM_GENRE))
    )


def _append_if_not_empty(txn: Transaction, table: Table, df: DataFrame) -> None:
    if not df.isEmpty():
        txn.append(table, df)


def resolve_bridge_pairs(
    snapshot: Snapshot, movie_genres_df: DataFrame, hot_ids: HotKeySketch | None = None
) -> DataFrame:
    """Resolve movie-genre pairs to surrogate keys. Movies and genres must be loaded first."""
    return dimensions.resolve_bridge_keys(
        movie_genres_df, snapshot.read(DIM_MOVIE), snapshot.read(DIM_GENRE), hot_ids
    )


def append_new_bridge_pairs(txn: Transaction, pairs_df: DataFrame) -> DataFrame:
    """Append and return the pairs that are not yet in the bridge table."""
    return txn.append(
        BRIDGE, dimensions.get_new_bridge_pairs(pairs_df, txn.read(BRIDGE))
    )


def replace_facts(
    txn: Transaction,
    movie_facts_df: DataFrame,
    batch_id: str,
    loaded_at: datetime,
    hot_ids: HotKeySketch | None = None,
) -> None:
    """Write the batch's facts, replacing any existing ones for that batch. All dimensions must be loaded first."""
    txn.drop_batch(FACTS, batch_id)
    key_sequence = SurrogateKeySequence(txn, "fact_key", (FACTS, FACT_ARCHIVE))
    batch_df = facts.build_fact_batch(
        movie_facts_df, txn, loaded_at, key_sequence.highest, hot_ids
    )
    key_sequence.count_in(txn.append_batch(FACTS, batch_id, batch_df))


def load_files(
    processed_dir: str,
    warehouse: Warehouse,
    batch_id: str,
    on_step: StepListener = log.info,
) -> None:
    """Load the datasets that the transform stage wrote to ``processed_dir``."""
    load(
        ProcessedData.read(warehouse.spark, processed_dir), warehouse, batch_id, on_step
    )


def loaded_batches(snapshot: Snapshot) -> list[str]:
    """Return the ids of the batches committed by ``load``."""
    return snapshot.marks.get(LOADED_BATCHES, [])


def catch_up(
    updates_df: DataFrame,
    ratings_df: DataFrame,
    cpi_df: DataFrame,
    warehouse: Warehouse,
    on_step: StepListener = log.info,
) -> list[str]:
    """Backfill movie updates as one batch per day, oldest first, and return all their batch ids.

    Days that are already loaded are skipped, so a restarted run resumes where it stopped. Ratings are
    aggregated and the CPI is merged once for all days. A single day has too few movies to compute tiers, so
    these facts have a null rating_cluster.
    """
    batch_id_expr = F.col("batch_date").cast("string")
    batch_ids = sorted(
        batch_id
        for (batch_id,) in updates_df.select("batch_date")
        .distinct()
        .select(batch_id_expr)
        .collect()
    )
    loaded_ids = loaded_batches(warehouse.snapshot())
    if pending_ids := [
        batch_id for batch_id in batch_ids if batch_id not in loaded_ids
    ]:
        cleaned_df = movies.clean_updates(updates_df, keys=["movie_id", "batch_date"])
        measures_df = movies.with_measures(
            cleaned_df, ratings.aggregate_by_movie(ratings_df)
        )
        measures_df = materialize(
            measures_df.withColumn("rating_cluster", F.lit(None).cast("int")),
            "batch_date",
        )
        for batch_id in pending_ids:
            batch_df = measures_df.filter(
                F.col("batch_date") == F.lit(batch_id).cast("date")
            )
            batch_cpi_df = cpi_df if batch_id == pending_ids[0] else None
            load(
                ProcessedData(batch_df, movies.explode_genres(batch_df), batch_cpi_df),
                warehouse,
                batch_id,
                on_step,
            )
    return batch_ids
