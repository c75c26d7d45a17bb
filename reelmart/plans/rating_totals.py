"""Persisted per-movie rating totals, updated incrementally each day without rereading older ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelmart.functions.aggregates import safe_divide
from reelmart.operators.ratings import add_to_totals
from reelmart.schemas import BIGINT, BOOLEAN, DOUBLE, define_table
from reelmart.sources.store import TableStore

RATING_TOTALS = define_table(
    "rating_totals",
    movie_id=BIGINT,
    rating_sum=DOUBLE,
    rating_count=BIGINT,
    added_count=BIGINT,
    is_new=BOOLEAN,
)
MERGED_DELIVERIES = "merged_deliveries"


def merge_delivery(store: TableStore, ratings_df: DataFrame, delivery_id: str) -> None:
    """Merge a delivery's ratings. Its id is committed with the totals, which makes the merge idempotent."""
    with store.transaction() as txn:
        merged_ids = txn.marks.setdefault(MERGED_DELIVERIES, [])
        if delivery_id not in merged_ids:
            txn.overwrite(
                RATING_TOTALS, add_to_totals(txn.read(RATING_TOTALS), ratings_df)
            )
            merged_ids.append(delivery_id)


def get_current_ratings(store: TableStore) -> DataFrame:
    """Return each movie's average rating and count, along with the additions from the last merged delivery."""
    avg_rating = safe_divide("rating_sum", "rating_count").alias("avg_rating")
    return store.read(RATING_TOTALS).select(
        "movie_id", avg_rating, "rating_count", "added_count", "is_new"
    )
