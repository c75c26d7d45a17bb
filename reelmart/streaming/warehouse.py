"""Streaming jobs that incrementally update warehouse tables. Results do not depend on arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType
from pyspark.sql.streaming import DataStreamWriter

from reelmart.functions.aggregates import safe_divide
from reelmart.functions.dates import utc_now
from reelmart.operators import dimensions, movies
from reelmart.operators.facts import LOAD_ORDER
from reelmart.operators.latest import get_latest_per_key
from reelmart.schemas import (
    BIGINT,
    DATE,
    DIM_MOVIE,
    DOUBLE,
    INT,
    MONEY,
    MONEY_TOTAL,
    RATING,
    TEXT,
    TIMESTAMP_NTZ,
    define_table,
)
from reelmart.scratch import materialize
from reelmart.sources.feed import parse_cpi_observations
from reelmart.sources.keys import SurrogateKeySequence
from reelmart.sources.store import TableStore, Transaction
from reelmart.streaming.sinks import KeyedTable, increment_totals, create_store_writer

# The movie dimension, plus the batch date and ID of each row's last update. Both are null if never updated.
LIVE_DIM_MOVIE = KeyedTable(
    define_table(
        DIM_MOVIE.name, **DIM_MOVIE.types, last_batch_date=DATE, last_update_id=BIGINT
    ),
    keys=["movie_id", "movie_key"],
)

# Each month's latest observation, plus summary statistics over all of its observations.
CPI_MONTHS = define_table(
    "cpi_months",
    year_month=TEXT,
    cpi_value=DOUBLE,
    landed_at=TIMESTAMP_NTZ,
    record_id=BIGINT,
    obs_no=INT,
    times_reported=BIGINT,
    min_value=DOUBLE,
    max_value=DOUBLE,
)

# Each movie's latest fact, plus the measures of the fact it replaced.
COUNTED_FACTS = KeyedTable(
    define_table(
        "counted_facts",
        movie_key=BIGINT,
        loaded_at=TIMESTAMP_NTZ,
        fact_key=BIGINT,
        revenue_usd=MONEY,
        avg_rating=RATING,
        replaced_revenue=MONEY,
        replaced_rating=RATING,
    ),
    keys=["movie_key"],
)
GENRE_TOTALS = define_table(
    "genre_totals",
    genre_name=TEXT,
    movie_count=BIGINT,
    total_revenue=MONEY_TOTAL,
    rated_count=BIGINT,
    rating_sum=DecimalType(24, 3),
)


def upsert_movies(
    updates_df: DataFrame, dim_movie_df: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Upsert movie updates into ``LIVE_DIM_MOVIE``, which is seeded from ``dim_movie_df``.

    Each micro-batch writes only the movies it contains. Updates older than a row's last update are ignored.
    """
    version = F.struct("last_batch_date", "last_update_id")

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        seed_df = dim_movie_df.selectExpr(
            "*", "date(NULL) AS last_batch_date", "bigint(NULL) AS last_update_id"
        )
        LIVE_DIM_MOVIE.start_with(seed_df, txn)
        key_sequence = SurrogateKeySequence(txn, "movie_key", [LIVE_DIM_MOVIE.versions])
        version_cols = F.col("batch_date").alias("last_batch_date"), F.col(
            "update_id"
        ).alias("last_update_id")
        incoming_df = materialize(
            dimensions.select_movie_attributes(
                movies.clean_updates(batch_df), *version_cols
            )
        )
        existing_df = materialize(LIVE_DIM_MOVIE.read(txn, only=incoming_df))
        applied_df = (
            existing_df.filter("last_update_id IS NOT NULL")
            .groupBy("movie_id")
            .agg(F.max(version).alias("applied"))
        )
        newer_df = incoming_df.join(applied_df, "movie_id", "left").filter(
            F.isnull("applied") | (version > F.col("applied"))
        )
        upserts_df = dimensions.get_movie_upserts(
            newer_df.drop("applied"), existing_df, utc_now(), key_sequence.highest
        )
        key_sequence.count_in(LIVE_DIM_MOVIE.upsert(upserts_df, txn))

    return create_store_writer(updates_df, store, process_batch)


def live_movies(store: TableStore) -> DataFrame:
    """Return the current movie dimension with the ID of the last update applied to each row."""
    return LIVE_DIM_MOVIE.read(store).select(
        "movie_key", "movie_id", *dimensions.MOVIE_ATTRIBUTES, "last_update_id"
    )


def track_cpi(feed_df: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain ``CPI_MONTHS``. It has only one row per month, so no separate streaming state is needed."""

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        incoming_df = batch_df.selectExpr(
            "*",
            "1L AS times_reported",
            "cpi_value AS min_value",
            "cpi_value AS max_value",
        )
        monthly_df = (
            incoming_df.unionByName(txn.read(CPI_MONTHS))
            .groupBy("year_month")
            .agg(
                F.max(F.struct("landed_at", "record_id", "obs_no", "cpi_value")).alias(
                    "newest"
                ),
                F.sum("times_reported").alias("times_reported"),
                F.min("min_value").alias("min_value"),
                F.max("max_value").alias("max_value"),
            )
        )
        txn.overwrite(CPI_MONTHS, monthly_df.select("*", "newest.*"))

    return create_store_writer(parse_cpi_observations(feed_df), store, process_batch)


def current_cpi(store: TableStore) -> DataFrame:
    """Return each month's latest CPI value and the range of its revisions."""
    return store.read(CPI_MONTHS).drop("landed_at", "obs_no")


def track_genre_revenue(
    facts_df: DataFrame, movie_genres_df: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Maintain ``GENRE_TOTALS`` incrementally, given static (movie_key, genre_name) pairs.

    A movie's newer fact is added and the one it replaces is subtracted, so the totals are never fully
    recomputed. They are decimals, so subtraction introduces no floating-point error.
    """
    version = F.struct(*LOAD_ORDER)

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        incoming_df = get_latest_per_key(batch_df, ["movie_key"], LOAD_ORDER)
        existing_df = COUNTED_FACTS.read(txn, only=incoming_df).select(
            "movie_key",
            version.alias("counted"),
            F.col("revenue_usd").alias("replaced_revenue"),
            F.col("avg_rating").alias("replaced_rating"),
        )
        newer_df = incoming_df.join(existing_df, "movie_key", "left").filter(
            F.isnull("counted") | (version > F.col("counted"))
        )
        deltas_df = _compute_genre_deltas(COUNTED_FACTS.upsert(newer_df, txn))
        increment_totals(
            deltas_df.join(movie_genres_df, "movie_key"),
            txn,
            GENRE_TOTALS,
            ["genre_name"],
        )

    return create_store_writer(
        facts_df.select("movie_key", *LOAD_ORDER, "revenue_usd", "avg_rating"),
        store,
        process_batch,
    )


def _compute_genre_deltas(facts_df: DataFrame) -> DataFrame:
    """Return signed deltas for the genre totals, adding each new fact and retracting the one it replaces."""
    stack_expr = "stack(2, 1, revenue_usd, avg_rating, -1, replaced_revenue, replaced_rating) AS (sign, revenue, rating)"
    return (
        facts_df.selectExpr("movie_key", stack_expr)
        .filter("revenue IS NOT NULL")
        .selectExpr(
            "movie_key",
            "sign AS movie_count",
            "sign * revenue AS total_revenue",
            "if(rating IS NULL, 0, sign) AS rated_count",
            "sign * rating AS rating_sum",
        )
    )


def genre_revenue(store: TableStore) -> DataFrame:
    """Return totals and averages for genres that have at least one movie with revenue."""
    return (
        store.read(GENRE_TOTALS)
        .filter("movie_count > 0")
        .select(
            "genre_name",
            "movie_count",
            "total_revenue",
            safe_divide("total_revenue", "movie_count").alias("avg_revenue_per_movie"),
            safe_divide("rating_sum", "rated_count").alias("avg_rating"),
        )
    )
