"""Streaming jobs for votes. No watermark is set, so late-arriving votes are always counted."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from reelmart.functions.aggregates import safe_divide
from reelmart.operators.bloom import bloom_prefilter
from reelmart.operators.ratings import join_movies, clean_ratings
from reelmart.quality.checks import FAIL, PASS, WARN
from reelmart.schemas import (
    BIGINT,
    DATE,
    DOUBLE,
    RAW_RATINGS,
    TEXT,
    TIMESTAMP_NTZ,
    define_table,
)
from reelmart.scratch import materialize
from reelmart.sources.store import Snapshot, TableStore, Transaction, day_partition_expr
from reelmart.streaming.sinks import KeyedTable, increment_totals, create_store_writer

MOVIE_RATINGS = KeyedTable(
    define_table(
        "movie_ratings",
        movie_id=BIGINT,
        avg_rating=DOUBLE,
        rating_count=BIGINT,
        last_rated_at=TIMESTAMP_NTZ,
    ),
    keys=["movie_id"],
)
GENRE_DAYS = define_table(
    "genre_days", genre_name=TEXT, rated_on=DATE, vote_count=BIGINT, rating_sum=DOUBLE
)
DISTINCT_VOTES = define_table(
    "distinct_votes",
    day_column="rated_at",
    movie_id=BIGINT,
    user_id=BIGINT,
    rating=DOUBLE,
    rated_at=TIMESTAMP_NTZ,
)

VOTE_CLASSES = ("accepted", "missing", "out_of_bounds", "unknown_movie")
ACCEPTED_VOTES = define_table("accepted_votes", **RAW_RATINGS.types)
QUARANTINED_VOTES = define_table(
    "quarantined_votes", **RAW_RATINGS.types, vote_class=TEXT
)
DAILY_DELIVERY_COUNTS = define_table(
    "delivery_days",
    received_on=DATE,
    **dict.fromkeys(VOTE_CLASSES, BIGINT),
    late=BIGINT,
)


def track_movie_ratings(votes_df: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain ``MOVIE_RATINGS``. Spark keeps a sum and count per movie in state and emits only updated rows."""
    aggregates_df = (
        clean_ratings(votes_df)
        .groupBy("movie_id")
        .agg(
            F.avg("rating").alias("avg_rating"),
            F.count("rating").alias("rating_count"),
            F.max("rated_at").alias("last_rated_at"),
        )
    )
    return create_store_writer(aggregates_df, store, MOVIE_RATINGS.upsert)


def track_genre_days(
    votes_df: DataFrame, movie_genres_df: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Maintain ``GENRE_DAYS``. ``movie_genres_df`` must hold distinct (movie_id, genre_name) pairs."""
    movie_genres_df = materialize(movie_genres_df)

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        deltas_df = join_movies(batch_df, movie_genres_df).selectExpr(
            "genre_name", "rated_on", "1L AS vote_count", "rating AS rating_sum"
        )
        increment_totals(deltas_df, txn, GENRE_DAYS, ["genre_name", "rated_on"])

    dated_df = clean_ratings(votes_df).selectExpr(
        "movie_id", "user_id", "rating", "CAST(rated_at AS date) AS rated_on"
    )
    return create_store_writer(
        dated_df.dropna(subset=["rating", "rated_on"]), store, process_batch
    )


def daily_genre_ratings(store: TableStore) -> DataFrame:
    """Return the vote count and average rating per genre and rating date."""
    avg_rating = safe_divide("rating_sum", "vote_count").alias("avg_rating")
    return store.read(GENRE_DAYS).select(
        "genre_name", "rated_on", "vote_count", avg_rating
    )


def store_distinct_votes(votes_df: DataFrame, store: TableStore) -> DataStreamWriter:
    """Deduplicate votes and append those not already in ``DISTINCT_VOTES``.

    Duplicates can arrive arbitrarily late, so streaming state would have to mirror the whole table. Each
    batch is checked against the table instead. One aggregation drops both in-batch duplicates and stored votes.
    """

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        existing_df = _read_duplicate_candidates(batch_df, txn)
        new_votes_df = (
            batch_df.withColumn("is_new", F.lit(True))
            .unionByName(existing_df.withColumn("is_new", F.lit(False)))
            .groupBy(*DISTINCT_VOTES.columns)
            .agg(F.bool_and("is_new").alias("is_new"))
            .filter("is_new")
        )
        txn.append(DISTINCT_VOTES, new_votes_df)

    return create_store_writer(
        votes_df.select(*DISTINCT_VOTES.columns), store, process_batch
    )


def _read_duplicate_candidates(batch_df: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Read stored votes the batch may duplicate, using day partition pruning and a Bloom filter in the scan."""
    votes_per_day = dict(
        batch_df.groupBy(day_partition_expr(DISTINCT_VOTES)).count().collect()
    )
    pruned_df = snapshot.read_days(DISTINCT_VOTES, votes_per_day)
    return bloom_prefilter(
        pruned_df,
        batch_df,
        f"xxhash64({', '.join(batch_df.columns)})",
        sum(votes_per_day.values()),
    )


def validate_votes(
    votes_df: DataFrame, catalogue_df: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Accept or quarantine each vote and update the daily counts. ``catalogue_df`` holds the known movie_ids.

    Only the quarantine path joins the catalogue. The accepted path then anti-joins the few unknown IDs found.
    """
    field_error = F.expr(
        """CASE WHEN movie_id IS NULL OR user_id IS NULL OR rating IS NULL THEN 'missing'
                WHEN rating NOT BETWEEN 0 AND 5 THEN 'out_of_bounds' END"""
    )
    rejection_reason = F.coalesce(
        field_error, F.when(F.isnull("known"), "unknown_movie")
    )
    known_df = materialize(catalogue_df.select("movie_id").distinct()).withColumn(
        "known", F.lit(True)
    )

    def process_batch(batch_df: DataFrame, txn: Transaction) -> None:
        classified_df = join_movies(batch_df, known_df, "left").withColumn(
            "vote_class", rejection_reason
        )
        rejected_df = txn.append(
            QUARANTINED_VOTES, classified_df.filter("vote_class IS NOT NULL")
        )
        unknown_df = (
            rejected_df.filter("vote_class = 'unknown_movie'")
            .select("movie_id")
            .distinct()
        )
        accepted_df = txn.append(
            ACCEPTED_VOTES,
            join_movies(batch_df.filter(field_error.isNull()), unknown_df, "left_anti"),
        )
        written_df = rejected_df.unionByName(
            accepted_df.withColumn("vote_class", F.lit("accepted"))
        )
        increment_totals(
            _count_votes_by_day(written_df), txn, DAILY_DELIVERY_COUNTS, ["received_on"]
        )

    return create_store_writer(votes_df, store, process_batch)


def _count_votes_by_day(classified_df: DataFrame) -> DataFrame:
    return classified_df.groupBy("received_on").agg(
        *[F.count_if(F.col("vote_class") == name).alias(name) for name in VOTE_CLASSES],
        F.expr(
            "count_if(vote_class = 'accepted' AND CAST(rated_at AS date) < received_on) AS late"
        ),
    )


def delivery_quality(store: TableStore) -> DataFrame:
    """Return counts and a status per delivery day: FAIL for out-of-bounds ratings, WARN for other rejections."""
    status = (
        F.when(F.expr("out_of_bounds > 0"), FAIL)
        .when(F.expr("missing + unknown_movie > 0"), WARN)
        .otherwise(PASS)
    )
    return store.read(DAILY_DELIVERY_COUNTS).withColumn("status", status)
