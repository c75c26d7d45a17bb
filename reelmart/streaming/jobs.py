"""Registry of streaming jobs by name, each wired to the warehouse dimensions it needs."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from reelmart.operators.facts import get_genres_by_movie_id, get_genres_by_movie_key
from reelmart.schemas import (
    DIM_MOVIE,
    FACTS,
    MOVIE_UPDATES,
    RAW_FEED,
    RAW_RATINGS,
    Table,
)
from reelmart.sources.store import TableStore
from reelmart.sources.tables import TableSource
from reelmart.streaming import votes, warehouse


@dataclass(frozen=True)
class StreamJob:
    """A streaming job definition.

    ``writer`` builds the stream writer from a stream of ``source`` rows, the star schema and the job's store.
    ``result`` reads the job's output from that store.
    """

    source: Table
    writer: Callable[[DataFrame, TableSource, TableStore], DataStreamWriter]
    result: Callable[[TableStore], DataFrame]


STREAM_JOBS = {
    "movie_ratings": StreamJob(
        RAW_RATINGS,
        lambda stream_df, tables, store: votes.track_movie_ratings(stream_df, store),
        votes.MOVIE_RATINGS.read,
    ),
    "genre_days": StreamJob(
        RAW_RATINGS,
        lambda stream_df, tables, store: votes.track_genre_days(
            stream_df, get_genres_by_movie_id(tables), store
        ),
        votes.daily_genre_ratings,
    ),
    "distinct_votes": StreamJob(
        RAW_RATINGS,
        lambda stream_df, tables, store: votes.store_distinct_votes(stream_df, store),
        lambda store: store.read(votes.DISTINCT_VOTES),
    ),
    "vote_checks": StreamJob(
        RAW_RATINGS,
        lambda stream_df, tables, store: votes.validate_votes(
            stream_df, tables.read(DIM_MOVIE), store
        ),
        votes.delivery_quality,
    ),
    "movie_upserts": StreamJob(
        MOVIE_UPDATES,
        lambda stream_df, tables, store: warehouse.upsert_movies(
            stream_df, tables.read(DIM_MOVIE), store
        ),
        warehouse.live_movies,
    ),
    "cpi_months": StreamJob(
        RAW_FEED,
        lambda stream_df, tables, store: warehouse.track_cpi(stream_df, store),
        warehouse.current_cpi,
    ),
    "genre_revenue": StreamJob(
        FACTS,
        lambda stream_df, tables, store: warehouse.track_genre_revenue(
            stream_df, get_genres_by_movie_key(tables), store
        ),
        warehouse.genre_revenue,
    ),
}
