"""Build fact batches and provide the fact, genre and month lookups used by reports."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart import schemas
from reelmart.functions.dates import utc_timestamp_literal
from reelmart.operators.dimensions import build_month_key_lookup
from reelmart.operators.latest import get_latest_per_key
from reelmart.operators.ordering import with_global_row_number
from reelmart.operators.skew import HotKeySketch, skew_join
from reelmart.sources.tables import TableSource

LOAD_ORDER = ("loaded_at", "fact_key")


def build_fact_batch(
    movie_facts: DataFrame,
    star: TableSource,
    loaded_at: datetime,
    key_offset: int,
    hot_key_sketch: HotKeySketch | None = None,
) -> DataFrame:
    """Build fact rows for processed movies, resolving foreign keys against the already loaded dimensions.

    fact_key values are consecutive from ``key_offset + 1``, ordered by movie_key.
    """
    month_keys = build_month_key_lookup(
        star.read(schemas.DIM_DATE), star.read(schemas.DIM_CPI)
    )
    with_month_keys = skew_join(
        movie_facts, month_keys, "year_month", "left", spread="movie_id"
    )
    movie_keys = star.read(schemas.DIM_MOVIE).select("movie_id", "movie_key")
    facts = skew_join(
        movie_keys,
        with_month_keys,
        "movie_id",
        spread="movie_key",
        sketch=hot_key_sketch,
    ).select(
        "movie_key",
        "date_key",
        "cpi_key",
        F.col("avg_rating").try_cast(schemas.RATING),
        "rating_count",
        F.col("revenue").try_cast(schemas.MONEY).alias("revenue_usd"),
        F.col("budget").try_cast(schemas.MONEY).alias("budget_usd"),
        F.col("roi").try_cast(schemas.SCORE),
        "rating_cluster",
        utc_timestamp_literal(loaded_at).alias("loaded_at"),
    )
    return with_global_row_number(facts, ["movie_key"], "fact_key").withColumn(
        "fact_key", F.col("fact_key") + key_offset
    )


def get_latest_batch_id(star: TableSource, default: str) -> str:
    """Return the batch id of the most recently loaded fact, or ``default`` if the fact table is empty."""
    latest_fact = (
        star.read(schemas.FACTS)
        .select("load_batch_id", *LOAD_ORDER)
        .orderBy(*map(F.desc, LOAD_ORDER))
        .first()
    )
    return latest_fact.load_batch_id if latest_fact else default


def get_current_facts(star: TableSource, *columns: str) -> DataFrame:
    """Return movie_key and the given columns from each movie's most recently loaded fact."""
    # Joins infer this filter anyway. Applying it explicitly lets all branches of the plan reuse one shuffle.
    facts = star.read(schemas.FACTS).filter("movie_key IS NOT NULL")
    return get_latest_per_key(facts, ["movie_key"], LOAD_ORDER, columns)


def get_current_facts_with_revenue(star: TableSource, *columns: str) -> DataFrame:
    """Return current facts with non-null revenue, without falling back to older facts."""
    return get_current_facts(star, "revenue_usd", *columns).filter(
        "revenue_usd IS NOT NULL"
    )


def join_dim_date(facts: DataFrame, star: TableSource, *columns: str) -> DataFrame:
    """Left join the given date dimension columns. They are null where date_key has no match."""
    dim_date = star.read(schemas.DIM_DATE).select("date_key", *columns)
    return skew_join(facts, dim_date, "date_key", "left", spread="movie_key")


def join_dim_cpi(facts: DataFrame, star: TableSource, *columns: str) -> DataFrame:
    """Left join the given CPI dimension columns. They are null where cpi_key has no match."""
    dim_cpi = star.read(schemas.DIM_CPI).select("cpi_key", *columns)
    return skew_join(facts, dim_cpi, "cpi_key", "left", spread="movie_key")


def get_genres_by_movie_key(star: TableSource) -> DataFrame:
    """Return movie_key and genre_name for each bridge pair with a match in the genre dimension."""
    pairs = skew_join(
        star.read(schemas.BRIDGE),
        star.read(schemas.DIM_GENRE),
        "genre_key",
        spread="movie_key",
    )
    return pairs.select("movie_key", "genre_name")


def get_genres_by_movie_id(star: TableSource) -> DataFrame:
    """Return distinct (movie_id, genre_name) pairs, even if a movie_id has multiple surrogate keys."""
    movie_genres = star.read(schemas.DIM_MOVIE).join(
        get_genres_by_movie_key(star), "movie_key"
    )
    return movie_genres.select("movie_id", "genre_name").distinct()
