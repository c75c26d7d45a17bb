"""Compute dimension and bridge table changes for an incoming batch. Existing rows keep their surrogate keys."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart import schemas
from reelmart.concurrency import run_concurrently
from reelmart.functions.dates import month_key, utc_timestamp_literal
from reelmart.operators import merge
from reelmart.operators.cpi import with_yoy_by_rows
from reelmart.operators.skew import HotKeySketch, skew_join

MOVIE_ATTRIBUTES = [
    name
    for name in schemas.DIM_MOVIE.columns
    if name not in ("movie_key", "movie_id", "created_at")
]


def select_movie_attributes(movies: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Map cleaned movies to the dimension's column names and types. Values that overflow become null."""
    return movies.select(
        "movie_id",
        "title",
        "original_language",
        F.col("runtime").alias("runtime_minutes"),
        "release_date",
        F.col("budget").try_cast(schemas.MONEY).alias("budget_usd"),
        F.col("revenue").try_cast(schemas.MONEY).alias("revenue_usd"),
        F.col("popularity").try_cast(schemas.SCORE).alias("popularity_score"),
        *extra_cols,
    )


def get_movie_upserts(
    attributes: DataFrame,
    dim_movie: DataFrame,
    loaded_at: datetime,
    key_offset: int,
    hot_key_sketch: HotKeySketch | None = None,
) -> DataFrame:
    """Return the movie dimension rows to insert or update. Raise an error if the input has a duplicate movie_id."""
    incoming_ids = attributes.select(
        "movie_id", utc_timestamp_literal(loaded_at).alias("created_at")
    )
    _, dim_with_inserts = run_concurrently(
        incoming_ids.sparkSession,
        lambda: merge.require_unique(incoming_ids, "movie_id"),
        lambda: merge.union_new_rows(
            incoming_ids, dim_movie, "movie_id", "movie_key", key_offset
        ),
    )
    return merge.changed(
        attributes, dim_with_inserts, "movie_id", "movie_key", hot_key_sketch
    )


def get_cpi_upserts(cpi_series: DataFrame, dim_cpi: DataFrame) -> DataFrame:
    """Return the CPI dimension rows with new or changed index or YoY values. Raise an error on duplicate months."""
    cpi_value = F.col("cpi_value").try_cast(schemas.INDEX_LEVEL)
    is_valid = F.isnotnull("year_month") & cpi_value.isNotNull()
    _, cpi_with_yoy, dim_with_inserts = run_concurrently(
        cpi_series.sparkSession,
        lambda: merge.require_unique(cpi_series, "year_month"),
        lambda: with_yoy_by_rows(cpi_series),
        lambda: merge.union_new_rows(
            cpi_series.filter(is_valid).select("year_month"),
            dim_cpi,
            "year_month",
            "cpi_key",
        ),
    )
    incoming_cpi = cpi_with_yoy.filter(is_valid).select(
        "year_month", cpi_value, F.col("yoy_pct_change").try_cast(schemas.PERCENT)
    )
    return merge.changed(incoming_cpi, dim_with_inserts, "year_month", "cpi_key")


def get_new_dates(movies: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Return a row for each release month missing from the date dimension."""
    month_starts = (
        movies.select(F.trunc("release_date", "month").alias("full_date"))
        .distinct()
        .dropna()
    )
    months = month_starts.withColumns(
        {
            "cal_year": F.year("full_date"),
            "cal_month": F.month("full_date"),
            "cal_quarter": F.quarter("full_date"),
            "year_month": month_key("full_date"),
        }
    )
    return merge.get_new_rows(months, dim_date, "year_month", "date_key")


def get_new_genres(movie_genres: DataFrame, dim_genre: DataFrame) -> DataFrame:
    """Return a row for each incoming genre name missing from the genre dimension, using exact string matching."""
    return merge.get_new_rows(
        movie_genres.select("genre_name").distinct(),
        dim_genre,
        "genre_name",
        "genre_key",
    )


def build_month_key_lookup(dim_date: DataFrame, dim_cpi: DataFrame) -> DataFrame:
    """Return one date_key and cpi_key per year_month, so duplicate months cannot fan out the fact join."""
    months = dim_date.unionByName(dim_cpi, allowMissingColumns=True)
    return months.groupBy("year_month").agg(
        F.min("date_key").alias("date_key"), F.min("cpi_key").alias("cpi_key")
    )


def resolve_bridge_keys(
    movie_genres: DataFrame,
    dim_movie: DataFrame,
    dim_genre: DataFrame,
    hot_key_sketch: HotKeySketch | None = None,
) -> DataFrame:
    """Resolve incoming movie genres to distinct key pairs. A movie_id with several keys gets pairs for each."""
    with_genre_keys = skew_join(
        movie_genres, dim_genre, "genre_name", spread="movie_id"
    )
    movie_keys = dim_movie.select("movie_id", "movie_key")
    pairs = skew_join(
        movie_keys,
        with_genre_keys,
        "movie_id",
        spread="movie_key",
        sketch=hot_key_sketch,
    )
    return pairs.select(*schemas.BRIDGE.columns).distinct()


def get_new_bridge_pairs(incoming_pairs: DataFrame, bridge: DataFrame) -> DataFrame:
    """Return incoming pairs missing from the bridge table. Existing pairs absent from the batch are not deleted."""
    return incoming_pairs.join(bridge, schemas.BRIDGE.columns, "left_anti")


def classify_bridge_pairs(
    bridge: DataFrame, incoming_pairs: DataFrame, added_pairs: DataFrame
) -> DataFrame:
    """Label each bridge pair as 'added', 'confirmed' (existing and in the batch) or 'stale' (not in the batch)."""
    ranked = (
        bridge.selectExpr("*", "0 AS rank")
        .union(incoming_pairs.selectExpr("*", "1"))
        .union(added_pairs.selectExpr("*", "2"))
    )
    state = F.get(F.lit(["stale", "confirmed", "added"]), F.max("rank"))
    return ranked.groupBy(*schemas.BRIDGE.columns).agg(state.alias("state"))
