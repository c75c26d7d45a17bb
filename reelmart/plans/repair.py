"""Repair the stored rows that cause every validation to fail, preserving the originals in the quarantine table."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.concurrency import run_concurrently
from reelmart.functions.dates import utc_now, utc_timestamp_literal
from reelmart.operators.skew import skew_join
from reelmart.schemas import (
    BRIDGE,
    DIM_CPI,
    DIM_DATE,
    DIM_GENRE,
    DIM_MOVIE,
    FACTS,
    QUARANTINE,
    Table,
)
from reelmart.scratch import Stage, staging
from reelmart.sources.tables import TableSource
from reelmart.sources.warehouse import Warehouse

# Preserve nulls and microseconds in the quarantine JSON so that a row can be restored exactly.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def repair(warehouse: Warehouse) -> DataFrame:
    """Repair movie, bridge and fact rows in one transaction and return quarantined row counts by table and reason.

    Movies are deduplicated by id: the titled row with the lowest key survives, and fact and bridge rows are remapped
    to it. Fact and bridge rows without a surviving movie are removed, as are bridge rows with an unknown genre. Only
    the latest fact per movie and batch is kept. Orphaned foreign keys, negative revenues and ratings outside 0 to 5
    are set to null, along with their derived columns. The original of every removed or changed row is quarantined.
    The repair is idempotent.
    """
    with warehouse.transaction() as star, staging(warehouse.spark, "repair") as stage:
        movies = stage(_classify_movies(star))
        survivors = movies.select("movie_key", "survivor")
        bridge = stage(_classify_bridge_pairs(star, survivors))
        facts = stage(_classify_facts(star, survivors, stage))
        classified = {DIM_MOVIE.name: movies, BRIDGE.name: bridge, FACTS.name: facts}
        repaired = {
            DIM_MOVIE.name: movies.filter("reason IS NULL"),
            BRIDGE.name: bridge.filter("kept")
            .selectExpr("survivor AS movie_key", "genre_key")
            .distinct(),
            FACTS.name: _repair_facts(facts),
        }
        tables = (DIM_MOVIE, BRIDGE, FACTS)
        originals = reduce(
            DataFrame.union,
            [_build_quarantine_rows(table, classified[table.name]) for table in tables],
        )
        quarantined = star.append(
            QUARANTINE,
            originals.withColumn("repaired_at", utc_timestamp_literal(utc_now())),
        )
        affected = {
            name for (name,) in quarantined.select("table_name").distinct().collect()
        }
        rewrites = [
            partial(star.overwrite, table, repaired[table.name])
            for table in tables
            if table.name in affected
        ]
        run_concurrently(star.spark, *rewrites)
    return quarantined.groupBy("table_name", "reason").agg(
        F.count("*").alias("row_count")
    )


def _classify_movies(star: TableSource) -> DataFrame:
    """Return each stored movie with the ``survivor`` key for its id and the ``reason`` for its removal, if any."""
    movies = star.read(DIM_MOVIE)
    survivors = (
        movies.filter("title <> ''")
        .groupBy("movie_id")
        .agg(F.min("movie_key").alias("survivor"))
    )
    reason = _concat_reasons(
        untitled="nvl(title, '') = ''",
        stored_twice="title <> '' AND movie_key <> survivor",
    )
    return skew_join(
        movies, survivors, "movie_id", "left", spread="movie_key"
    ).withColumn("reason", reason)


def _classify_bridge_pairs(star: TableSource, survivors: DataFrame) -> DataFrame:
    pairs = (
        star.read(BRIDGE)
        .groupBy(*BRIDGE.columns)
        .count()
        .join(survivors, "movie_key", "left")
    )
    reason = _concat_reasons(
        no_movie="survivor IS NULL",
        moved="survivor <> movie_key",
        unknown_genre="unknown_genre_key",
        stored_twice="count > 1",
    )
    flagged = _flag_orphan_keys(
        pairs, star.read(DIM_GENRE), "genre_key", spread="movie_key"
    )
    return flagged.withColumns(
        {
            "kept": F.expr("survivor IS NOT NULL AND NOT unknown_genre_key"),
            "reason": reason,
        }
    )


def _classify_facts(star: TableSource, survivors: DataFrame, stage: Stage) -> DataFrame:
    facts = _flag_orphan_keys(
        star.read(FACTS), star.read(DIM_DATE), "date_key", spread="fact_key"
    )
    facts = _flag_orphan_keys(facts, star.read(DIM_CPI), "cpi_key", spread="fact_key")
    facts = stage(skew_join(facts, survivors, "movie_key", "left", spread="fact_key"))
    grain = ["load_batch_id", "survivor"]
    grain_stats = facts.groupBy(*grain).agg(
        F.max("fact_key").alias("last_key"), F.count("*").alias("rivals")
    )
    reason = _concat_reasons(
        no_movie="survivor IS NULL",
        twice_in_batch="fact_key < last_key",
        moved="survivor <> movie_key",
        unknown_date="unknown_date_key",
        unknown_cpi="unknown_cpi_key",
        negative_revenue="revenue_usd < 0",
        rating_out_of_bounds="avg_rating NOT BETWEEN 0 AND 5",
    )
    joined = skew_join(
        facts, stage(grain_stats.filter("rivals > 1")), grain, "left", spread="fact_key"
    )
    should_keep = F.expr("survivor IS NOT NULL AND fact_key = nvl(last_key, fact_key)")
    return joined.withColumns({"kept": should_keep, "reason": reason})


def _repair_facts(classified: DataFrame) -> DataFrame:
    null_conditions = {
        "date_key": "unknown_date_key",
        "cpi_key": "unknown_cpi_key",
        **dict.fromkeys(["revenue_usd", "roi"], "revenue_usd < 0"),
        **dict.fromkeys(
            ["avg_rating", "rating_cluster"], "avg_rating NOT BETWEEN 0 AND 5"
        ),
    }
    repaired_columns = {
        name: F.expr(f"if({condition}, NULL, {name})")
        for name, condition in null_conditions.items()
    }
    return classified.filter("kept").withColumns(
        repaired_columns | {"movie_key": F.col("survivor")}
    )


def _flag_orphan_keys(
    df: DataFrame, dimension: DataFrame, key: str, spread: str
) -> DataFrame:
    """Add an ``unknown_<key>`` flag for rows whose non-null key is missing from the dimension."""
    joined = skew_join(
        df,
        dimension.select(key, F.lit(True).alias("known")),
        key,
        "left",
        spread=spread,
    )
    return joined.withColumn(
        f"unknown_{key}", F.isnotnull(key) & F.isnull("known")
    ).drop("known")


def _concat_reasons(**conditions: str) -> Column:
    """Return the comma-separated names of the SQL conditions that are true, or null if none are."""
    return F.nullif(
        F.concat_ws(
            ",", *(F.when(F.expr(sql), name) for name, sql in conditions.items())
        ),
        F.lit(""),
    )


def _build_quarantine_rows(table: Table, classified: DataFrame) -> DataFrame:
    original = F.to_json(F.struct(*table.columns), LOSSLESS_JSON_OPTIONS).alias(
        "original_row"
    )
    return classified.filter("reason IS NOT NULL").select(
        F.lit(table.name).alias("table_name"), "reason", original
    )
