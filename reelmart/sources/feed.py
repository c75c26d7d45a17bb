"""Parse raw feed records into typed rows: movie and rating CSV lines, and JSON responses from the CPI API."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmart.concurrency import ensure_min_parallelism
from reelmart.functions import parsing
from reelmart.functions.dates import MONTH_KEY_LENGTH
from reelmart.operators.latest import get_latest_per_key
from reelmart.schemas import DOUBLE, Table

CPI_FEED = "cpi"


def parse_csv_lines(feed_df: DataFrame, table: Table) -> tuple[DataFrame, DataFrame]:
    """Split the feed matching ``table.name`` into parsed rows and malformed lines, both with their record_id.

    Empty records and header lines are dropped. An invalid number becomes null and does not make the line malformed.
    """
    raw_text = F.col("raw_text")
    lines_df = feed_df.filter(
        (F.col("feed") == table.name) & ~raw_text.isin("", ",".join(table.columns))
    )
    is_well_formed = parsing.is_csv_record(raw_text, len(table.columns))
    fields = F.col("fields")
    parsed_df = (
        ensure_min_parallelism(lines_df.filter(is_well_formed))
        .select("record_id", parsing.split_csv_fields(raw_text).alias("fields"))
        .withColumns(
            {
                name: parsing.unquote(F.get(fields, index))
                for index, name in enumerate(table.columns)
            }
        )
        .withColumns(
            {
                name: parsing.parse_as(F.col(name), dtype)
                for name, dtype in table.types.items()
            }
        )
        .drop("fields")
    )
    return parsed_df, lines_df.filter(~is_well_formed).select(
        "record_id", "file_name", "raw_text"
    )


def parse_cpi_observations(feed_df: DataFrame) -> DataFrame:
    """Return one row per valid observation in the CPI responses. Supports streaming DataFrames.

    Malformed responses and missing values are skipped. ``obs_no`` is the 1-based position in the response.
    """
    return _explode_observations(
        ensure_min_parallelism(feed_df.filter(F.col("feed") == CPI_FEED))
    )


def get_latest_cpi_series(feed_df: DataFrame) -> DataFrame:
    """Return the CPI series from the most recently landed response, keeping the last observation for each month."""
    responses_df = feed_df.filter(F.col("feed") == CPI_FEED)
    latest_record_id = responses_df.agg(
        F.max_by("record_id", F.struct("landed_at", "record_id"))
    ).first()[0]
    observations_df = _explode_observations(
        responses_df.filter(F.col("record_id") == F.lit(latest_record_id))
    )
    return get_latest_per_key(
        observations_df, ["year_month"], ["obs_no"], ["cpi_value"]
    )


def _explode_observations(responses_df: DataFrame) -> DataFrame:
    # Each step ends in a generator so the optimizer cannot inline it and re-evaluate it for every reference.
    marked_json = F.explode(F.array(parsing.mark_json_scalars(F.col("raw_text"))))
    elements = parsing.parse_strict_json_object(
        F.col("marked"), "`observations#`: array<string>"
    )["observations#"]
    element = F.when(F.col("element").endswith("}"), F.col("element"))
    fields = F.from_json(element, "`date#` string, `value#` string")
    return (
        responses_df.select("record_id", "landed_at", marked_json.alias("marked"))
        .select(
            "record_id", "landed_at", F.posexplode(elements).alias("place", "element")
        )
        .select("*", F.inline(F.array(fields)))
        .select(
            "record_id",
            "landed_at",
            (F.col("place") + 1).alias("obs_no"),
            F.substring(
                parsing.extract_marked_string(F.col("date#")), 1, MONTH_KEY_LENGTH
            ).alias("year_month"),
            parsing.parse_as(
                parsing.extract_marked_number(F.col("value#")), DOUBLE
            ).alias("cpi_value"),
        )
        .filter(f"length(year_month) = {MONTH_KEY_LENGTH} AND cpi_value IS NOT NULL")
    )
