"""Year-over-year change in the monthly consumer price index (CPI)."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmart.functions.dates import same_month_last_year
from reelmart.functions.values import finite
from reelmart.operators.ordering import with_global_row_number

ROWS_PER_YEAR = 12


def with_yoy_by_rows(cpi_series: DataFrame) -> DataFrame:
    """Add yoy_pct_change using a 12-row lag. This is the value stored in the warehouse."""
    numbered = with_global_row_number(cpi_series, ["year_month"])
    lag_position = F.col("position") - ROWS_PER_YEAR
    return _with_pct_change(numbered, "position", lag_position, "yoy_pct_change").drop(
        "position"
    )


def with_yoy_by_calendar(cpi_series: DataFrame) -> DataFrame:
    """Add calendar_yoy_pct relative to the same month of the prior year, so gaps cannot misalign the comparison."""
    return _with_pct_change(
        cpi_series, "year_month", same_month_last_year("year_month"), "calendar_yoy_pct"
    )


def _with_pct_change(
    cpi_series: DataFrame, key_col: str, base_key: Column, output_col: str
) -> DataFrame:
    base_values = cpi_series.select(
        F.col(key_col).alias("base_key"), F.col("cpi_value").alias("base")
    )
    pct_change = finite((F.try_divide("cpi_value", "base") - 1) * 100)
    return cpi_series.join(base_values, base_key == F.col("base_key"), "left").select(
        *cpi_series.columns, pct_change.alias(output_col)
    )
