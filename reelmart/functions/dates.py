"""Helpers for dates, month keys and load timestamps, all independent of the session time zone."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from reelmart.functions.values import as_column
from reelmart.schemas import TIMESTAMP_NTZ

FULL_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
MONTH_KEY_PATTERN = r"\A(?!0000)[0-9]{4}-(0[1-9]|1[0-2])\z"
MONTH_KEY_LENGTH = len("YYYY-MM")


def strict_date(text: Column | str) -> Column:
    """Parse a YYYY-MM-DD date, returning null if it is invalid. A plain cast would also accept ``2001``."""
    text = as_column(text)
    return F.when(text.rlike(FULL_DATE_PATTERN), text.try_cast("date"))


def month_key(date: Column | str) -> Column:
    """Format a date or a timestamp without time zone as YYYY-MM."""
    return F.substring_index(as_column(date).cast("date").cast("string"), "-", 2)


def same_month_last_year(year_month: Column | str) -> Column:
    """Return the month key twelve calendar months earlier, or null if ``year_month`` is invalid."""
    year_month = as_column(year_month)
    year = F.substring(year_month, 1, 4).try_cast("int")
    prior_year_key = F.format_string("%04d-%s", year - 1, F.substring(year_month, 6, 2))
    return F.when(year_month.rlike(MONTH_KEY_PATTERN), prior_year_key)


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def utc_timestamp_literal(timestamp: datetime) -> Column:
    """Return a timestamp literal, so that all tasks, including retries, write the same value."""
    return F.lit(timestamp.isoformat()).cast(TIMESTAMP_NTZ)
