"""Value-level cleaning and validation rules. Invalid values become null; rows are never dropped."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Sources use 0 or a small placeholder for unknown amounts; only amounts above this are treated as valid.
PLACEHOLDER_AMOUNT_THRESHOLD = 1000
# Minimum and maximum plausible runtime, in minutes.
RUNTIME_RANGE = (1, 600)
# Minimum and maximum user rating.
RATING_SCALE = (0.5, 5.0)
# Labels for rating tiers 0, 1 and 2, and the fallback for any other value.
TIER_LABELS = ("Low-rated", "Mid-tier", "Top-rated")
NO_TIER_LABEL = "Unclassified"


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def unique_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {col_name.lower() for col_name in df.columns}
    while name in existing_names:
        name += "_"
    return name


def null_if_empty(text: Column | str) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return F.nullif(text, F.lit(""))


def finite(number: Column | str) -> Column:
    """Replace NaN and infinities with null. Spark orders NaN above infinity, so one comparison covers both."""
    number = as_column(number)
    return F.when(F.abs(number) < float("inf"), number)


def plausible_money(amount: Column | str) -> Column:
    amount = as_column(amount)
    return F.when(amount > PLACEHOLDER_AMOUNT_THRESHOLD, amount)


def plausible_runtime(minutes: Column | str) -> Column:
    minutes = as_column(minutes)
    return F.when(minutes.between(*RUNTIME_RANGE), minutes)


def split_genre_names(genres: Column | str) -> Column:
    """Split a ``|``-delimited genre list, trimming spaces and dropping empty items. Duplicates are preserved."""
    return F.array_remove(
        F.transform(F.split(genres, r"\|"), lambda name: F.trim(name)), ""
    )


def return_on_investment(revenue: Column | str, budget: Column | str) -> Column:
    """Return the profit per dollar spent, as a double."""
    revenue = as_column(revenue)
    budget = as_column(budget)
    return F.try_divide((revenue - budget).cast("double"), budget.cast("double"))


def tier_label(cluster: Column | str) -> Column:
    labels = F.array(*map(F.lit, TIER_LABELS))
    return F.coalesce(F.get(labels, as_column(cluster)), F.lit(NO_TIER_LABEL))


def clamp_rating(rating: Column) -> Column:
    """Clamp the rating to ``RATING_SCALE``."""
    min_rating, max_rating = map(F.lit, RATING_SCALE)
    return F.least(F.greatest(rating, min_rating), max_rating)
