"""Explicit schemas for the raw deliveries, processed datasets and warehouse tables.

Schema inference is avoided because it requires an extra scan and would read the month ``2000-01`` as a timestamp
and the batch ID ``0042`` as a number.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

BIGINT = LongType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
TEXT = StringType()
TIMESTAMP_NTZ = TimestampNTZType()

# Precision and scale of the warehouse's measures.
MONEY = DecimalType(14, 2)
MONEY_TOTAL = DecimalType(24, 2)
SCORE = DecimalType(10, 4)
RATING = DecimalType(4, 3)
INDEX_LEVEL = DecimalType(10, 3)
PERCENT = DecimalType(6, 3)

# Maximum string lengths in the warehouse, in code points. Longer values are reported, never truncated.
MAX_LANGUAGE_LENGTH = 10
MAX_GENRE_LENGTH = 50


@dataclass(frozen=True)
class Table:
    """A named dataset and its schema.

    ``batch_column`` is set for tables that are loaded and overwritten by batch. ``day_column`` is set for tables
    that are partitioned by the date of that column.
    """

    name: str
    schema: StructType
    batch_column: str | None = None
    day_column: str | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()

    @property
    def types(self) -> dict[str, DataType]:
        return {field.name: field.dataType for field in self.schema}


def define_table(
    name: str,
    *,
    batch_column: str | None = None,
    day_column: str | None = None,
    **columns: DataType,
) -> Table:
    """Define a table whose columns are the keyword arguments, in order."""
    fields = [StructField(column, data_type) for column, data_type in columns.items()]
    return Table(name, StructType(fields), batch_column, day_column)


# Raw deliveries

RAW_MOVIES = define_table(
    "raw_movies",
    movie_id=BIGINT,
    title=TEXT,
    release_date=TEXT,
    runtime=INT,
    budget=BIGINT,
    revenue=BIGINT,
    popularity=DOUBLE,
    original_language=TEXT,
    genres=TEXT,
)
RAW_RATINGS = define_table(
    "raw_ratings",
    movie_id=BIGINT,
    user_id=BIGINT,
    rating=DOUBLE,
    rated_at=TIMESTAMP_NTZ,
    received_on=DATE,
)
RAW_CPI = define_table("raw_cpi", year_month=TEXT, cpi_value=DOUBLE)
MOVIE_UPDATES = define_table(
    "movie_updates", update_id=BIGINT, batch_date=DATE, **RAW_MOVIES.types
)
RAW_FEED = define_table(
    "raw_feed",
    record_id=BIGINT,
    feed=TEXT,
    file_name=TEXT,
    landed_at=TIMESTAMP_NTZ,
    raw_text=TEXT,
)

# Raw CSV files

MOVIE_FILES = define_table("movies", **RAW_MOVIES.types)
RATING_FILES = define_table("ratings", movie_id=BIGINT, user_id=BIGINT, rating=DOUBLE)
CPI_FILES = define_table("cpi", **RAW_CPI.types)

# Processed datasets

MOVIE_FACTS = define_table(
    "movie_facts",
    **(RAW_MOVIES.types | {"release_date": DATE}),
    avg_rating=DOUBLE,
    rating_count=BIGINT,
    roi=DOUBLE,
    year_month=TEXT,
    rating_cluster=INT,
)
MOVIE_GENRES = define_table("movie_genres", movie_id=BIGINT, genre_name=TEXT)
CPI = define_table("cpi", **RAW_CPI.types)

# Warehouse

DIM_MOVIE = define_table(
    "dim_movie",
    movie_key=BIGINT,
    movie_id=BIGINT,
    title=TEXT,
    original_language=TEXT,
    runtime_minutes=INT,
    release_date=DATE,
    budget_usd=MONEY,
    revenue_usd=MONEY,
    popularity_score=SCORE,
    created_at=TIMESTAMP_NTZ,
)
DIM_GENRE = define_table("dim_genre", genre_key=BIGINT, genre_name=TEXT)
BRIDGE = define_table("dim_movie_genre", movie_key=BIGINT, genre_key=BIGINT)
DIM_DATE = define_table(
    "dim_date",
    date_key=BIGINT,
    full_date=DATE,
    cal_year=INT,
    cal_month=INT,
    cal_quarter=INT,
    year_month=TEXT,
)
DIM_CPI = define_table(
    "dim_cpi",
    cpi_key=BIGINT,
    year_month=TEXT,
    cpi_value=INDEX_LEVEL,
    yoy_pct_change=PERCENT,
)
FACTS = define_table(
    "fact_movie_performance",
    batch_column="load_batch_id",
    fact_key=BIGINT,
    movie_key=BIGINT,
    date_key=BIGINT,
    cpi_key=BIGINT,
    avg_rating=RATING,
    rating_count=BIGINT,
    revenue_usd=MONEY,
    budget_usd=MONEY,
    roi=SCORE,
    rating_cluster=INT,
    load_batch_id=TEXT,
    loaded_at=TIMESTAMP_NTZ,
)
FACT_ARCHIVE = define_table("fact_archive", **FACTS.types)
VALIDATION_LOG = define_table(
    "etl_validation_log",
    run_id=BIGINT,
    batch_id=TEXT,
    run_timestamp=TIMESTAMP_NTZ,
    check_name=TEXT,
    status=TEXT,
    details=TEXT,
)
# Rows deleted or updated by a repair, with their original values serialized as JSON.
QUARANTINE = define_table(
    "quarantine",
    table_name=TEXT,
    reason=TEXT,
    original_row=TEXT,
    repaired_at=TIMESTAMP_NTZ,
)
MOVIE_HISTORY = define_table(
    "movie_history",
    movie_id=BIGINT,
    version=INT,
    valid_from=DATE,
    valid_to=DATE,
    title=TEXT,
    original_language=TEXT,
    runtime_minutes=INT,
    release_date=DATE,
    budget_usd=MONEY,
    revenue_usd=MONEY,
)

STAR_TABLES = (DIM_MOVIE, DIM_GENRE, BRIDGE, DIM_DATE, DIM_CPI, FACTS)
WAREHOUSE_TABLES = (*STAR_TABLES, VALIDATION_LOG)
