"""Generate synthetic data for use when a real source is unavailable. Output is deterministic at any scale."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmart.functions.dates import month_key
from reelmart.functions.draws import DeterministicRandom
from reelmart.functions.values import clamp_rating
from reelmart.schemas import INDEX_LEVEL
from reelmart.session import choose_num_partitions

DEFAULT_MOVIE_COUNT = 45_000
DEFAULT_SEED = 42
FIRST_YEAR, LAST_YEAR = 2000, 2023
USER_COUNT = 50_000
MAX_GENRES_PER_MOVIE = 3

# Genres for synthetic movies, sampled uniformly.
GENRES = (
    "Action",
    "Adventure",
    "Animation",
    "Comedy",
    "Crime",
    "Documentary",
    "Drama",
    "Family",
    "Fantasy",
    "History",
    "Horror",
    "Music",
    "Mystery",
    "Romance",
    "Science Fiction",
    "Thriller",
    "War",
    "Western",
)
# Sampling weights for the original language of synthetic movies, in percent.
LANGUAGE_WEIGHTS = {
    "en": 55,
    "fr": 8,
    "es": 8,
    "hi": 6,
    "ja": 6,
    "de": 5,
    "ko": 4,
    "it": 4,
    "zh": 2,
    "ru": 2,
}

# Synthetic CPI parameters: the base level before the first month, the default monthly growth rate,
# and per-year overrides of that rate.
CPI_START = 169.0
CPI_DEFAULT_GROWTH = 0.0018
CPI_GROWTH_BY_YEAR = {2020: 0.0005, 2021: 0.006, 2022: 0.006}


def movies(
    spark: SparkSession, num_movies: int = DEFAULT_MOVIE_COUNT, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate movies with IDs 1 to ``num_movies`` and right-skewed budgets and revenues."""
    rng = DeterministicRandom(seed, "movie_id")
    release_date = F.make_date(
        rng.integer("year", FIRST_YEAR, LAST_YEAR),
        rng.integer("month", 1, 12),
        rng.integer("day", 1, 28),
    )
    genres = F.slice(
        rng.distinct_choices("genres", GENRES, MAX_GENRES_PER_MOVIE),
        1,
        rng.integer("genre_count", 1, MAX_GENRES_PER_MOVIE),
    )
    ids_df = spark.range(1, num_movies + 1).toDF("movie_id")
    return ids_df.withColumn(
        "budget", F.floor(rng.lognormal("budget", 15.5, 1.4))
    ).select(
        "movie_id",
        F.concat(F.lit("Synthetic Movie #"), F.col("movie_id").cast("string")).alias(
            "title"
        ),
        release_date.cast("string").alias("release_date"),
        F.greatest(F.floor(rng.normal("runtime", 105.0, 22.0)), F.lit(60))
        .cast("int")
        .alias("runtime"),
        "budget",
        F.floor(F.col("budget") * rng.lognormal("payback", 0.6, 1.1)).alias("revenue"),
        F.round(F.greatest(rng.lognormal("popularity", 1.2, 0.9), F.lit(0.1)), 4).alias(
            "popularity"
        ),
        rng.weighted_choice("language", LANGUAGE_WEIGHTS).alias("original_language"),
        F.array_join(genres, "|").alias("genres"),
    )


def ratings(movies_df: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate a log-normal number of ratings for each movie ID, normally distributed around a per-movie mean."""
    movie_rng = DeterministicRandom(seed, "movie_id")
    vote_rng = DeterministicRandom(seed, "movie_id", "vote")
    ids_df = movies_df.select("movie_id").dropna().distinct()
    # Each ID explodes into about 100 rows, so sizing by the ID count alone would give far too few partitions.
    repartitioned_df = ids_df.repartition(
        choose_num_partitions(movies_df.sparkSession, 100 * movies_df.count())
    )
    movie_params_df = repartitioned_df.select(
        "movie_id",
        movie_rng.normal("quality", 3.4, 0.7).alias("quality"),
        F.greatest(F.floor(movie_rng.lognormal("votes", 4.0, 1.1)), F.lit(1)).alias(
            "votes"
        ),
    )
    rating = F.rint(vote_rng.normal("rating", F.col("quality"), 0.6) * 2) / 2
    return movie_params_df.withColumn(
        "vote", F.explode(F.sequence(F.lit(1), "votes"))
    ).select(
        "movie_id",
        vote_rng.integer("user", 1, USER_COUNT).cast("bigint").alias("user_id"),
        clamp_rating(rating).alias("rating"),
    )


def generate_cpi_series(spark: SparkSession) -> DataFrame:
    """Generate a compounded monthly CPI series. Levels are computed in closed form, so rows are independent."""
    elapsed_months = F.col("id").cast("int")
    level = F.pow(1 + CPI_DEFAULT_GROWTH, elapsed_months) * CPI_START
    for year, growth in CPI_GROWTH_BY_YEAR.items():
        months_of_year = F.least(
            F.greatest(elapsed_months - 12 * (year - FIRST_YEAR), F.lit(0)), F.lit(12)
        )
        level = level * F.pow((1 + growth) / (1 + CPI_DEFAULT_GROWTH), months_of_year)
    month = F.add_months(F.lit(f"{FIRST_YEAR}-01-01").cast("date"), elapsed_months - 1)
    return spark.range(
        1, 12 * (LAST_YEAR - FIRST_YEAR + 1) + 1, numPartitions=1
    ).select(
        month_key(month).alias("year_month"), level.cast(INDEX_LEVEL).alias("cpi_value")
    )
