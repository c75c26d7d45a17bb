"""DuckDB reference SQL for the load queries."""

from reelmart.queries.transform_sql import (
    AGGREGATE_RATINGS,
    CLEAN_MOVIES,
    CLEANED_COLUMNS,
    CPI_YOY,
    MOVIE_GENRES,
    MOVIE_MEASURES,
    explode_genres_sql,
)


def cast_decimal_sql(expr: str, precision: int, scale: int) -> str:
    """Build SQL that casts to DECIMAL, rounding the decimal digits half away from zero; overflow yields null."""
    return f"try_cast(round(try_cast(({expr})::VARCHAR AS DECIMAL(38, 20)), {scale}) AS DECIMAL({precision}, {scale}))"


def upsert_movies_sql(movies_sql: str, *key_tables: str) -> str:
    """Build SQL for dim_movie after upserting cleaned movies, with new keys above the maximum in `key_tables`."""
    used_keys_sql = " UNION ALL ".join(
        f"SELECT movie_key FROM {table}" for table in key_tables
    )
    return f"""
    WITH delivered AS (
        SELECT movie_id, title, original_language, runtime AS runtime_minutes, release_date,
               {cast_decimal_sql("budget", 14, 2)} AS budget_usd, {cast_decimal_sql("revenue", 14, 2)} AS revenue_usd,
               {cast_decimal_sql("popularity", 10, 4)} AS popularity_score
        FROM ({movies_sql})
    )
    SELECT m.movie_key, d.*, 'updated' AS outcome FROM delivered d JOIN dim_movie m USING (movie_id)
    UNION ALL
    SELECT * EXCLUDE (created_at), 'kept' FROM dim_movie ANTI JOIN delivered USING (movie_id)
    UNION ALL
    SELECT (SELECT coalesce(max(movie_key), 0) FROM ({used_keys_sql})) + row_number() OVER (ORDER BY movie_id),
           *, 'inserted'
    FROM delivered ANTI JOIN dim_movie USING (movie_id)
    """


UPSERT_DIM_MOVIE = upsert_movies_sql(CLEAN_MOVIES, "dim_movie")
LOADED_DIM_MOVIE = upsert_movies_sql(
    CLEAN_MOVIES, "dim_movie", "dim_movie_genre", "fact_movie_performance"
)

UPSERT_DIM_CPI = f"""
WITH rounded AS (
    SELECT year_month, {cast_decimal_sql("cpi_value", 10, 3)} AS cpi_value,
           {cast_decimal_sql("yoy_pct_change", 6, 3)} AS yoy_pct_change
    FROM ({CPI_YOY})
), delivered AS (FROM rounded WHERE cpi_value IS NOT NULL)
SELECT c.cpi_key, d.* FROM delivered d JOIN dim_cpi c USING (year_month)
UNION ALL
SELECT * FROM dim_cpi ANTI JOIN delivered USING (year_month)
UNION ALL
SELECT (SELECT coalesce(max(cpi_key), 0) FROM dim_cpi) + row_number() OVER (ORDER BY year_month), *
FROM delivered ANTI JOIN dim_cpi USING (year_month)
"""

INSERT_NEW_DATES = f"""
WITH months AS (
    SELECT DISTINCT date_trunc('month', release_date)::DATE AS first_day, left(release_date::VARCHAR, 7) AS year_month
    FROM ({CLEAN_MOVIES}) WHERE release_date IS NOT NULL
)
SELECT * FROM dim_date
UNION ALL
SELECT (SELECT coalesce(max(date_key), 0) FROM dim_date) + row_number() OVER (ORDER BY first_day),
       first_day, year(first_day)::INT, month(first_day)::INT, quarter(first_day)::INT, year_month
FROM months ANTI JOIN dim_date USING (year_month)
"""

INSERT_NEW_GENRES = f"""
SELECT * FROM dim_genre
UNION ALL
SELECT (SELECT coalesce(max(genre_key), 0) FROM dim_genre) + row_number() OVER (ORDER BY genre_name), genre_name
FROM (SELECT genre_name FROM ({MOVIE_GENRES}) EXCEPT SELECT genre_name FROM dim_genre)
"""

INSERT_NEW_BRIDGE = f"""
WITH movies AS ({upsert_movies_sql(CLEAN_MOVIES, "dim_movie", "dim_movie_genre")}),
genres AS ({INSERT_NEW_GENRES}),
today AS (
    SELECT movie_key, genre_key FROM ({MOVIE_GENRES}) JOIN movies USING (movie_id) JOIN genres USING (genre_name)
), pairs AS (
    SELECT *, 'added' AS state FROM (FROM today EXCEPT FROM dim_movie_genre)
    UNION ALL SELECT *, 'confirmed' FROM (FROM today INTERSECT FROM dim_movie_genre)
    UNION ALL SELECT *, 'stale' FROM (FROM dim_movie_genre EXCEPT FROM today)
)
SELECT movie_key, genre_key, movie_id, genre_name, state
FROM pairs LEFT JOIN movies USING (movie_key) LEFT JOIN genres USING (genre_key)
"""

ASSIGN_MOVIE_KEYS = f"SELECT movie_key, movie_id, outcome = 'inserted' AS is_new FROM ({UPSERT_DIM_MOVIE})"

# Facts for the incoming batch, excluding fact_key and rating_cluster.
LOADED_FACTS = f"""
SELECT m.movie_key, f.movie_id, d.date_key, d.full_date, c.cpi_key, c.cpi_value,
       {cast_decimal_sql("avg_rating", 4, 3)} AS avg_rating, rating_count,
       {cast_decimal_sql("revenue", 14, 2)} AS revenue_usd, {cast_decimal_sql("budget", 14, 2)} AS budget_usd,
       {cast_decimal_sql("roi", 10, 4)} AS roi
FROM ({MOVIE_MEASURES}) f
JOIN ({LOADED_DIM_MOVIE}) m USING (movie_id)
LEFT JOIN (SELECT DISTINCT ON (year_month) * FROM ({INSERT_NEW_DATES}) ORDER BY date_key) d USING (year_month)
LEFT JOIN (SELECT DISTINCT ON (year_month) * FROM ({UPSERT_DIM_CPI}) ORDER BY cpi_key) c USING (year_month)
"""

LOADED_BATCH_WITHOUT_KEYS = f"""
SELECT * EXCLUDE (movie_key, date_key, cpi_key), '2024-04-01' AS load_batch_id FROM ({LOADED_FACTS})
"""

RELOAD_FACT_BATCH = f"""
WITH reloaded AS (
    SELECT coalesce(last(load_batch_id ORDER BY loaded_at, fact_key), '2024-04-01') AS load_batch_id
    FROM fact_movie_performance
), facts AS (
    SELECT load_batch_id, movie_key, revenue_usd, rating_count
    FROM fact_movie_performance ANTI JOIN reloaded USING (load_batch_id)
    UNION ALL
    SELECT (FROM reloaded), movie_key, revenue_usd, rating_count FROM ({LOADED_FACTS})
)
SELECT load_batch_id, count(*) AS fact_count, count(DISTINCT movie_key) AS movie_count,
       sum(revenue_usd)::DECIMAL(24, 2) AS total_revenue, sum(rating_count)::BIGINT AS total_ratings
FROM facts GROUP BY load_batch_id
"""

DAILY_UPDATES = f"""
SELECT batch_date, update_id, {CLEANED_COLUMNS}
FROM movie_updates WHERE movie_id IS NOT NULL AND title <> ''
QUALIFY row_number() OVER (PARTITION BY movie_id, batch_date ORDER BY update_id DESC) = 1
"""

LATEST_UPDATES = (
    f"SELECT DISTINCT ON (movie_id) * FROM ({DAILY_UPDATES}) ORDER BY batch_date DESC"
)

REPLAY_DAILY_BATCHES = f"""
WITH movies AS ({upsert_movies_sql(LATEST_UPDATES, "dim_movie", "dim_movie_genre", "fact_movie_performance")}),
pairs AS (
    SELECT movie_key, genre_key, NULL AS new_genre FROM dim_movie_genre
    UNION
    SELECT movie_key, genre_key, CASE WHEN genre_key IS NULL THEN genre_name END
    FROM ({explode_genres_sql(DAILY_UPDATES)}) JOIN movies USING (movie_id) LEFT JOIN dim_genre USING (genre_name)
)
SELECT batch_date::VARCHAR AS load_batch_id, movie_id, m.title, left(u.release_date::VARCHAR, 7) AS year_month,
       {cast_decimal_sql("revenue", 14, 2)} AS revenue_usd,
       {cast_decimal_sql("(revenue - budget)::DOUBLE / budget", 10, 4)} AS roi, rating_count,
       (SELECT count(*) FROM pairs p WHERE p.movie_key = m.movie_key) AS genre_count
FROM ({DAILY_UPDATES}) u JOIN movies m USING (movie_id) LEFT JOIN ({AGGREGATE_RATINGS}) USING (movie_id)
"""
