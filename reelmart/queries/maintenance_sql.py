"""DuckDB reference SQL for the maintenance queries."""

from reelmart.queries.load_sql import DAILY_UPDATES, cast_decimal_sql
from reelmart.queries.transform_sql import explode_genres_sql

COMPACT_FACT_HISTORY = """
SELECT movie_key, * EXCLUDE (movie_key), count(*) OVER (PARTITION BY movie_key) - 1 AS archived_count
FROM fact_movie_performance
QUALIFY row_number() OVER (PARTITION BY movie_key ORDER BY loaded_at DESC, fact_key DESC) = 1
"""

RETIRE_MOVIES = """
WITH gone AS (
    SELECT movie_key, movie_id,
           (SELECT count(*) FROM fact_movie_performance f WHERE f.movie_key = m.movie_key) AS fact_count,
           (SELECT count(*) FROM dim_movie_genre p WHERE p.movie_key = m.movie_key) AS pairs
    FROM dim_movie m ANTI JOIN raw_movies USING (movie_id)
)
SELECT movie_key, movie_id, fact_count, if(fact_count = 0, 'deleted', 'blocked') AS outcome,
       if(fact_count = 0, pairs, 0) AS pairs_removed
FROM gone
"""

RETIRE_GENRES = f"""
SELECT *, (SELECT count(*) FROM dim_movie_genre p WHERE p.genre_key = g.genre_key) AS pairs_removed
FROM dim_genre g ANTI JOIN ({explode_genres_sql("FROM raw_movies")}) USING (genre_name)
"""

CPI_COVERAGE_GAPS = """
SELECT date_key, year_month, count(*) AS fact_count, count(DISTINCT movie_key) AS movie_count,
       sum(revenue_usd)::DECIMAL(24, 2) AS revenue_usd,
       (SELECT min(c.cpi_key) FROM dim_cpi c WHERE c.year_month = d.year_month) AS found_cpi_key
FROM fact_movie_performance LEFT JOIN dim_date d USING (date_key)
WHERE date_key IS NOT NULL AND cpi_key IS NULL GROUP BY date_key, year_month
"""

RELABEL_CLUSTERS = """
SELECT load_batch_id, rating_cluster AS old_cluster,
       row_number() OVER (PARTITION BY load_batch_id ORDER BY avg(avg_rating), rating_cluster)::INT - 1 AS new_cluster,
       count(*) AS fact_count, avg(avg_rating) AS mean_rating
FROM fact_movie_performance WHERE rating_cluster IS NOT NULL GROUP BY load_batch_id, rating_cluster
"""

REPAIR_WAREHOUSE = """
WITH survivors AS (
    SELECT movie_key, min(movie_key) FILTER (title <> '') OVER (PARTITION BY movie_id) AS survivor
    FROM dim_movie QUALIFY survivor IS NOT NULL
), pairs AS (
    SELECT survivor, count(DISTINCT genre_key) AS genres
    FROM dim_movie_genre JOIN survivors USING (movie_key) JOIN dim_genre USING (genre_key) GROUP BY survivor
)
SELECT fact_key, survivor AS movie_key, d.date_key, c.cpi_key,
       CASE WHEN avg_rating BETWEEN 0 AND 5 THEN avg_rating END AS avg_rating,
       CASE WHEN revenue_usd >= 0 THEN revenue_usd END AS revenue_usd,
       CASE WHEN f.revenue_usd < 0 THEN NULL ELSE roi END AS roi,
       CASE WHEN f.avg_rating NOT BETWEEN 0 AND 5 THEN NULL ELSE rating_cluster END AS rating_cluster,
       load_batch_id, coalesce(genres, 0) AS genre_count
FROM fact_movie_performance f JOIN survivors USING (movie_key) LEFT JOIN pairs USING (survivor)
LEFT JOIN dim_date d ON d.date_key = f.date_key LEFT JOIN dim_cpi c ON c.cpi_key = f.cpi_key
QUALIFY row_number() OVER (PARTITION BY load_batch_id, survivor ORDER BY fact_key DESC) = 1
"""

MOVIE_HISTORY = f"""
WITH states AS (
    (SELECT DISTINCT ON (movie_id) movie_id, NULL::DATE AS valid_from, title, original_language, runtime_minutes,
            release_date, budget_usd, revenue_usd
     FROM dim_movie ORDER BY movie_key)
    UNION ALL
    SELECT movie_id, batch_date, title, original_language, runtime, release_date, {cast_decimal_sql("budget", 14, 2)},
           {cast_decimal_sql("revenue", 14, 2)}
    FROM ({DAILY_UPDATES})
), described AS (
    SELECT *, json_array(title, original_language, runtime_minutes, release_date, budget_usd::VARCHAR,
                         revenue_usd::VARCHAR) AS state
    FROM states
), changes AS (
    FROM described
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY movie_id ORDER BY valid_from NULLS FIRST)
)
SELECT movie_id, (row_number() OVER days)::INT AS version, valid_from, lead(valid_from) OVER days AS valid_to,
       * EXCLUDE (movie_id, valid_from, state)
FROM changes WINDOW days AS (PARTITION BY movie_id ORDER BY valid_from NULLS FIRST)
"""
