"""DuckDB reference SQL that computes the final results of the streaming queries in batch."""

from reelmart.queries.analytics_sql import (
    FACTS_WITH_REVENUE,
    GENRES_BY_MOVIE_ID,
    revenue_by_genre_sql,
)
from reelmart.queries.extract_sql import PARSE_CPI_PAYLOADS
from reelmart.queries.load_sql import LATEST_UPDATES, upsert_movies_sql

STREAM_RATING_AGGREGATES = """
SELECT movie_id, avg(rating) FILTER (isfinite(rating)) AS avg_rating,
       count(*) FILTER (isfinite(rating)) AS rating_count, max(rated_at) AS last_rated_at
FROM raw_ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
"""

STREAM_DAILY_GENRE_RATINGS = f"""
SELECT genre_name, rated_at::DATE AS rated_on, count(*) AS vote_count, avg(rating) AS avg_rating
FROM raw_ratings JOIN ({GENRES_BY_MOVIE_ID}) USING (movie_id)
WHERE rated_at IS NOT NULL AND isfinite(rating) GROUP BY ALL
"""

STREAM_DISTINCT_RATINGS = (
    "SELECT DISTINCT movie_id, user_id, rating, rated_at FROM raw_ratings"
)

STREAM_RATING_CHECKS = """
WITH classified AS (
    SELECT *, CASE WHEN movie_id IS NULL OR user_id IS NULL OR rating IS NULL THEN 'missing'
                   WHEN isnan(rating) OR rating < 0 OR rating > 5 THEN 'out_of_bounds'
                   WHEN movie_id IN (SELECT movie_id FROM raw_movies) THEN 'accepted'
                   ELSE 'unknown_movie' END AS kind
    FROM raw_ratings
)
SELECT received_on, count(*) FILTER (kind = 'accepted') AS accepted, count(*) FILTER (kind = 'missing') AS missing,
       count(*) FILTER (kind = 'out_of_bounds') AS out_of_bounds,
       count(*) FILTER (kind = 'unknown_movie') AS unknown_movie,
       count(*) FILTER (kind = 'accepted' AND rated_at::DATE < received_on) AS late,
       CASE WHEN out_of_bounds > 0 THEN 'FAIL' WHEN accepted < count(*) THEN 'WARN' ELSE 'PASS' END AS status
FROM classified GROUP BY received_on
"""

# A new movie's surrogate key depends on the micro-batch it first appears in, so it is null here.
UPDATED_MOVIES = f"""
SELECT if(outcome = 'inserted', NULL, movie_key) AS movie_key, m.* EXCLUDE (movie_key, outcome),
       update_id AS last_update_id
FROM ({upsert_movies_sql(LATEST_UPDATES, "dim_movie")}) m LEFT JOIN ({LATEST_UPDATES}) USING (movie_id)
"""

STREAM_CPI_UPSERTS = f"""
SELECT year_month, last(cpi_value ORDER BY landed_at, record_id, obs_no) AS cpi_value,
       last(record_id ORDER BY landed_at, record_id) AS record_id, count(*) AS times_reported,
       min(cpi_value) AS min_value, max(cpi_value) AS max_value
FROM ({PARSE_CPI_PAYLOADS}) JOIN raw_feed USING (record_id) GROUP BY year_month
"""

STREAM_GENRE_REVENUE = revenue_by_genre_sql(FACTS_WITH_REVENUE)
