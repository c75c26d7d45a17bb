"""DuckDB reference SQL for the transform queries."""

from reelmart.queries.extract_sql import EXTRACT_MOVIE_FILES

CLEANED_COLUMNS = """
    movie_id, title,
    CASE WHEN regexp_full_match(release_date, '[0-9]{4}-[0-9]{2}-[0-9]{2}') AND release_date >= '0001'
         THEN try_cast(release_date AS DATE) END AS release_date,
    CASE WHEN runtime BETWEEN 1 AND 600 THEN runtime END AS runtime,
    CASE WHEN budget > 1000 THEN budget END AS budget,
    CASE WHEN revenue > 1000 THEN revenue END AS revenue,
    CASE WHEN isfinite(popularity) THEN popularity END AS popularity,
    nullif(original_language, '') AS original_language, nullif(genres, '') AS genres
"""

CLEAN_MOVIES = f"""
SELECT {CLEANED_COLUMNS}
FROM (
    FROM ({EXTRACT_MOVIE_FILES})
    WHERE movie_id IS NOT NULL AND title IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY movie_id
        ORDER BY title, release_date, runtime, budget, revenue, popularity, original_language, genres
    ) = 1
)
"""


def explode_genres_sql(movies_sql: str) -> str:
    """Build SQL that explodes a movie query into one row per movie and listed genre."""
    return f"""
    SELECT movie_id, regexp_replace(piece, '^ +| +$', '', 'g') AS genre_name
    FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS piece FROM ({movies_sql}))
    WHERE genre_name <> ''
    """


MOVIE_GENRES = explode_genres_sql(CLEAN_MOVIES)

AGGREGATE_RATINGS = """
SELECT movie_id, avg(rating) FILTER (isfinite(rating)) AS avg_rating,
       count(*) FILTER (isfinite(rating)) AS rating_count
FROM raw_ratings WHERE movie_id IS NOT NULL GROUP BY movie_id
"""

MOVIE_MEASURES = f"""
SELECT movie_id, budget, revenue, popularity, avg_rating, rating_count,
       (revenue - budget)::DOUBLE / budget AS roi, left(release_date::VARCHAR, 7) AS year_month
FROM ({CLEAN_MOVIES}) LEFT JOIN ({AGGREGATE_RATINGS}) USING (movie_id)
"""

UNTIERED_MOVIE_FACTS = f"""
SELECT c.*, avg_rating, rating_count, roi, year_month FROM ({CLEAN_MOVIES}) c JOIN ({MOVIE_MEASURES}) USING (movie_id)
"""

CPI_YOY = """
WITH changes AS (
    SELECT c.year_month, c.cpi_value,
           (c.cpi_value / lag(c.cpi_value, 12) OVER (ORDER BY c.year_month) - 1) * 100 AS by_rows,
           (c.cpi_value / b.cpi_value - 1) * 100 AS by_calendar
    FROM raw_cpi c
    LEFT JOIN raw_cpi b
      ON regexp_full_match(c.year_month, '[0-9]{4}-(0[1-9]|1[0-2])')
     AND b.year_month = printf('%04d', try_cast(c.year_month[:4] AS INT) - 1) || c.year_month[5:]
)
SELECT year_month, cpi_value, CASE WHEN isfinite(by_rows) THEN by_rows END AS yoy_pct_change,
       CASE WHEN isfinite(by_calendar) THEN by_calendar END AS calendar_yoy_pct
FROM changes
"""

LATEST_VOTE_RATINGS = """
WITH votes AS (
    SELECT movie_id, rating,
           row_number() OVER (PARTITION BY movie_id, user_id ORDER BY rated_at DESC, rating DESC) = 1 AS kept
    FROM raw_ratings WHERE movie_id IS NOT NULL AND user_id IS NOT NULL AND isfinite(rating)
)
SELECT movie_id, count(*) FILTER (kept) AS rater_count, avg(rating) FILTER (kept) AS avg_rating,
       count(*) FILTER (NOT kept) AS superseded_count
FROM votes GROUP BY movie_id
"""

INCREMENTAL_RATING_REFRESH = """
WITH votes AS (SELECT *, received_on = max(received_on) OVER () AS is_newest FROM raw_ratings)
SELECT movie_id, avg(rating) FILTER (isfinite(rating)) AS avg_rating,
       count(*) FILTER (isfinite(rating)) AS rating_count,
       count(*) FILTER (isfinite(rating) AND is_newest) AS added_count, bool_and(is_newest) AS is_new
FROM votes WHERE movie_id IS NOT NULL GROUP BY movie_id
"""
