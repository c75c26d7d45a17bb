"""DuckDB reference SQL for the end-to-end pipeline runs."""

from reelmart.queries.analytics_sql import (
    CPI_VS_BOXOFFICE,
    CURRENT_FACTS,
    GENRE_REVENUE,
    GENRES_BY_MOVIE_KEY,
    LATEST_VALIDATION_REPORT,
    TIER_LABEL,
    TOP_RATED_CLUSTERS,
)
from reelmart.queries.load_sql import (
    INSERT_NEW_DATES,
    INSERT_NEW_GENRES,
    LOADED_DIM_MOVIE,
    LOADED_FACTS,
    UPSERT_DIM_CPI,
    cast_decimal_sql,
)
from reelmart.queries.quality_sql import check_results_sql
from reelmart.queries.transform_sql import CLEAN_MOVIES, MOVIE_GENRES, MOVIE_MEASURES
from reelmart.schemas import FACTS

ALL_FACTS_AFTER_LOAD = (
    f"FROM fact_movie_performance UNION ALL BY NAME FROM ({LOADED_FACTS})"
)

DAILY_REFRESH = f"""
SELECT *, '2024-04-01' AS batch_id FROM ({check_results_sql(LOADED_DIM_MOVIE, ALL_FACTS_AFTER_LOAD)})
"""

LOADED_BRIDGE = f"""
FROM dim_movie_genre
UNION ALL (
    SELECT movie_key, genre_key
    FROM ({MOVIE_GENRES}) JOIN ({LOADED_DIM_MOVIE}) USING (movie_id) JOIN ({INSERT_NEW_GENRES}) USING (genre_name)
    EXCEPT FROM dim_movie_genre
)
"""

_TABLES_AFTER_RUN = {
    "dim_movie": LOADED_DIM_MOVIE,
    "dim_genre": INSERT_NEW_GENRES,
    "dim_movie_genre": LOADED_BRIDGE,
    "dim_date": INSERT_NEW_DATES,
    "dim_cpi": UPSERT_DIM_CPI,
    "fact_movie_performance": f"SELECT {', '.join(FACTS.columns)} FROM ({ALL_FACTS_AFTER_LOAD})",
    "etl_validation_log": "SELECT run_id FROM etl_validation_log UNION ALL FROM range(7)",
}

RESUME_DAILY_REFRESH = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS rows_after_stop, (SELECT count(*) FROM ({query})) AS rows_at_end
        FROM {table}"""
    for table, query in _TABLES_AFTER_RUN.items()
)

_VIEW_METRICS = " UNION ALL ".join(
    f"SELECT '{name}' AS view_name, count(*) AS row_count, sum({revenue_col})::DECIMAL(24, 2) AS revenue FROM ({query})"
    for name, revenue_col, query in [
        ("genre_revenue", "total_revenue", GENRE_REVENUE),
        ("top_rated_clusters", "revenue_usd", TOP_RATED_CLUSTERS),
        ("cpi_vs_boxoffice", "monthly_revenue", CPI_VS_BOXOFFICE),
    ]
)

SERVE_LIVE_VIEWS = f"""
WITH {", ".join(f"loaded_{table} AS MATERIALIZED ({query})" for table, query in _TABLES_AFTER_RUN.items())}
SELECT 'before' AS moment, *, NULL::VARCHAR AS batch_id FROM ({_VIEW_METRICS})
UNION ALL
SELECT 'before', 'latest_validation_report', count(*), NULL, max(batch_id) FROM ({LATEST_VALIDATION_REPORT})
UNION ALL
SELECT 'after', *, NULL
FROM (WITH {", ".join(f"{table} AS (FROM loaded_{table})" for table in _TABLES_AFTER_RUN)} {_VIEW_METRICS})
UNION ALL
SELECT 'after', 'latest_validation_report', 7 + count(*), NULL, '2024-04-01'
FROM etl_validation_log WHERE batch_id = '2024-04-01'
"""

# In a rebuilt warehouse, natural keys can substitute for surrogate keys.
REBUILT_FACTS = f"""
SELECT movie_id AS movie_key, f.year_month AS date_key, c.year_month AS cpi_key,
       {cast_decimal_sql("avg_rating", 4, 3)} AS avg_rating, {cast_decimal_sql("revenue", 14, 2)} AS revenue_usd
FROM ({MOVIE_MEASURES}) f
LEFT JOIN raw_cpi c ON c.year_month = f.year_month AND {cast_decimal_sql("cpi_value", 10, 3)} IS NOT NULL
"""

REBUILD_WAREHOUSE = check_results_sql(
    f"SELECT *, movie_id AS movie_key FROM ({CLEAN_MOVIES})", REBUILT_FACTS
)

PUBLISH_DASHBOARD = f"""
SELECT genre_name, count(*) AS movie_count, sum(revenue_usd)::DECIMAL(24, 2) AS total_revenue,
       mean(revenue_usd) AS avg_revenue_per_movie, mean(avg_rating) AS avg_rating
FROM ({REBUILT_FACTS}) JOIN (SELECT DISTINCT * FROM ({MOVIE_GENRES})) ON movie_id = movie_key
WHERE revenue_usd IS NOT NULL GROUP BY genre_name
"""

EXPORT_MOVIE_MART = f"""
WITH lists AS (
    SELECT movie_key, string_agg(genre_name, '|' ORDER BY genre_name) AS genres FROM ({GENRES_BY_MOVIE_KEY}) GROUP BY 1
)
SELECT movie_key, movie_id, title, genres, cal_year, avg_rating, rating_count, f.revenue_usd, roi, cpi_value,
       {TIER_LABEL} AS cluster_label
FROM dim_movie LEFT JOIN lists USING (movie_key) LEFT JOIN ({CURRENT_FACTS}) f USING (movie_key)
LEFT JOIN dim_date USING (date_key) LEFT JOIN dim_cpi USING (cpi_key)
"""

LOAD_EXTERNAL_DATABASE = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, count(*) AS warehouse_rows, count(*) AS database_rows FROM {table}"
    for table in _TABLES_AFTER_RUN
)
