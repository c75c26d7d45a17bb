"""DuckDB reference SQL for the data quality queries."""

from reelmart.queries.analytics_sql import BATCH_FACTS
from reelmart.queries.extract_sql import EXTRACT_MOVIE_FILES
from reelmart.queries.load_sql import UPSERT_DIM_MOVIE, cast_decimal_sql
from reelmart.queries.transform_sql import CLEAN_MOVIES, MOVIE_GENRES, MOVIE_MEASURES

OVERALL_STATUS = "CASE WHEN bool_or(status = 'FAIL') OVER () THEN 'FAILED' ELSE 'PASSED' END AS overall"


def check_results_sql(movies_sql: str, facts_sql: str) -> str:
    """Build SQL that runs the seven warehouse checks on the given movie dimension and fact queries."""
    return f"""
    WITH m AS ({movies_sql}), f AS ({facts_sql}),
    counts(check_name, severity, unit, n) AS (
        SELECT 'row_count_min_threshold', 'FAIL', 'movies loaded', count(*) FROM m
        UNION ALL SELECT 'no_null_movie_titles', 'FAIL', 'rows with null/blank title', count(*)
            FROM m WHERE coalesce(title, '') = ''
        UNION ALL SELECT 'fact_referential_integrity', 'FAIL', 'orphaned fact rows', count(*)
            FROM f ANTI JOIN m USING (movie_key)
        UNION ALL SELECT 'revenue_non_negative', 'FAIL', 'negative revenue rows', count(*)
            FROM f WHERE revenue_usd < 0
        UNION ALL SELECT 'rating_within_bounds', 'FAIL', 'ratings outside [0,5]', count(*)
            FROM f WHERE avg_rating < 0 OR avg_rating > 5
        UNION ALL SELECT 'cpi_coverage', 'WARN', 'fact rows missing a CPI match', count(date_key)
            FROM f WHERE cpi_key IS NULL
        UNION ALL SELECT 'duplicate_movie_ids', 'FAIL', 'duplicate movie_ids', count(DISTINCT movie_id)
            FROM (FROM m QUALIFY count(*) OVER (PARTITION BY movie_id) > 1)
    ), outcomes AS (
        SELECT check_name, n,
               if(if(check_name = 'row_count_min_threshold', n >= 1000, n = 0), 'PASS', severity) AS status,
               n || ' ' || unit AS details
        FROM counts
    )
    SELECT *, {OVERALL_STATUS} FROM outcomes
    """


VALIDATE_WAREHOUSE = check_results_sql("FROM dim_movie", "FROM fact_movie_performance")

VALIDATION_RETRY_LOG = f"""
WITH entries AS (
    SELECT check_name, status, details, if(overall = 'FAILED', 3, 1) AS times FROM ({VALIDATE_WAREHOUSE})
    UNION ALL
    SELECT check_name, status, details, 1 FROM etl_validation_log WHERE batch_id = '2024-04-01'
)
SELECT '2024-04-01' AS batch_id, check_name, status, details, sum(times)::BIGINT AS times_logged
FROM entries GROUP BY ALL
"""

CUSTOM_CHECKS = f"""
WITH counts(check_name, severity, n) AS (
    SELECT 'ratings_present', 'FAIL', count(*) FROM raw_ratings
    UNION ALL SELECT 'rating_ids_filled', 'FAIL', count(*) FROM raw_ratings WHERE movie_id IS NULL OR user_id IS NULL
    UNION ALL SELECT 'rating_on_scale', 'FAIL', count(*)
        FROM raw_ratings WHERE rating NOT IN (0.5, 1, 1.5, 2, 2.5, 3, 3.5, 4, 4.5, 5)
    UNION ALL SELECT 'rating_movie_known', 'WARN', count(movie_id)
        FROM raw_ratings ANTI JOIN raw_movies USING (movie_id)
    UNION ALL SELECT 'movie_ids_unique', 'WARN', count(DISTINCT movie_id)
        FROM (FROM raw_movies QUALIFY count(*) OVER (PARTITION BY movie_id) > 1)
    UNION ALL SELECT 'movie_money_non_negative', 'FAIL', count(*) FROM raw_movies WHERE least(budget, revenue) < 0
), outcomes AS (
    SELECT check_name, n, if(if(check_name = 'ratings_present', n >= 1000, n = 0), 'PASS', severity) AS status
    FROM counts
)
SELECT *, {OVERALL_STATUS} FROM outcomes
"""

FAILING_ROWS = """
WITH findings AS (
    SELECT unnest([if(coalesce(title, '') = '', 'no_null_movie_titles', NULL),
                   if(copies > 1, 'duplicate_movie_ids', NULL)]) AS check_name,
           movie_key AS row_key, movie_key, movie_id
    FROM (SELECT *, count(*) OVER (PARTITION BY movie_id) AS copies FROM dim_movie)
    UNION ALL
    SELECT unnest([if(movie_id IS NULL, 'fact_referential_integrity', NULL),
                   if(f.revenue_usd < 0, 'revenue_non_negative', NULL),
                   if(avg_rating < 0 OR avg_rating > 5, 'rating_within_bounds', NULL),
                   if(date_key IS NOT NULL AND cpi_key IS NULL, 'cpi_coverage', NULL)]),
           fact_key, movie_key, movie_id
    FROM fact_movie_performance f LEFT JOIN dim_movie USING (movie_key)
)
SELECT *, if(check_name = 'cpi_coverage', 'WARN', 'FAIL') AS severity FROM findings WHERE check_name IS NOT NULL
"""


def _violation_count_sql(
    table: str, column: str, rule: str, violation_clause: str
) -> str:
    return f"SELECT '{table}', '{column}', '{rule}', count(*) FROM (SELECT {column} FROM {table} {violation_clause})"


def _duplicate_count_sql(table: str, column: str) -> str:
    return _violation_count_sql(
        table, column, "unique", f"GROUP BY {column} HAVING count({column}) > 1"
    )


def _orphan_count_sql(table: str, key: str, dimension: str) -> str:
    return _violation_count_sql(
        table,
        key,
        "foreign_key",
        f"ANTI JOIN {dimension} USING ({key}) WHERE {key} IS NOT NULL",
    )


_DUPLICATES_IN_BATCH = "GROUP BY load_batch_id, movie_key HAVING count(*) > 1"

CONSTRAINT_REPORT = f"""
FROM (
    {_violation_count_sql("dim_movie", "movie_id", "not_null", "WHERE movie_id IS NULL")}
    UNION ALL {_violation_count_sql("dim_movie", "title", "not_null", "WHERE title IS NULL")}
    UNION ALL {_duplicate_count_sql("dim_movie", "movie_id")}
    UNION ALL {_duplicate_count_sql("dim_genre", "genre_name")}
    UNION ALL {_duplicate_count_sql("dim_date", "full_date")}
    UNION ALL {_duplicate_count_sql("dim_cpi", "year_month")}
    UNION ALL {_orphan_count_sql("dim_movie_genre", "movie_key", "dim_movie")}
    UNION ALL {_orphan_count_sql("dim_movie_genre", "genre_key", "dim_genre")}
    UNION ALL {_orphan_count_sql("fact_movie_performance", "movie_key", "dim_movie")}
    UNION ALL {_orphan_count_sql("fact_movie_performance", "date_key", "dim_date")}
    UNION ALL {_orphan_count_sql("fact_movie_performance", "cpi_key", "dim_cpi")}
    UNION ALL {_violation_count_sql("dim_movie", "original_language", "max_length", "WHERE len(original_language) > 10")}
    UNION ALL {_violation_count_sql("fact_movie_performance", "movie_key", "once_per_batch", _DUPLICATES_IN_BATCH)}
) report(table_name, column_name, rule, violations)
"""

TRANSFORM_AUDIT = f"""
WITH raw AS ({EXTRACT_MOVIE_FILES}), clean AS ({CLEAN_MOVIES}),
valid AS (
    SELECT *, row_number() OVER (
        PARTITION BY movie_id
        ORDER BY title, release_date, runtime, budget, revenue, popularity, original_language, genres
    ) = 1 AS kept
    FROM raw WHERE movie_id IS NOT NULL AND title IS NOT NULL
), pairs AS (SELECT valid AS was, clean AS became FROM valid JOIN clean USING (movie_id) WHERE kept)
SELECT 'movies_in' AS metric, count(*) AS n FROM raw
UNION ALL SELECT 'missing_id', count(*) FROM raw WHERE movie_id IS NULL
UNION ALL SELECT 'missing_title', count(movie_id) FROM raw WHERE title IS NULL
UNION ALL SELECT 'repeats_dropped', count(*) FROM valid WHERE NOT kept
UNION ALL SELECT 'movies_out', count(*) FROM clean
UNION ALL SELECT 'date_nulled', count(was.release_date) - count(became.release_date) FROM pairs
UNION ALL SELECT 'budget_nulled', count(was.budget) - count(became.budget) FROM pairs
UNION ALL SELECT 'revenue_nulled', count(was.revenue) - count(became.revenue) FROM pairs
UNION ALL SELECT 'runtime_nulled', count(was.runtime) - count(became.runtime) FROM pairs
UNION ALL SELECT 'genre_rows_out', count(*) FROM ({MOVIE_GENRES})
UNION ALL SELECT 'cpi_rows_out', count(*) FROM raw_cpi
UNION ALL SELECT 'ratings_unmatched', count(*) FROM raw_ratings ANTI JOIN clean USING (movie_id)
"""


def _overflow_values_sql(
    column_name: str, value: str, precision: int, scale: int
) -> str:
    return f"""
    SELECT movie_id, '{column_name}' AS column_name, abs({value})::DOUBLE AS magnitude
    FROM measures WHERE {value} IS NOT NULL AND {cast_decimal_sql(value, precision, scale)} IS NULL
    """


OVERSIZED_VALUES = f"""
WITH measures AS ({MOVIE_MEASURES})
{_overflow_values_sql("budget_usd", "budget", 14, 2)}
UNION ALL {_overflow_values_sql("revenue_usd", "revenue", 14, 2)}
UNION ALL {_overflow_values_sql("popularity_score", "popularity", 10, 4)}
UNION ALL {_overflow_values_sql("roi", "roi", 10, 4)}
UNION ALL {_overflow_values_sql("avg_rating", "avg_rating", 4, 3)}
UNION ALL SELECT movie_id, 'original_language', len(original_language) AS n FROM ({CLEAN_MOVIES}) WHERE n > 10
UNION ALL SELECT movie_id, 'genre_name', max(len(genre_name)) AS n FROM ({MOVIE_GENRES}) GROUP BY 1 HAVING n > 50
"""

GENRE_NAME_VARIANTS = rf"""
WITH names AS (SELECT genre_name, count(DISTINCT movie_id) AS movie_count FROM ({MOVIE_GENRES}) GROUP BY genre_name)
SELECT *, first(genre_name) OVER spellings AS usual_name, first(movie_count) OVER spellings AS usual_movie_count
FROM names
WINDOW spellings AS (
    PARTITION BY lower(nfc_normalize(trim(regexp_replace(genre_name, '[\s\p{{Z}}]+', ' ', 'g'))))
    ORDER BY movie_count DESC, genre_name
)
QUALIFY genre_name <> usual_name
"""

_CHANGED_COLUMNS = ", ".join(
    f"if(was.{name} IS DISTINCT FROM merged.{name}, '{name}', NULL)"
    for name in "title original_language runtime_minutes release_date budget_usd revenue_usd popularity_score".split()
)

RECONCILE_DELIVERY = f"""
WITH compared AS (
    SELECT merged.movie_id, was.movie_key, outcome, nullif(concat_ws(',', {_CHANGED_COLUMNS}), '') AS differing
    FROM ({UPSERT_DIM_MOVIE}) merged LEFT JOIN dim_movie was ON was.movie_key = merged.movie_key
)
SELECT movie_id, movie_key,
       CASE WHEN outcome = 'inserted' THEN 'new' WHEN outcome = 'kept' THEN 'missing'
            WHEN differing IS NULL THEN 'same' ELSE 'changed' END AS state,
       if(outcome = 'updated', differing, NULL) AS changed_columns
FROM compared
"""

VALIDATION_HISTORY = """
WITH runs AS (
    SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY run_timestamp)::INT AS attempt,
           run_timestamp, count(*) FILTER (status = 'PASS') AS pass_count,
           count(*) FILTER (status = 'WARN') AS warn_count, count(*) FILTER (status = 'FAIL') AS fail_count,
           row_number() OVER (ORDER BY run_timestamp, batch_id) AS run_no
    FROM etl_validation_log GROUP BY batch_id, run_timestamp
)
SELECT * EXCLUDE (run_no), if(fail_count > 0, 'FAILED', 'PASSED') AS overall,
       (run_no - max(if(fail_count = 0, run_no, 0)) OVER (ORDER BY run_no))::INT AS failed_in_a_row
FROM runs
"""

BATCH_DRIFT = f"""
WITH batches AS (
    SELECT load_batch_id AS later, lag(load_batch_id) OVER (ORDER BY max(loaded_at), load_batch_id) AS earlier
    FROM fact_movie_performance GROUP BY load_batch_id QUALIFY earlier IS NOT NULL
), facts AS ({BATCH_FACTS}),
n AS (FROM facts JOIN batches ON load_batch_id = later),
o AS (FROM facts JOIN batches ON load_batch_id = earlier)
SELECT later AS load_batch_id, earlier AS previous_batch_id,
       count(*) - count(o.fact_key) AS added, count(*) - count(n.fact_key) AS dropped,
       count(n.fact_key <> o.fact_key) FILTER (n.revenue_usd IS DISTINCT FROM o.revenue_usd) AS revenue_changed,
       count(n.fact_key <> o.fact_key) FILTER (n.avg_rating IS DISTINCT FROM o.avg_rating) AS rating_changed,
       (coalesce(sum(n.revenue_usd), 0) - coalesce(sum(o.revenue_usd), 0))::DECIMAL(24, 2) AS revenue_delta
FROM n FULL JOIN o USING (later, earlier, movie_key) GROUP BY later, earlier
"""
