"""DuckDB reference SQL for the extract queries."""

EXTRACT_MOVIE_FILES = """
SELECT movie_id, nullif(title, '') AS title, nullif(release_date, '') AS release_date, runtime, budget,
       revenue, popularity, nullif(original_language, '') AS original_language, nullif(genres, '') AS genres
FROM raw_movies
"""

EXTRACT_RATING_FILES = "SELECT movie_id, user_id, rating FROM raw_ratings"

PARSE_CPI_PAYLOADS = r"""
WITH responses AS MATERIALIZED (
    SELECT record_id, json_extract(CASE WHEN json_valid(raw_text) THEN raw_text END, '$.observations[*]') AS items
    FROM raw_feed WHERE feed = 'cpi'
), elements AS (
    SELECT record_id, generate_subscripts(items, 1)::INT AS obs_no, unnest(items) AS item FROM responses
)
SELECT record_id, obs_no, left(item ->> '$.date', 7) AS year_month,
       try_cast(item ->> '$.value' AS DOUBLE) AS cpi_value
FROM elements
WHERE json_type(item, '$.date') = 'VARCHAR' AND length(item ->> '$.date') >= 7
  AND regexp_full_match(item ->> '$.value', '-?[0-9]+(\.[0-9]+)?')
"""

FALLBACK_CPI = """
WITH RECURSIVE levels(first_day, level) AS (
    SELECT DATE '1999-12-01', 169.0::DOUBLE
    UNION ALL
    SELECT (first_day + INTERVAL 1 MONTH)::DATE,
           level * (1 + CASE year(first_day + INTERVAL 1 MONTH)
                        WHEN 2020 THEN 0.0005 WHEN 2021 THEN 0.006 WHEN 2022 THEN 0.006 ELSE 0.0018 END)
    FROM levels WHERE first_day < DATE '2023-12-01'
)
SELECT strftime(first_day, '%Y-%m') AS year_month, level::DECIMAL(10, 3) AS cpi_value
FROM levels WHERE year(first_day) >= 2000
"""

FALLBACK_CPI_SERIES = f"""
SELECT s.*, r.cpi_value AS delivered_value FROM ({FALLBACK_CPI}) s LEFT JOIN raw_cpi r USING (year_month)
"""

EXTRACT_CPI_SERIES = f"""
WITH service AS (
    SELECT year_month, arg_max(cpi_value, obs_no) AS cpi_value
    FROM ({PARSE_CPI_PAYLOADS})
    WHERE record_id = (
        SELECT record_id FROM raw_feed WHERE feed = 'cpi' ORDER BY landed_at DESC, record_id DESC LIMIT 1
    )
    GROUP BY year_month
)
SELECT *, 'service' AS source FROM service
UNION ALL
SELECT year_month, cpi_value::DOUBLE, 'fallback' FROM ({FALLBACK_CPI}) WHERE NOT EXISTS (FROM service)
"""


def _parse_fields_sql(feed: str, header: str) -> str:
    field_pattern = '("(?:[^"]|"")*"|[^,"]*)'
    return f"""
    SELECT record_id, regexp_full_match(raw_text, '{field_pattern}(,{field_pattern}){{{header.count(",")}}}') AS well_formed,
           CASE WHEN well_formed THEN [
               nullif(CASE WHEN part[1] = '"' THEN replace(part[2:-2], '""', '"') ELSE part END, '')
               FOR part IN regexp_extract_all(raw_text || ',', '{field_pattern},', 1)
           ] END AS f
    FROM raw_feed WHERE feed = '{feed}' AND raw_text NOT IN ('', '{header}')
    """


def _parse_number_sql(field_index: int, data_type: str) -> str:
    pattern = r"-?[0-9]+(\.[0-9]+)?" if data_type == "DOUBLE" else "-?[0-9]+"
    return f"CASE WHEN regexp_full_match(f[{field_index}], '{pattern}') THEN try_cast(f[{field_index}] AS {data_type}) END"


INGEST_MOVIE_LINES = f"""
SELECT record_id, well_formed, {_parse_number_sql(1, "BIGINT")} AS movie_id, f[2] AS title, f[3] AS release_date,
       {_parse_number_sql(4, "INT")} AS runtime, {_parse_number_sql(5, "BIGINT")} AS budget, {_parse_number_sql(6, "BIGINT")} AS revenue,
       {_parse_number_sql(7, "DOUBLE")} AS popularity, f[8] AS original_language, f[9] AS genres
FROM (
    {_parse_fields_sql("movies", "movie_id,title,release_date,runtime,budget,revenue,popularity,original_language,genres")}
)
"""

INGEST_RATING_LINES = f"""
SELECT record_id, well_formed, {_parse_number_sql(1, "BIGINT")} AS movie_id, {_parse_number_sql(2, "BIGINT")} AS user_id,
       {_parse_number_sql(3, "DOUBLE")} AS rating
FROM ({_parse_fields_sql("ratings", "movie_id,user_id,rating")})
"""
