"""DuckDB reference SQL for the exact analytics queries."""

CURRENT_FACTS = """
FROM fact_movie_performance
QUALIFY row_number() OVER (PARTITION BY movie_key ORDER BY loaded_at DESC, fact_key DESC) = 1
"""
FACTS_WITH_REVENUE = f"FROM ({CURRENT_FACTS}) WHERE revenue_usd IS NOT NULL"
GENRES_BY_MOVIE_KEY = (
    "SELECT movie_key, genre_name FROM dim_movie_genre JOIN dim_genre USING (genre_key)"
)
GENRES_BY_MOVIE_ID = f"SELECT DISTINCT movie_id, genre_name FROM dim_movie JOIN ({GENRES_BY_MOVIE_KEY}) USING (movie_key)"
TIER_LABEL = "coalesce(MAP {0: 'Low-rated', 1: 'Mid-tier', 2: 'Top-rated'}[rating_cluster], 'Unclassified')"


def revenue_by_genre_sql(facts_sql: str) -> str:
    """Build SQL that aggregates revenue by genre, given a query of facts with non-null revenue."""
    return f"""
    SELECT genre_name, count(DISTINCT movie_key) AS movie_count, sum(revenue_usd)::DECIMAL(24, 2) AS total_revenue,
           total_revenue::DOUBLE / count(*) AS avg_revenue_per_movie, mean(avg_rating) AS avg_rating
    FROM ({facts_sql}) JOIN ({GENRES_BY_MOVIE_KEY}) USING (movie_key)
    GROUP BY genre_name
    """


GENRE_REVENUE = revenue_by_genre_sql(
    "FROM fact_movie_performance WHERE revenue_usd IS NOT NULL"
)

LATEST_BATCH_FACTS = """
FROM fact_movie_performance QUALIFY load_batch_id = first(load_batch_id) OVER (ORDER BY loaded_at DESC, fact_key DESC)
"""

GENRE_REVENUE_NEWEST_BATCH = revenue_by_genre_sql(
    f"FROM ({LATEST_BATCH_FACTS}) WHERE revenue_usd IS NOT NULL"
)

TOP_RATED_CLUSTERS = f"""
SELECT title, release_date, avg_rating, rating_count, revenue_usd, rating_cluster, {TIER_LABEL} AS cluster_label
FROM fact_movie_performance JOIN (SELECT movie_key, title, release_date FROM dim_movie) USING (movie_key)
"""

CPI_VS_BOXOFFICE = """
SELECT dim_date.year_month, cpi_value, yoy_pct_change, sum(revenue_usd)::DECIMAL(24, 2) AS monthly_revenue,
       count(*) AS movies_released
FROM fact_movie_performance JOIN dim_date USING (date_key) JOIN dim_cpi USING (cpi_key)
GROUP BY ALL
"""

LATEST_VALIDATION_REPORT = """
FROM etl_validation_log QUALIFY batch_id = first(batch_id) OVER (ORDER BY run_timestamp DESC, run_id DESC)
"""

GENRE_REVENUE_TREND = f"""
WITH dated AS (
    SELECT movie_key, revenue_usd, cal_year, sum(revenue_usd) OVER (PARTITION BY cal_year) AS market
    FROM ({FACTS_WITH_REVENUE}) JOIN dim_date USING (date_key)
), totals AS (
    SELECT genre_name, cal_year, market, count(*) AS movie_count, sum(revenue_usd)::DECIMAL(24, 2) AS total
    FROM dated JOIN ({GENRES_BY_MOVIE_KEY}) USING (movie_key) GROUP BY ALL
)
SELECT t.genre_name, t.cal_year, t.movie_count, t.total AS total_revenue,
       t.total::DOUBLE / nullif(t.market, 0) AS year_share,
       CASE WHEN p.total > 0 THEN (t.total::DOUBLE / p.total - 1) * 100 END AS growth_pct
FROM totals t LEFT JOIN totals p ON p.genre_name = t.genre_name AND p.cal_year = t.cal_year - 1
"""

GENRE_REVENUE_FRACTIONAL = f"""
WITH shares AS (
    SELECT coalesce(genre_name, '(none)') AS genre_name, revenue_usd,
           1::DOUBLE / count(*) OVER (PARTITION BY movie_key) AS share
    FROM ({FACTS_WITH_REVENUE}) LEFT JOIN ({GENRES_BY_MOVIE_KEY}) USING (movie_key)
)
SELECT genre_name, count(*) AS movie_count, sum(share) AS movie_share, sum(share * revenue_usd) AS shared_revenue,
       sum(revenue_usd)::DECIMAL(24, 2) AS full_revenue
FROM shares GROUP BY genre_name
"""


def _inflation_adjusted_sql(amount_col: str) -> str:
    """Build SQL to adjust for inflation, in integer cents and thousandths since DuckDB divides decimals as doubles."""
    cents = f"(abs({amount_col}) * 100)::HUGEINT"
    return f"((sign({amount_col}) * ((2 * {cents} * base + level) // (2 * level)))::DECIMAL(26, 0) * 0.01)::DECIMAL(24, 2)"


REAL_REVENUE = f"""
WITH levels AS (
    SELECT cpi_key, year_month, (cpi_value * 1000)::HUGEINT AS level,
           first(level) OVER (ORDER BY year_month DESC, cpi_key DESC) AS base
    FROM dim_cpi WHERE cpi_value > 0
)
SELECT movie_key, year_month, revenue_usd, {_inflation_adjusted_sql("revenue_usd")} AS real_revenue,
       {_inflation_adjusted_sql("budget_usd")} AS real_budget, rank() OVER (ORDER BY real_revenue DESC) AS real_rank
FROM ({FACTS_WITH_REVENUE}) JOIN levels USING (cpi_key)
"""

CPI_BOXOFFICE_CORRELATION = f"""
WITH months AS (
    SELECT 'genre' AS scope, genre_name, cpi_key, sum(revenue_usd) AS revenue
    FROM ({FACTS_WITH_REVENUE}) JOIN ({GENRES_BY_MOVIE_KEY}) USING (movie_key) GROUP BY ALL
    UNION ALL
    SELECT 'all', 'all', cpi_key, sum(revenue_usd) FROM ({FACTS_WITH_REVENUE}) GROUP BY ALL
)
SELECT scope, genre_name, count(*) AS month_count, nullif(corr(revenue, cpi_value), 'NaN') AS corr_level,
       nullif(corr(revenue, yoy_pct_change), 'NaN') AS corr_yoy
FROM months JOIN dim_cpi USING (cpi_key) GROUP BY scope, genre_name
"""

BOXOFFICE_CALENDAR_TOTALS = f"""
WITH periods AS (
    SELECT *, unnest(['month', 'quarter', 'year', 'all']) AS grain,
           unnest([year_month, cal_year || '-Q' || cal_quarter, cal_year::VARCHAR, 'all']) AS period,
           CASE WHEN avg_rating IS NOT NULL AND rating_count > 0 THEN rating_count END AS votes
    FROM ({CURRENT_FACTS}) JOIN dim_date USING (date_key)
)
SELECT grain, period, count(*) AS movie_count, sum(revenue_usd)::DECIMAL(24, 2) AS total_revenue,
       sum(budget_usd)::DECIMAL(24, 2) AS total_budget,
       sum(avg_rating::DOUBLE * votes) / sum(votes) AS vote_weighted_rating
FROM periods GROUP BY grain, period
"""

ROI_BY_GENRE_AND_BUDGET = f"""
SELECT genre_name,
       CASE WHEN budget_usd < 1000000 THEN 'low' WHEN budget_usd < 10000000 THEN 'mid' ELSE 'high' END AS budget_tier,
       count(*) AS movie_count, count(*) FILTER (revenue_usd > budget_usd) AS profitable_count,
       sum(revenue_usd - budget_usd)::DOUBLE / sum(budget_usd) AS pooled_roi,
       median((revenue_usd - budget_usd)::DOUBLE / budget_usd) AS median_roi
FROM ({FACTS_WITH_REVENUE}) JOIN ({GENRES_BY_MOVIE_KEY}) USING (movie_key)
WHERE budget_usd > 0 GROUP BY ALL
"""

TOP_MOVIES_PER_GENRE = f"""
SELECT genre_name,
       row_number() OVER (PARTITION BY genre_name ORDER BY avg_rating DESC, rating_count DESC, movie_key)::INT AS place,
       movie_key, title, avg_rating, rating_count
FROM ({CURRENT_FACTS}) JOIN dim_movie USING (movie_key) JOIN ({GENRES_BY_MOVIE_KEY}) USING (movie_key)
WHERE rating_cluster = 2 AND avg_rating BETWEEN 0 AND 5
QUALIFY place <= 10
"""

CLUSTER_PROFILE = f"""
WITH members AS (
    SELECT f.*, popularity_score, {TIER_LABEL} AS cluster_label
    FROM ({CURRENT_FACTS}) f JOIN dim_movie USING (movie_key)
), leaders AS (
    SELECT cluster_label, genre_name AS top_genre
    FROM members JOIN ({GENRES_BY_MOVIE_KEY}) USING (movie_key) GROUP BY cluster_label, genre_name
    QUALIFY row_number() OVER (PARTITION BY cluster_label ORDER BY count(*) DESC, genre_name) = 1
)
SELECT cluster_label, count(*) AS movie_count, avg(avg_rating) AS mean_rating, avg(rating_count) AS mean_votes,
       avg(popularity_score) AS mean_popularity, sum(revenue_usd)::DECIMAL(24, 2) AS total_revenue, top_genre
FROM members LEFT JOIN leaders USING (cluster_label) GROUP BY cluster_label, top_genre
"""

BATCH_FACTS = """
FROM fact_movie_performance QUALIFY fact_key = max(fact_key) OVER (PARTITION BY load_batch_id, movie_key)
"""

CLUSTER_MIGRATION = f"""
WITH moves AS (
    SELECT load_batch_id, lag({TIER_LABEL}) OVER (PARTITION BY movie_key ORDER BY loaded_at, fact_key) AS from_label,
           {TIER_LABEL} AS to_label
    FROM ({BATCH_FACTS})
)
SELECT *, count(*) AS movie_count, count(*) / sum(count(*)) OVER (PARTITION BY load_batch_id, from_label) AS share
FROM moves WHERE from_label IS NOT NULL GROUP BY load_batch_id, from_label, to_label
"""

# Exact reference values for the three approximate queries.

EXACT_GENRE_AUDIENCE = f"""
WITH votes AS (
    SELECT genre_name, unnest([strftime(rated_at, '%Y-%m'), 'all']) AS period, user_id
    FROM raw_ratings JOIN ({GENRES_BY_MOVIE_ID}) USING (movie_id) WHERE user_id IS NOT NULL AND rated_at IS NOT NULL
)
SELECT genre_name, period, count(DISTINCT user_id) AS audience FROM votes GROUP BY ALL
"""

GENRE_REVENUE_VALUES = f"""
SELECT genre_name, list(revenue_usd ORDER BY revenue_usd) AS revenues
FROM ({FACTS_WITH_REVENUE}) JOIN ({GENRES_BY_MOVIE_KEY}) USING (movie_key) GROUP BY genre_name
"""

EXACT_VOTE_COUNTS = "SELECT movie_id, count(*) AS votes FROM raw_ratings WHERE movie_id IS NOT NULL GROUP BY ALL"
