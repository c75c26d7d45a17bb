"""The four dashboard views, covering facts from all batches.

Each is a SQL template with one placeholder per table, because a catalog needs SQL to persist a view across sessions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from reelmart.functions.values import NO_TIER_LABEL, TIER_LABELS
from reelmart.operators.facts import get_genres_by_movie_key
from reelmart.operators.skew import skew_join
from reelmart.schemas import DIM_MOVIE, FACTS, MONEY_TOTAL, WAREHOUSE_TABLES
from reelmart.sources.tables import TableSource

# Pre-aggregate facts per movie before joining the bridge table, so the join does not grow with the batch count.
GENRE_REVENUE = f"""
SELECT genre_name,
       count(DISTINCT movie_key) AS movie_count,
       CAST(sum(revenue) AS {MONEY_TOTAL.simpleString()}) AS total_revenue,
       try_divide(double(sum(revenue)), sum(facts)) AS avg_revenue_per_movie,
       try_divide(double(sum(rating_sum)), sum(rated_facts)) AS avg_rating
FROM (
    SELECT movie_key, count(*) AS facts, sum(revenue_usd) AS revenue, count(avg_rating) AS rated_facts,
           sum(CAST(avg_rating AS decimal(8, 3))) AS rating_sum
    FROM {{fact_movie_performance}}
    WHERE revenue_usd IS NOT NULL
    GROUP BY movie_key
)
JOIN {{named_pairs}} USING (movie_key)
GROUP BY genre_name
"""

TOP_RATED_CLUSTERS = f"""
SELECT title, release_date, avg_rating, rating_count, revenue_usd, rating_cluster,
       coalesce(get(array{TIER_LABELS}, rating_cluster), '{NO_TIER_LABEL}') AS cluster_label
FROM {{titled_facts}}
"""

CPI_VS_BOXOFFICE = f"""
SELECT months.year_month, cpi_value, yoy_pct_change,
       CAST(sum(revenue) AS {MONEY_TOTAL.simpleString()}) AS monthly_revenue, sum(facts) AS movies_released
FROM (
    SELECT date_key, cpi_key, sum(revenue_usd) AS revenue, count(*) AS facts
    FROM {{fact_movie_performance}}
    GROUP BY date_key, cpi_key
)
JOIN {{dim_date}} months USING (date_key)
JOIN {{dim_cpi}} prices USING (cpi_key)
GROUP BY months.year_month, cpi_value, yoy_pct_change
ORDER BY year_month
"""

LATEST_VALIDATION_REPORT = """
SELECT run_id, batch_id, run_timestamp, check_name, status, details
FROM {etl_validation_log}
WHERE batch_id = (SELECT max_by(batch_id, struct(run_timestamp, run_id)) FROM {etl_validation_log})
ORDER BY check_name, run_id
"""

# These two joins can have skewed keys. The functions below salt them; catalog views rely on adaptive query execution.
MOVIE_GENRE_NAMES = "(SELECT movie_key, genre_name FROM {dim_movie_genre} JOIN {dim_genre} USING (genre_key))"
FACTS_WITH_TITLES = """
{fact_movie_performance} JOIN (SELECT movie_key, title, release_date FROM {dim_movie}) USING (movie_key)
"""
CATALOG_VIEWS = {
    "genre_revenue": GENRE_REVENUE.replace("{named_pairs}", MOVIE_GENRE_NAMES),
    "top_rated_clusters": TOP_RATED_CLUSTERS.replace(
        "{titled_facts}", FACTS_WITH_TITLES
    ),
    "cpi_vs_boxoffice": CPI_VS_BOXOFFICE,
    "latest_validation_report": LATEST_VALIDATION_REPORT,
}


def genre_revenue(star: TableSource) -> DataFrame:
    """Return movie count, revenue and mean rating per genre. A fact counts in full for each of its movie's genres."""
    return _run(GENRE_REVENUE, star, named_pairs=get_genres_by_movie_key(star))


def top_rated_clusters(star: TableSource) -> DataFrame:
    """Return every fact that matches the movie dimension, with its title and rating tier label."""
    titles = star.read(DIM_MOVIE).select("movie_key", "title", "release_date")
    facts_with_titles = skew_join(
        star.read(FACTS), titles, "movie_key", spread="fact_key"
    )
    return _run(TOP_RATED_CLUSTERS, star, titled_facts=facts_with_titles)


def cpi_vs_boxoffice(star: TableSource) -> DataFrame:
    """Return box-office revenue and CPI per release month, in chronological order."""
    return _run(CPI_VS_BOXOFFICE, star)


def latest_validation_report(star: TableSource) -> DataFrame:
    """Return all log rows for the most recently validated batch, including earlier attempts, ordered by check name."""
    return _run(LATEST_VALIDATION_REPORT, star)


def _run(query: str, star: TableSource, **inputs: DataFrame) -> DataFrame:
    inputs |= {
        table.name: star.read(table)
        for table in WAREHOUSE_TABLES
        if f"{{{table.name}}}" in query
    }
    return next(iter(inputs.values())).sparkSession.sql(query, **inputs)


DASHBOARD_VIEWS = {
    "genre_revenue": genre_revenue,
    "top_rated_clusters": top_rated_clusters,
    "cpi_vs_boxoffice": cpi_vs_boxoffice,
    "latest_validation_report": latest_validation_report,
}
