"""DuckDB reference SQL for the deterministic model queries."""

from reelmart.queries.analytics_sql import CURRENT_FACTS
from reelmart.queries.transform_sql import CLEAN_MOVIES, MOVIE_MEASURES


def _z_score_sql(column: str) -> str:
    z_score = f"({column} - avg({column}) OVER ()) / stddev_samp({column}) OVER ()"
    return f"if(min({column}) OVER () < max({column}) OVER (), {z_score}, 0)"


SCORED_MOVIES = f"""
SELECT movie_id, {_z_score_sql("avg_rating")} AS z_rating, {_z_score_sql("rating_count")} AS z_count,
       {_z_score_sql("popularity")} AS z_popularity, avg_rating
FROM ({MOVIE_MEASURES}) WHERE avg_rating IS NOT NULL AND popularity IS NOT NULL
"""

STANDARDIZE_FEATURES = f"SELECT * EXCLUDE (avg_rating) FROM ({SCORED_MOVIES})"


def _lloyd_iteration_sql(number: int) -> str:
    return f"""
    groups_{number} AS MATERIALIZED (
        SELECT *, (
            SELECT first(centre ORDER BY (z_rating - x) ** 2 + (z_count - y) ** 2 + (z_popularity - z) ** 2, centre)
            FROM centres_{number - 1}
        ) AS centre
        FROM points
    ), centres_{number} AS MATERIALIZED (
        SELECT centre, coalesce(avg(z_rating), c.x) AS x, coalesce(avg(z_count), c.y) AS y,
               coalesce(avg(z_popularity), c.z) AS z
        FROM centres_{number - 1} c LEFT JOIN groups_{number} USING (centre) GROUP BY centre, c.x, c.y, c.z
    )"""


RATING_CLUSTERS_REPEATABLE = f"""
WITH points AS MATERIALIZED ({SCORED_MOVIES}),
cuts AS (
    SELECT list(avg_rating ORDER BY avg_rating)[(count(*) + 2) // 3] AS low,
           list(avg_rating ORDER BY avg_rating)[(2 * count(*) + 2) // 3] AS high
    FROM points
), centres_0 AS MATERIALIZED (
    SELECT (avg_rating > (SELECT low FROM cuts))::INT + (avg_rating > (SELECT high FROM cuts))::INT AS centre,
           avg(z_rating) AS x, avg(z_count) AS y, avg(z_popularity) AS z
    FROM points GROUP BY 1
), {",".join(map(_lloyd_iteration_sql, range(1, 21)))},
tiers AS (
    SELECT centre, row_number() OVER (ORDER BY avg(avg_rating), centre)::INT - 1 AS rating_cluster,
           count(*) AS cluster_size, avg(avg_rating) AS cluster_mean_rating
    FROM groups_20 GROUP BY centre
)
SELECT movie_id, rating_cluster, cluster_size, cluster_mean_rating FROM groups_20 JOIN tiers USING (centre)
"""

TIER_MEMBERS = f"""
SELECT movie_key, rating_cluster, avg_rating::DOUBLE AS x, rating_count::DOUBLE AS y, popularity_score::DOUBLE AS z
FROM ({CURRENT_FACTS}) JOIN dim_movie USING (movie_key)
WHERE rating_cluster IN (0, 1, 2) AND x + y + z IS NOT NULL
"""

# Computes all pairwise movie distances, so it is only suitable for small tables.
CLUSTER_SILHOUETTE = f"""
WITH points AS MATERIALIZED (
    SELECT movie_key, rating_cluster, {_z_score_sql("x")} AS x, {_z_score_sql("y")} AS y, {_z_score_sql("z")} AS z
    FROM ({TIER_MEMBERS})
), distances AS (
    SELECT p.movie_key, p.rating_cluster = q.rating_cluster AS is_own,
           avg((p.x - q.x) ** 2 + (p.y - q.y) ** 2 + (p.z - q.z) ** 2) AS distance
    FROM points p JOIN points q ON p.movie_key <> q.movie_key
    GROUP BY p.movie_key, p.rating_cluster, q.rating_cluster
), sides AS (
    SELECT movie_key, min(distance) FILTER (is_own) AS a, min(distance) FILTER (NOT is_own) AS b
    FROM distances GROUP BY movie_key
)
SELECT rating_cluster, count(*) AS movie_count, avg(coalesce((b - a) / nullif(greatest(a, b), 0), 0)) AS silhouette
FROM points LEFT JOIN sides USING (movie_key) GROUP BY rating_cluster
"""


def _scaled_squared_diff_sql(column: str, feature: str) -> str:
    stddev = f"(SELECT if(min({feature}) < max({feature}), stddev_samp({feature}), NULL) FROM members)"
    return f"coalesce((({column} - {feature}) / {stddev}) ** 2, 0)"


CLASSIFY_NEW_MOVIES = f"""
WITH members AS MATERIALIZED ({TIER_MEMBERS}),
tiers AS (SELECT rating_cluster, avg(x) AS x, avg(y) AS y, avg(z) AS z FROM members GROUP BY rating_cluster),
options AS (
    SELECT *, unnest((SELECT list(tiers) FROM tiers), recursive := true)
    FROM ({MOVIE_MEASURES}) ANTI JOIN dim_movie USING (movie_id)
    WHERE avg_rating IS NOT NULL AND popularity IS NOT NULL
), distances AS (
    SELECT movie_id, rating_cluster,
           {_scaled_squared_diff_sql("avg_rating", "x")} + {_scaled_squared_diff_sql("rating_count", "y")}
           + {_scaled_squared_diff_sql("popularity", "z")} AS sq_distance
    FROM options
)
FROM distances QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY sq_distance, rating_cluster) = 1
"""


def _bias_iteration_sql(number: int) -> str:
    return f"""
    movies_{number} AS MATERIALIZED (
        SELECT movie_id, sum(rating - overall - shift) / (count(*) + 5) AS shift
        FROM votes JOIN users_{number - 1} USING (user_id) GROUP BY movie_id
    ), users_{number} AS MATERIALIZED (
        SELECT user_id, sum(rating - overall - shift) / (count(*) + 5) AS shift
        FROM votes JOIN movies_{number} USING (movie_id) GROUP BY user_id
    )"""


RATER_ADJUSTED_RATINGS = f"""
WITH votes AS MATERIALIZED (
    SELECT movie_id, user_id, rating, avg(rating) OVER () AS overall
    FROM raw_ratings WHERE movie_id IS NOT NULL AND user_id IS NOT NULL AND rating BETWEEN 0.5 AND 5
), users_0 AS (SELECT DISTINCT user_id, 0::DOUBLE AS shift FROM votes),
{",".join(map(_bias_iteration_sql, range(1, 11)))}
SELECT movie_id, count(*) AS vote_count, avg(rating) AS avg_rating, min(overall + shift) AS adjusted_rating
FROM votes JOIN movies_10 USING (movie_id) GROUP BY movie_id
"""

# Deterministic parts of the two prediction queries: the rows they cover and the ratings baseline.

HELD_OUT_RATINGS = """
WITH votes AS (
    SELECT *, received_on >= date_trunc('month', max(received_on) OVER ()) AS held_out
    FROM raw_ratings WHERE movie_id IS NOT NULL AND user_id IS NOT NULL AND rating BETWEEN 0.5 AND 5
), means AS (SELECT movie_id, avg(rating) AS mean FROM votes WHERE NOT held_out GROUP BY movie_id)
SELECT movie_id, user_id, avg(rating) AS actual_rating,
       coalesce(min(mean), (SELECT avg(rating) FROM votes WHERE NOT held_out)) AS movie_mean
FROM votes LEFT JOIN means USING (movie_id) WHERE held_out GROUP BY movie_id, user_id
"""

REVENUE_MODEL_SETS = f"""
SELECT movie_id,
       CASE WHEN revenue IS NULL THEN 'missing' WHEN year(release_date) >= 2020 THEN 'test'
            ELSE 'train' END AS movie_set,
       revenue
FROM ({CLEAN_MOVIES}) WHERE budget IS NOT NULL
"""
