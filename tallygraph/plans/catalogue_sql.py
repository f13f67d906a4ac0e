"""DuckDB reference queries for the exact catalogue jobs with their default options."""

from tallygraph.plans import common_sql as sql

RATING_VALUE_COUNTS = (
    "SELECT rating, count(*) AS n FROM ratings WHERE isfinite(rating) GROUP BY ALL"
)

RATINGS_PER_ITEM = (
    "SELECT item_id, count(*) AS n FROM ratings WHERE item_id IS NOT NULL GROUP BY ALL"
)

RATINGS_OVERVIEW = f"""
WITH {sql.VALID_RATINGS}
SELECT (SELECT count(*) FROM ratings) AS n_rows, count(*) AS n_usable, count(DISTINCT user_id) AS n_users,
    count(DISTINCT item_id) AS n_items, count(DISTINCT (user_id, item_id)) AS n_cells,
    n_cells / nullif(n_users * n_items, 0) AS density,
    (SELECT count(*) FROM usable a JOIN usable b ON a.user_id = b.user_id AND a.item_id < b.item_id) AS n_co_ratings
FROM usable
"""

USER_RATING_ACTIVITY = f"""
WITH {sql.VALID_RATINGS}
SELECT user_id, count(*) AS n, count(DISTINCT item_id) AS n_items, avg(rating) AS mean_rating,
    min(rated_at) AS first_at, max(rated_at) AS last_at, sum(rows_of_lower_items)::BIGINT AS co_ratings
FROM (SELECT *, rank() OVER (PARTITION BY user_id ORDER BY item_id) - 1 AS rows_of_lower_items FROM usable)
GROUP BY ALL
"""

LATEST_ITEM_NAMES = f"WITH {sql.TITLES} SELECT * FROM titles"

RATINGS_WITH_NAMES = f"""
WITH {sql.TITLES}
SELECT user_id, item_id, rating, rated_at, item_name FROM ratings LEFT JOIN titles USING (item_id)
"""

TOP_RATED_ITEMS = f"""
WITH {sql.TITLES}
SELECT row_number() OVER (ORDER BY mean_rating DESC, n DESC, item_id) AS place, item_id, item_name, n, mean_rating
FROM (SELECT item_id, count(*) AS n, sum(rating) / count(*) AS mean_rating FROM ratings
      WHERE item_id IS NOT NULL AND isfinite(rating) GROUP BY ALL HAVING n > 50)
LEFT JOIN titles USING (item_id)
QUALIFY place <= 10
"""

ITEM_NAME_AUDIT = """
WITH mentions AS (
    SELECT item_id, NULL AS item_name FROM ratings
    UNION ALL
    SELECT item_id, item_name FROM item_names WHERE item_name IS NOT NULL),
counts AS (
    SELECT item_id, count(*) - count(item_name) AS n_ratings, count(item_name) AS name_rows,
        count(DISTINCT item_name) AS distinct_names
    FROM mentions WHERE item_id IS NOT NULL GROUP BY ALL)
SELECT *, CASE WHEN name_rows = 0 THEN 'unnamed' WHEN distinct_names > 1 THEN 'conflicting'
    WHEN name_rows > 1 THEN 'repeated' WHEN n_ratings = 0 THEN 'unrated' END AS problem
FROM counts WHERE problem IS NOT NULL
"""

APPROX_FREQUENT_ITEMS = """
SELECT item_id, count(*) AS approx_n FROM ratings WHERE item_id IS NOT NULL GROUP BY ALL
HAVING approx_n > 0.005 * (SELECT count(item_id) FROM ratings)
"""
