"""DuckDB reference queries for the first run of each refresh job, computed as a full recompute."""

from tallygraph.plans import common_sql as sql

UPSERT_RATINGS = f"""
WITH {sql.VALID_RATINGS}, {sql.RATING_RECORDS}
SELECT * FROM (
    SELECT user_id, item_id, rating, rated_at, 'stored' AS origin FROM usable
    UNION ALL
    SELECT user_id, item_id, rating, rated_at, 'delivered' FROM rating_records)
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id, item_id ORDER BY rated_at DESC NULLS LAST, origin = 'delivered' DESC, rating DESC)
"""

UPSERT_ITEM_NAMES = f"""
WITH {sql.TITLES}, {sql.ITEM_NAME_RECORDS}
SELECT item_id, coalesce(d.item_name, t.item_name) AS item_name, t.item_name AS old_name,
    CASE WHEN t.item_name IS NULL THEN 'inserted' WHEN d.item_name <> t.item_name THEN 'updated' ELSE 'kept' END
        AS outcome
FROM titles t FULL JOIN delivered_titles d USING (item_id)
"""

INCREMENTAL_SPEND_TOTALS = f"""
WITH {sql.PURCHASE_RECORDS}
SELECT customer_id, sum(before)::DECIMAL(28,2) AS opening, sum(since)::DECIMAL(28,2) AS added,
    (sum(before) + sum(since))::DECIMAL(28,2) AS total
FROM (SELECT customer_id, amount AS before, 0 AS since FROM purchases
      WHERE customer_id IS NOT NULL AND amount IS NOT NULL
      UNION ALL
      SELECT customer_id, 0, amount FROM purchase_records)
GROUP BY ALL
"""

INCREMENTAL_PAIR_SIMILARITY = f"""
WITH {sql.VALID_RATINGS}, {sql.RATING_RECORDS},
merged AS (
    SELECT user_id, item_id, rating, true AS is_old FROM usable
    UNION ALL
    SELECT user_id, item_id, rating, false FROM rating_records)
SELECT item_a, item_b, old_strength, strength, score FROM (
    SELECT a.item_id AS item_a, b.item_id AS item_b, count(*) FILTER (a.is_old AND b.is_old) AS old_strength,
        {sql.COSINE}
    FROM merged a JOIN merged b ON a.user_id = b.user_id AND a.item_id < b.item_id GROUP BY ALL)
WHERE strength > old_strength
"""

INCREMENTAL_DISTANCES = f"""
WITH RECURSIVE {sql.DIRECTED_EDGES}, {sql.ADJACENCY_RECORDS},
all_edges AS (SELECT * FROM arcs UNION SELECT * FROM listed_edges),
{sql.distances("earlier", "arcs")}, {sql.distances("later", "all_edges")}
SELECT node_id, earlier.distance AS old_distance, later.distance FROM later LEFT JOIN earlier USING (node_id)
WHERE earlier.distance IS DISTINCT FROM later.distance
"""
