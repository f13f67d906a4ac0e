"""DuckDB reference queries for each streaming job's table after all input has been processed."""

from tallygraph.plans import common_sql as sql

STREAM_INGEST_RATINGS = f"""
WITH {sql.RATING_RECORDS}
SELECT DISTINCT user_id, item_id, rating, rated_at FROM rating_records
"""

STREAM_RATING_HISTOGRAM = """
SELECT make_timestamp(epoch_us(rated_at))::DATE AS rated_on, rating, count(*) AS n
FROM ratings WHERE isfinite(rating) AND rated_at IS NOT NULL GROUP BY ALL
"""

STREAM_SPEND_PER_CUSTOMER = f"WITH {sql.CUSTOMER_TOTALS} SELECT * FROM customer_totals"

STREAM_MIN_TEMPERATURE = f"""
WITH {sql.READINGS}
SELECT station_id, degrees AS min_temp_f, obs_date AS record_date FROM readings WHERE entry_type = 'TMIN'
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY tenths, obs_date NULLS LAST) = 1
"""

STREAM_DAILY_TEMPERATURE_RANGE = f"""
WITH {sql.READINGS}
SELECT station_id, obs_date, min(degrees) FILTER (entry_type = 'TMIN') AS min_temp_f,
    max(degrees) FILTER (entry_type = 'TMAX') AS max_temp_f, max_temp_f - min_temp_f AS range_f
FROM readings WHERE obs_date IS NOT NULL GROUP BY station_id, obs_date HAVING count(DISTINCT entry_type) = 2
"""

STREAM_NODE_DEGREES = f"""
WITH {sql.DIRECTED_EDGES}
SELECT node_id, coalesce(outgoing, 0) AS out_degree, coalesce(incoming, 0) AS in_degree
FROM (SELECT src AS node_id, count(*) AS outgoing FROM arcs GROUP BY ALL)
FULL JOIN (SELECT dst AS node_id, count(*) AS incoming FROM arcs GROUP BY ALL) USING (node_id)
"""

STREAM_RATING_SESSIONS = """
WITH marked AS (
    SELECT user_id, rated_at,
        epoch_us(rated_at) - lag(epoch_us(rated_at)) OVER (PARTITION BY user_id ORDER BY rated_at) AS gap
    FROM ratings WHERE user_id IS NOT NULL AND rated_at IS NOT NULL),
numbered AS (
    SELECT *, count(*) FILTER (gap > 1800000000) OVER (PARTITION BY user_id ORDER BY rated_at) AS sitting FROM marked)
SELECT user_id, min(rated_at) AS first_at, max(rated_at) AS last_at, count(*) AS n
FROM numbered GROUP BY user_id, sitting
"""

STREAM_TRENDING_ITEMS = f"""
WITH {sql.TITLES},
windowed AS (
    SELECT make_timestamp(epoch_us(rated_at))::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start, item_id
    FROM ratings WHERE item_id IS NOT NULL AND rated_at IS NOT NULL)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY n DESC, item_id) AS place,
    item_id, item_name, n
FROM (SELECT window_start, item_id, count(*) AS n FROM windowed GROUP BY ALL) LEFT JOIN titles USING (item_id)
QUALIFY place <= 10
"""

STREAM_SIMILAR_ITEMS = f"""
WITH {sql.VALID_RATINGS}, {sql.partners("usable")}
SELECT partner_id AS item_id, score, strength FROM similar_partners s WHERE s.item_id = 7
"""
