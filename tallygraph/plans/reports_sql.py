"""DuckDB reference queries for the report jobs with their default options."""

from tallygraph.plans import common_sql as sql

RATING_HISTOGRAM = f"""
SELECT rating, n, row_number() OVER (ORDER BY rating) AS place, '(' || rating || ',' || n || ')' AS report_line
FROM (SELECT f[3] AS rating, count(*) AS n FROM {sql.fields("rating_lines", sql.TAB)} WHERE len(f) >= 3 GROUP BY ALL)
"""

SPEND_PER_CUSTOMER = f"""
WITH {sql.PURCHASE_RECORDS}
SELECT customer_id, total, row_number() OVER (ORDER BY total DESC, customer_id) AS place,
    printf('Customer: %03d,', customer_id) || chr(9) || 'Amount: ' || total AS report_line
FROM (SELECT customer_id, sum(amount)::DECIMAL(28,2) AS total FROM purchase_records GROUP BY ALL)
"""

MEAN_FRIENDS_BY_NAME = f"""
WITH {sql.PEOPLE_RECORDS}
SELECT *, row_number() OVER (ORDER BY first_name) AS place,
    '(' || first_name || ',' || mean_friends || ')' AS report_line
FROM (SELECT first_name, (sum(num_friends) // count(*))::BIGINT AS mean_friends FROM people_records GROUP BY ALL)
"""

MEAN_FRIENDS_BY_AGE = f"""
WITH {sql.PEOPLE_RECORDS}
SELECT *, row_number() OVER (ORDER BY age) AS place, '(' || age || ',' || mean_friends || ')' AS report_line
FROM (SELECT age, (sum(num_friends) // count(*))::BIGINT AS mean_friends FROM people_records GROUP BY ALL)
"""

MIN_TEMPERATURE_BY_STATION = f"""
WITH {sql.WEATHER_RECORDS}
SELECT *, row_number() OVER (ORDER BY station_id) AS place,
    printf('%s minimum temperature: %.2f F', station_id, min_temp_f) AS report_line
FROM (SELECT station_id, min(tenths * 0.18::DOUBLE + 32) AS min_temp_f FROM weather_records
      WHERE entry_type = 'TMIN' GROUP BY ALL)
"""

TOP_ITEMS_JOIN = f"""
WITH {sql.RATING_RECORDS}, {sql.ITEM_NAME_RECORDS}
SELECT row_number() OVER (ORDER BY n DESC, item_id, item_name) AS place, item_id, item_name, n,
    '{{movieId: ' || item_name || ', rating: ' || n || '}}' AS report_line
FROM (SELECT item_id, count(*) AS n FROM rating_records GROUP BY ALL) JOIN item_name_records USING (item_id)
QUALIFY place <= 10
"""

TOP_ITEMS_LOOKUP = f"""
WITH {sql.RATING_RECORDS}, {sql.ITEM_NAME_RECORDS}
SELECT row_number() OVER (ORDER BY n DESC, item_id) AS place, item_id, item_name, n,
    '{{movieId: ' || item_name || ', rating: ' || n || '}}' AS report_line
FROM (SELECT item_id, count(*) AS n FROM rating_records GROUP BY ALL) LEFT JOIN delivered_titles USING (item_id)
QUALIFY place <= 10
"""

TOP_NODES_BY_DEGREE = f"""
WITH {sql.ADJACENCY_RECORDS}, {sql.NODE_NAME_RECORDS}
SELECT row_number() OVER (ORDER BY degree DESC, node_id, node_name) AS place, node_id, node_name, degree,
    'Hero: ' || node_name || ', Rating: ' || degree AS report_line
FROM (SELECT node_id, sum(len(neighbors))::BIGINT AS degree FROM adjacency_records GROUP BY ALL)
JOIN node_name_records USING (node_id)
QUALIFY place <= 10
"""

SIMILAR_ITEMS = f"""
WITH {sql.RATING_RECORDS}, {sql.ITEM_NAME_RECORDS}, {sql.partners("rating_records")}
SELECT place, partner_id AS item_id, item_name, score, strength
FROM similar_partners s LEFT JOIN delivered_titles t ON t.item_id = partner_id
WHERE s.item_id = 7 AND place <= 10
"""

DEGREES_OF_SEPARATION = f"""
WITH RECURSIVE {sql.ADJACENCY_RECORDS}, {sql.distances("reached", "listed_edges")},
hit AS (SELECT min(distance) AS hops FROM reached WHERE node_id = 14)
SELECT 5306::BIGINT AS source_id, 14::BIGINT AS target_id, hops IS NOT NULL AS found, hops AS distance,
    (SELECT count(*) FROM listed_edges JOIN reached r ON node_id = src WHERE dst = 14 AND r.distance = hops - 1)
        AS arrivals
FROM hit
"""
