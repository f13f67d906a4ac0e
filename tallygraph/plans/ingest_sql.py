"""DuckDB reference queries for the ingestion jobs."""

from tallygraph.plans import common_sql as sql

READ_RATINGS = f"WITH {sql.RATING_RECORDS} SELECT * FROM rating_records"
READ_ITEM_NAMES = f"WITH {sql.ITEM_NAME_RECORDS} SELECT * FROM item_name_records"
READ_PURCHASES = f"WITH {sql.PURCHASE_RECORDS} SELECT * FROM purchase_records"
READ_PEOPLE = f"WITH {sql.PEOPLE_RECORDS} SELECT * FROM people_records"
READ_WEATHER = f"WITH {sql.WEATHER_RECORDS} SELECT * FROM weather_records"
READ_ADJACENCY = f"WITH {sql.ADJACENCY_RECORDS} SELECT * FROM adjacency_records"
READ_QUOTED_NAMES = f"WITH {sql.NODE_NAME_RECORDS} SELECT * FROM node_name_records"
ADJACENCY_TO_EDGES = f"WITH {sql.ADJACENCY_RECORDS} SELECT * FROM listed_edges"

VALIDATE_INPUT_FILES = f"""
WITH parsed AS (
    SELECT 'rating_lines' AS table_name, *, 3 AS width,
        [{sql.parse_integer("f[1]")}, {sql.parse_integer("f[2]")}, {sql.parse_decimal("f[3]")}] AS numbers
    FROM {sql.fields("rating_lines", sql.TAB)}
    UNION ALL
    SELECT 'purchase_lines', *, 3, [{sql.parse_integer("f[1]")}, {sql.parse_decimal("f[3]")}]
    FROM {sql.fields("purchase_lines", sql.COMMA)}
    UNION ALL
    SELECT 'people_lines', *, 4, [{sql.parse_integer("f[3]")}, {sql.parse_integer("f[4]")}]
    FROM {sql.fields("people_lines", sql.COMMA)}
    UNION ALL
    SELECT 'weather_lines', *, 4, [{sql.parse_decimal("f[4]")}] FROM {sql.fields("weather_lines", sql.COMMA)}),
classified AS (
    SELECT *, CASE WHEN regexp_full_match(line, ' *') THEN 'blank' WHEN len(f) < width THEN 'short'
        WHEN list_count(numbers) < len(numbers) THEN 'bad_number' ELSE 'valid' END AS class
    FROM parsed)
SELECT table_name, file_name,
    count(*) FILTER (class = 'valid') AS n_valid, count(*) FILTER (class = 'blank') AS n_blank,
    count(*) FILTER (class = 'short') AS n_short, count(*) FILTER (class = 'bad_number') AS n_bad_number,
    min(line_id) FILTER (class <> 'valid') AS first_bad_line_id, bool_and(class = 'valid') AS passes
FROM classified GROUP BY ALL
"""
