"""Shared common table expressions (CTEs) for the DuckDB reference queries."""

INTEGER_PATTERN = r" *[+-]?[0-9]+ *"
DECIMAL_PATTERN = r" *[+-]?[0-9]{1,15}(\.[0-9]+)? *"


def parse_integer(expr: str) -> str:
    """Return SQL that parses ``expr`` as a 64-bit integer, yielding null if it is invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '{INTEGER_PATTERN}') THEN TRY_CAST(trim({expr}, ' ') AS BIGINT) END"


def parse_decimal(expr: str, sql_type: str = "DOUBLE") -> str:
    """Return SQL that parses ``expr`` as a plain decimal number, yielding null if it is invalid."""
    return f"CASE WHEN regexp_full_match({expr}, '{DECIMAL_PATTERN}') THEN TRY_CAST(trim({expr}, ' ') AS {sql_type}) END"


def fields(lines_table: str, separator: str) -> str:
    """Return a subquery that splits each line into a list column ``f``, dropping trailing empty fields."""
    return f"(SELECT *, string_split(rtrim(line, {separator}), {separator}) AS f FROM {lines_table})"


def distances(
    cte_name: str, edges_table: str, seed_query: str = "SELECT 5306::BIGINT"
) -> str:
    """Return recursive CTEs defining ``cte_name(origin, node_id, distance)`` for nodes within ten hops of each seed."""
    return f"""
{cte_name}_walks(origin, node_id, hops) AS (
    SELECT id, id, 0 FROM ({seed_query}) AS seeds(id)
    UNION
    SELECT origin, dst, hops + 1 FROM {cte_name}_walks JOIN {edges_table} ON src = node_id WHERE hops < 10),
{cte_name} AS (SELECT origin, node_id, min(hops) AS distance FROM {cte_name}_walks GROUP BY ALL)"""


TAB = "chr(9)"
COMMA = "','"
PIPE = "'|'"
QUOTE = "'\"'"

RATING_RECORDS = f"""
rating_records AS (
    SELECT line_id, {parse_integer("f[1]")} AS user_id, {parse_integer("f[2]")} AS item_id, {parse_decimal("f[3]")} AS rating,
        CASE WHEN regexp_full_match(f[4], '[0-9]{{1,10}}') THEN to_timestamp(TRY_CAST(f[4] AS BIGINT)) END AS rated_at
    FROM {fields("rating_lines", TAB)}
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND rating IS NOT NULL)"""

# Regexes over hex-encoded bytes: a valid UTF-8 character, and the longest malformed sequence that decodes to one U+FFFD.
_UTF8_CONTINUATION_BYTE = "[89AB][0-9A-F]"
_UTF8_THREE_BYTE_PREFIX = f"(?:E0[AB].|ED[89].|E[1-9ABCEF]{_UTF8_CONTINUATION_BYTE})"
_UTF8_FOUR_BYTE_PREFIX = f"(?:F0[9AB].|F48.|F[1-3]{_UTF8_CONTINUATION_BYTE})"
_VALID_UTF8 = f"[0-7].|(?:C[2-9A-F]|D.){_UTF8_CONTINUATION_BYTE}|{_UTF8_THREE_BYTE_PREFIX}{_UTF8_CONTINUATION_BYTE}|{_UTF8_FOUR_BYTE_PREFIX}{_UTF8_CONTINUATION_BYTE}{_UTF8_CONTINUATION_BYTE}"
_INVALID_UTF8 = f"{_UTF8_FOUR_BYTE_PREFIX}{_UTF8_CONTINUATION_BYTE}|{_UTF8_FOUR_BYTE_PREFIX}|{_UTF8_THREE_BYTE_PREFIX}|.."

ITEM_NAME_RECORDS = f"""
decoded_lines AS (
    SELECT line_id, array_to_string([
        decode(unhex(CASE WHEN regexp_full_match(bytes, '{_VALID_UTF8}') THEN bytes ELSE 'EFBFBD' END))
        FOR bytes IN regexp_extract_all(hex(line), '{_VALID_UTF8}|{_INVALID_UTF8}')], '') AS line
    FROM item_name_lines),
item_name_records AS (
    SELECT line_id, {parse_integer("f[1]")} AS item_id, f[2] AS item_name FROM {fields("decoded_lines", PIPE)}
    WHERE item_id IS NOT NULL AND item_name IS NOT NULL),
delivered_titles AS (SELECT item_id, arg_max(item_name, line_id) AS item_name FROM item_name_records GROUP BY ALL)"""

PURCHASE_RECORDS = f"""
purchase_records AS (
    SELECT line_id, {parse_integer("f[1]")} AS customer_id, {parse_decimal("f[3]", "DECIMAL(18,2)")} AS amount
    FROM {fields("purchase_lines", COMMA)} WHERE customer_id IS NOT NULL AND amount IS NOT NULL)"""

PEOPLE_RECORDS = f"""
people_records AS (
    SELECT line_id, f[2] AS first_name, {parse_integer("f[3]")} AS age, {parse_integer("f[4]")} AS num_friends
    FROM {fields("people_lines", COMMA)} WHERE age IS NOT NULL AND num_friends IS NOT NULL)"""

WEATHER_RECORDS = f"""
weather_records AS (
    SELECT line_id, f[1] AS station_id, f[3] AS entry_type, {parse_decimal("f[4]")} AS tenths
    FROM {fields("weather_lines", COMMA)} WHERE tenths IS NOT NULL)"""

ADJACENCY_RECORDS = rf"""
adjacency_records AS (
    SELECT line_id, ids[1] AS node_id, ids[2:] AS neighbors
    FROM (SELECT line_id, [{parse_integer("token")} FOR token IN regexp_extract_all(line, '[^ \t-\r]+')] AS ids
          FROM adjacency_lines)
    WHERE len(ids) > 0 AND list_count(ids) = len(ids)),
listed_edges AS (SELECT node_id AS src, unnest(neighbors) AS dst FROM adjacency_records)"""

NODE_NAME_RECORDS = rf"""
node_name_records AS (
    SELECT line_id, {parse_integer("t[1]")} AS node_id, t[2] AS node_name
    FROM (SELECT line_id, [regexp_replace(field, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g') FOR field IN f] AS t
          FROM {fields("node_name_lines", QUOTE)})
    WHERE node_id IS NOT NULL AND node_name IS NOT NULL),
node_names AS (SELECT node_id, arg_max(node_name, line_id) AS node_name FROM node_name_records GROUP BY ALL)"""

TITLES = """
titles AS (
    SELECT item_id, item_name, line_order FROM item_names WHERE item_id IS NOT NULL AND item_name IS NOT NULL
    QUALIFY line_order = max(line_order) OVER (PARTITION BY item_id))"""

VALID_RATINGS = """
usable AS (SELECT * FROM ratings WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND isfinite(rating))"""

TRAIN_TEST_SPLIT = """
training AS (SELECT * FROM usable WHERE right(user_id::VARCHAR, 1) <> right(item_id::VARCHAR, 1)),
held_out AS (
    SELECT user_id, item_id, avg(rating) AS actual FROM usable
    WHERE right(user_id::VARCHAR, 1) = right(item_id::VARCHAR, 1) GROUP BY ALL)"""

COSINE = """
    coalesce(sum(a.rating * b.rating) / nullif(sqrt(sum(a.rating * a.rating)) * sqrt(sum(b.rating * b.rating)), 0), 0)
        AS score,
    count(*) AS strength"""


def partners(ratings_table: str) -> str:
    """Return the CTEs ``partners`` (cosine similarity of each item pair, in both orders) and ``similar_partners``."""
    return f"""
partners AS (
    SELECT a.item_id, b.item_id AS partner_id, {COSINE}
    FROM {ratings_table} a JOIN {ratings_table} b ON a.user_id = b.user_id AND a.item_id <> b.item_id GROUP BY ALL),
similar_partners AS (
    SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, strength DESC, partner_id) AS place
    FROM partners WHERE score > 0.97::DOUBLE AND strength > 50)"""


DIRECTED_EDGES = """
arcs AS (SELECT src, dst FROM edges WHERE src IS NOT NULL AND dst IS NOT NULL)"""

UNDIRECTED_EDGES = """
links AS (SELECT src, dst FROM edges WHERE src <> dst UNION SELECT dst, src FROM edges WHERE src <> dst)"""

CUSTOMER_TOTALS = """
customer_totals AS (
    SELECT customer_id, sum(amount)::DECIMAL(28,2) AS total, count(*) AS n FROM purchases
    WHERE customer_id IS NOT NULL AND amount IS NOT NULL GROUP BY ALL)"""

READINGS = """
readings AS (
    SELECT *, tenths * 0.18::DOUBLE + 32 AS degrees FROM weather
    WHERE station_id IS NOT NULL AND isfinite(tenths) AND entry_type IN ('TMIN', 'TMAX'))"""
