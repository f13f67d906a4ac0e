"""DuckDB reference queries for the exact graph jobs with their default options."""

from tallygraph.plans import common_sql as sql

_SOURCE_DISTANCES = f"{sql.DIRECTED_EDGES}, {sql.distances('reached', 'arcs')}"

_HUB_DISTANCES = f"""{sql.DIRECTED_EDGES},
hubs AS (SELECT src AS hub_id, count(*) AS degree FROM arcs GROUP BY ALL ORDER BY degree DESC, hub_id LIMIT 10),
{sql.distances("reached", "arcs", "SELECT hub_id FROM hubs")}"""

NODE_DEGREES = f"""
WITH {sql.ADJACENCY_RECORDS}
SELECT node_id, sum(len(neighbors))::BIGINT AS degree, count(*) AS n_lines FROM adjacency_records GROUP BY ALL
"""

DEGREE_DISTRIBUTION = f"""
WITH {sql.ADJACENCY_RECORDS},
all_nodes AS (SELECT node_id FROM adjacency_records UNION SELECT dst FROM listed_edges),
degrees AS (SELECT count(dst) AS degree FROM all_nodes LEFT JOIN listed_edges ON src = node_id GROUP BY node_id)
SELECT degree, count(*) AS nodes, (sum(count(*)) OVER (ORDER BY degree DESC))::BIGINT AS nodes_at_least
FROM degrees GROUP BY degree
"""

MERGE_ADJACENCY = f"""
WITH {sql.ADJACENCY_RECORDS}
SELECT node_id, list_sort(flatten(list(neighbors))) AS neighbors FROM adjacency_records GROUP BY node_id
"""

ADJACENCY_PAGES = f"""
SELECT node_id, page, neighbors[page * 500 + 1:page * 500 + 500] AS neighbors
FROM (SELECT *, unnest(range(greatest(1, (len(neighbors) + 499) // 500))) AS page FROM ({MERGE_ADJACENCY}))
"""

ONE_WAY_EDGES = """
SELECT least(src, dst) AS node_a, greatest(src, dst) AS node_b,
    count(*) FILTER (src < dst) AS n_forward, count(*) FILTER (src > dst) AS n_backward
FROM edges WHERE src <> dst GROUP BY ALL HAVING n_forward <> n_backward
"""

STRONGEST_PARTNERS = f"""
WITH {sql.NODE_NAME_RECORDS}
SELECT src AS node_id, dst AS partner_id, node_name AS partner_name, appearances
FROM (SELECT src, dst, count(*) AS appearances FROM edges WHERE src <> dst GROUP BY ALL)
LEFT JOIN node_names n ON n.node_id = dst
QUALIFY row_number() OVER (PARTITION BY src ORDER BY appearances DESC, dst) = 1
"""

EXPAND_FRONTIER = f"""
WITH RECURSIVE {_SOURCE_DISTANCES}
SELECT dst AS node_id, count(*) AS arrivals, count(DISTINCT src) AS via_nodes
FROM arcs JOIN reached near ON near.node_id = src JOIN reached far ON far.node_id = dst
WHERE near.distance = 1 AND far.distance = 2 GROUP BY dst
"""

BFS_DISTANCES = f"""
WITH RECURSIVE {_SOURCE_DISTANCES},
inbound AS (SELECT dst AS node_id, r.distance + 1 AS distance, src FROM arcs JOIN reached r ON r.node_id = src)
SELECT node_id, distance, count(src) AS arrivals FROM reached LEFT JOIN inbound USING (node_id, distance) GROUP BY ALL
"""

BFS_LEVEL_PROFILE = f"""
WITH RECURSIVE {_SOURCE_DISTANCES}
SELECT distance, count(DISTINCT node_id) AS nodes, count(dst) AS out_edges
FROM reached LEFT JOIN arcs ON src = node_id GROUP BY ALL
"""

TARGET_ARRIVALS = f"""
WITH RECURSIVE {_SOURCE_DISTANCES}
SELECT distance, count(*) AS arrivals, count(DISTINCT src) AS via_nodes
FROM reached JOIN arcs ON src = node_id WHERE dst = 14 AND distance < 10 GROUP BY ALL
"""

SHORTEST_PATH_CHAIN = f"""
WITH RECURSIVE {sql.ADJACENCY_RECORDS}, {sql.NODE_NAME_RECORDS}, {sql.distances("reached", "listed_edges")},
parents AS (SELECT dst, distance, min(src) AS parent FROM listed_edges JOIN reached ON node_id = src GROUP BY ALL),
chain(hop, node_id) AS (
    SELECT distance, node_id FROM reached WHERE node_id = 14
    UNION
    SELECT distance, parent FROM chain JOIN parents ON dst = node_id AND distance = hop - 1)
SELECT hop, node_id, node_name FROM chain LEFT JOIN node_names USING (node_id)
"""

SHORTEST_PATH_COUNTS = f"""
WITH RECURSIVE {_SOURCE_DISTANCES},
steps AS (SELECT DISTINCT src, dst, distance AS arrives_at FROM arcs JOIN reached ON node_id = dst),
counted(node_id, distance, n_paths) AS (
    SELECT 5306::BIGINT, 0, 1::BIGINT
    UNION ALL
    SELECT dst, arrives_at, sum(n_paths)::BIGINT FROM counted JOIN steps ON src = node_id AND arrives_at = distance + 1
    GROUP BY ALL)
SELECT * FROM counted
"""

NEAREST_HUB = f"""
WITH RECURSIVE {_HUB_DISTANCES}
SELECT node_id, origin AS hub_id, distance FROM reached
QUALIFY row_number() OVER (PARTITION BY node_id ORDER BY distance, origin) = 1
"""

HUB_CLOSENESS = f"""
WITH RECURSIVE {_HUB_DISTANCES}
SELECT hub_id, degree, count(node_id) AS reached, avg(distance) AS mean_distance, max(distance) AS max_distance
FROM hubs LEFT JOIN reached ON origin = hub_id AND distance > 0 GROUP BY ALL
"""

TRIANGLE_COUNTS = f"""
WITH {sql.UNDIRECTED_EDGES},
sizes AS (SELECT src AS node_id, count(*) AS n_neighbors FROM links GROUP BY ALL),
closed AS (
    SELECT a.src AS node_id, count(*) AS n FROM links a JOIN links b ON a.src = b.src AND a.dst < b.dst
    JOIN links c ON c.src = a.dst AND c.dst = b.dst GROUP BY ALL)
SELECT node_id, n_neighbors, coalesce(n, 0) AS triangles,
    coalesce(n / (n_neighbors * (n_neighbors - 1) / 2), 0) AS clustering
FROM sizes LEFT JOIN closed USING (node_id)
"""

CONNECTED_COMPONENTS = f"""
WITH RECURSIVE {sql.DIRECTED_EDGES},
ties AS (SELECT src, dst FROM arcs UNION SELECT dst, src FROM arcs),
labels(node_id, label) AS (
    SELECT src, src FROM ties GROUP BY src HAVING src <= min(dst)
    UNION
    SELECT dst, label FROM labels JOIN ties ON src = node_id WHERE label < dst)
SELECT *, count(*) OVER (PARTITION BY component_id) AS component_size
FROM (SELECT node_id, min(label) AS component_id FROM labels GROUP BY ALL)
"""

NODE_COMMUNITIES = f"""
WITH RECURSIVE {sql.UNDIRECTED_EDGES},
voters AS (SELECT src, dst FROM links UNION SELECT src, src FROM links),
labels(step, node_id, community_id) AS (
    SELECT DISTINCT 0, src, src FROM links
    UNION ALL
    SELECT step + 1, dst, first(community_id ORDER BY votes DESC, community_id)
    FROM (SELECT step, dst, community_id, count(*) AS votes FROM labels JOIN voters ON src = node_id GROUP BY ALL)
    WHERE step < 10 GROUP BY step, dst)
SELECT node_id, community_id, count(*) OVER (PARTITION BY community_id) AS community_size FROM labels WHERE step = 10
"""

NODE_PAGERANK = f"""
WITH RECURSIVE {sql.DIRECTED_EDGES},
nodes AS (
    SELECT node_id, count(dst) AS degree, count(*) OVER () AS n
    FROM (SELECT src AS node_id FROM arcs UNION SELECT dst FROM arcs) LEFT JOIN arcs ON src = node_id GROUP BY node_id),
ranks(step, node_id, pagerank) AS (
    SELECT 0, node_id, 1 / n FROM nodes
    UNION ALL
    SELECT step + 1, node_id,
        0.15::DOUBLE / n + 0.85::DOUBLE * (coalesce(received, 0) + sum(if(degree = 0, pagerank, 0)) OVER () / n)
    FROM ranks JOIN nodes USING (node_id) LEFT JOIN (
        SELECT dst, sum(pagerank / degree) AS received FROM ranks JOIN nodes USING (node_id) JOIN arcs ON src = node_id
        GROUP BY dst) ON dst = node_id
    WHERE step < 20)
SELECT node_id, pagerank FROM ranks WHERE step = 20
"""
