"""DuckDB reference queries for the exact similarity jobs with their default options."""

from tallygraph.plans import common_sql as sql

_PARTNERS = f"{sql.VALID_RATINGS}, {sql.partners('usable')}"

ITEM_PAIR_SIMILARITY = f"""
WITH {_PARTNERS}
SELECT item_id AS item_a, partner_id AS item_b, score, strength FROM partners WHERE item_id < partner_id
"""

SIMILAR_ITEMS_FROM_TABLE = f"""
WITH {_PARTNERS}, {sql.TITLES}
SELECT place, partner_id AS item_id, item_name, score, strength
FROM similar_partners s LEFT JOIN titles t ON t.item_id = partner_id WHERE s.item_id = 7 AND place <= 10
"""

SIMILAR_ITEMS_FOR_ALL = f"""
WITH {_PARTNERS}, {sql.TITLES}
SELECT s.item_id, place, partner_id, item_name AS partner_name, score, strength
FROM similar_partners s LEFT JOIN titles t ON t.item_id = partner_id WHERE place <= 10
"""

USER_RECOMMENDATIONS = f"""
WITH {_PARTNERS},
weights AS (
    SELECT user_id, partner_id AS item_id, round(sum(score * rating), 6) AS weight
    FROM usable JOIN similar_partners USING (item_id) WHERE place <= 10 GROUP BY user_id, partner_id)
SELECT user_id, row_number() OVER (PARTITION BY user_id ORDER BY weight DESC, item_id) AS place, item_id, weight
FROM weights ANTI JOIN usable USING (user_id, item_id)
QUALIFY place <= 10
"""

PREDICT_RATINGS_BY_SIMILARITY = f"""
WITH {sql.VALID_RATINGS}, {sql.TRAIN_TEST_SPLIT}, {sql.partners("training")},
evidence AS (
    SELECT h.user_id, h.item_id, score, rating
    FROM held_out h JOIN training t ON t.user_id = h.user_id
    JOIN similar_partners s ON s.item_id = h.item_id AND s.partner_id = t.item_id)
SELECT user_id, item_id, actual, count(score) AS support, sum(score * rating) / sum(score) AS predicted
FROM held_out LEFT JOIN evidence USING (user_id, item_id) GROUP BY ALL
"""

SIMILARITY_THRESHOLD_SWEEP = f"""
WITH {_PARTNERS},
grid AS (
    SELECT min_score_pct, unnest([1, 10, 50, 100]) AS min_strength
    FROM (SELECT unnest([90, 95, 97, 99]) AS min_score_pct))
SELECT min_score_pct, min_strength, count(*) FILTER (item_id < partner_id) AS n_pairs,
    count(DISTINCT item_id) AS n_items
FROM grid LEFT JOIN partners ON score > min_score_pct / 100 AND strength > min_strength GROUP BY ALL
"""

ITEM_PAIR_CORRELATION = f"""
WITH {sql.VALID_RATINGS}
SELECT item_a, item_b, strength, score, correlation FROM (
    SELECT a.item_id AS item_a, b.item_id AS item_b, {sql.COSINE},
        CASE WHEN min(a.rating) < max(a.rating) AND min(b.rating) < max(b.rating)
            THEN round(corr(a.rating, b.rating), 9) END AS correlation
    FROM usable a JOIN usable b ON a.user_id = b.user_id AND a.item_id < b.item_id GROUP BY ALL)
WHERE strength > 50
"""

SIMILAR_USERS = f"""
WITH {sql.VALID_RATINGS},
scored AS (
    SELECT a.user_id AS anchor_id, b.user_id, {sql.COSINE}
    FROM usable a JOIN usable b ON a.item_id = b.item_id AND a.user_id <> b.user_id
    WHERE a.user_id = (SELECT user_id FROM usable GROUP BY user_id ORDER BY count(*) DESC, user_id LIMIT 1)
    GROUP BY ALL)
SELECT row_number() OVER (ORDER BY score DESC, strength DESC, user_id) AS place, *
FROM scored WHERE strength >= 5 QUALIFY place <= 10
"""

SIMILAR_ITEM_CLUSTERS = f"""
WITH RECURSIVE {_PARTNERS},
labels(item_id, label) AS (
    SELECT item_id, item_id FROM usable
    UNION
    SELECT partner_id, label FROM labels JOIN similar_partners USING (item_id) WHERE label < partner_id)
SELECT *, count(*) OVER (PARTITION BY cluster_id) AS cluster_size
FROM (SELECT item_id, min(label) AS cluster_id FROM labels GROUP BY ALL)
"""

ITEM_ASSOCIATION_RULES = f"""
WITH RECURSIVE {sql.VALID_RATINGS},
likes AS MATERIALIZED (SELECT DISTINCT user_id, item_id FROM usable WHERE rating >= 4),
audience AS MATERIALIZED (SELECT count(DISTINCT user_id) FROM likes),
held(user_id, items) AS (
    SELECT user_id, [item_id] FROM likes
    UNION ALL
    SELECT user_id, items || [item_id] FROM held JOIN likes USING (user_id) WHERE item_id > items[-1]
    QUALIFY count(*) OVER (PARTITION BY items, item_id) >= greatest(20, (FROM audience) / 1000)),
sets AS MATERIALIZED (SELECT items, count(*) AS n FROM held GROUP BY items),
rules AS (
    SELECT [item FOR item IN items IF item <> item_id] AS liked_items, item_id, n AS n_users
    FROM (SELECT items, n, unnest(items) AS item_id FROM sets))
SELECT liked_items, item_id, n_users, n_users / a.n AS confidence, confidence * (FROM audience) / b.n AS lift
FROM rules JOIN sets a ON a.items = liked_items JOIN sets b ON b.items = [item_id]
WHERE confidence >= 0.5
"""

RECOMMENDER_BACKTEST = f"""
WITH {sql.VALID_RATINGS},
training AS (FROM usable WHERE epoch(rated_at) < epoch(DATE '2023-10-01')), {sql.partners("training")},
targets AS (
    SELECT user_id, item_id FROM usable SEMI JOIN training USING (user_id)
    GROUP BY ALL HAVING epoch(min(rated_at)) >= epoch(DATE '2023-10-01')),
users AS (
    SELECT user_id, first(item_id ORDER BY rated_at DESC, item_id) AS item_id
    FROM training SEMI JOIN targets USING (user_id) GROUP BY ALL),
offers AS (
    SELECT 'similar' AS method, user_id, partner_id AS item_id
    FROM users JOIN similar_partners USING (item_id) WHERE place <= 10
    UNION ALL
    SELECT 'popular', user_id, popular.item_id
    FROM users, (SELECT item_id FROM training GROUP BY ALL ORDER BY count(*) DESC, item_id LIMIT 10) popular),
judged AS (
    SELECT method, (user_id, item_id) IN (FROM targets) AS hit FROM offers ANTI JOIN training USING (user_id, item_id)),
counts AS (
    SELECT method, (SELECT count(*) FROM users) AS n_users, (SELECT count(*) FROM targets) AS n_targets,
        count(hit) AS n_offers, count(*) FILTER (hit) AS n_hits
    FROM (SELECT unnest(['similar', 'popular']) AS method) LEFT JOIN judged USING (method) GROUP BY method)
SELECT *, n_hits / nullif(n_offers, 0) AS hit_rate, n_hits / nullif(n_targets, 0) AS recall FROM counts
"""
