"""DuckDB reference queries for the models that have a closed-form solution."""

from tallygraph.plans import common_sql as sql

RATING_BIAS_MODEL = f"""
WITH {sql.VALID_RATINGS}, {sql.TRAIN_TEST_SPLIT},
centred AS (SELECT user_id, item_id, rating - avg(rating) OVER () AS deviation FROM training),
items AS (SELECT item_id, sum(deviation) / (count(*) + 5) AS item_bias FROM centred GROUP BY ALL),
users AS (
    SELECT user_id, sum(deviation - item_bias) / (count(*) + 5) AS user_bias
    FROM centred JOIN items USING (item_id) GROUP BY ALL)
SELECT user_id, item_id, actual,
    (SELECT avg(rating) FROM training) + coalesce(item_bias, 0) + coalesce(user_bias, 0) AS predicted
FROM held_out LEFT JOIN items USING (item_id) LEFT JOIN users USING (user_id)
"""

FRIENDS_BY_AGE_REGRESSION = f"""
WITH {sql.PEOPLE_RECORDS},
line AS (
    SELECT regr_slope(num_friends, age) AS slope, regr_intercept(num_friends, age) AS intercept
    FROM people_records HAVING count(DISTINCT age) > 1)
SELECT age, n, mean_friends, intercept + slope * age AS fitted, slope, intercept
FROM (SELECT age, count(*) AS n, avg(num_friends) AS mean_friends FROM people_records GROUP BY ALL)
LEFT JOIN line ON true
"""

STATION_SEASONAL_MODEL = f"""
WITH {sql.READINGS},
points AS (
    SELECT station_id, degrees AS y, 2 * pi() * dayofyear(obs_date) / 365.25 AS t, cos(t) AS c, sin(t) AS s
    FROM readings WHERE obs_date IS NOT NULL AND entry_type = 'TMIN'
    QUALIFY count(DISTINCT month(obs_date)) OVER (PARTITION BY station_id) >= 6),
apart AS (SELECT *, s - c * regr_slope(s, c) OVER (PARTITION BY station_id) AS s_alone FROM points),
with_b AS (SELECT *, regr_slope(y, s_alone) OVER (PARTITION BY station_id) AS b FROM apart),
fitted AS (
    SELECT *, regr_slope(y - b * s, c) OVER (PARTITION BY station_id) AS a,
        regr_intercept(y - b * s, c) OVER (PARTITION BY station_id) AS level, y - level - a * c - b * s AS residual
    FROM with_b),
scored AS (SELECT *, sqrt(avg(residual * residual) OVER (PARTITION BY station_id)) AS rmse FROM fitted)
SELECT station_id, count(*) AS n, round(max(level), 6) AS level_f, round(max(sqrt(a * a + b * b)), 6) AS amplitude_f,
    round(max(rmse), 6) AS rmse_f, count(*) FILTER (abs(residual) > greatest(1, 3 * rmse)) AS n_outliers
FROM scored GROUP BY ALL
"""
