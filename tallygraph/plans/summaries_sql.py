"""DuckDB reference queries for the exact (non-approximate) purchase and weather summaries."""

from tallygraph.plans import common_sql as sql

CUSTOMER_SPEND_CONCENTRATION = f"""
WITH {sql.CUSTOMER_TOTALS}
SELECT customer_id, total, row_number() OVER ranking AS place, sum(total) OVER ranking AS running_total,
    running_total::DOUBLE / nullif(sum(total) OVER (), 0)::DOUBLE AS running_share
FROM customer_totals WINDOW ranking AS (ORDER BY total DESC, customer_id)
"""

STATION_MONTHLY_EXTREMES = f"""
WITH {sql.READINGS}
SELECT station_id, date_trunc('month', obs_date)::DATE AS month_start,
    min(degrees) FILTER (entry_type = 'TMIN') AS min_temp_f, max(degrees) FILTER (entry_type = 'TMAX') AS max_temp_f,
    count(DISTINCT obs_date) FILTER (entry_type = 'TMIN' AND tenths < 0) AS frost_days
FROM readings WHERE obs_date IS NOT NULL GROUP BY ALL
"""

COLDEST_STATION_PER_DAY = f"""
WITH {sql.READINGS}
SELECT obs_date, first(station_id ORDER BY tenths, station_id) AS station_id, min(degrees) AS min_temp_f,
    count(DISTINCT station_id) AS n_stations
FROM readings WHERE obs_date IS NOT NULL AND entry_type = 'TMIN' GROUP BY obs_date
"""

FILL_TEMPERATURE_GAPS = f"""
WITH {sql.READINGS},
lows AS (
    SELECT station_id, obs_date, min(degrees) AS low FROM readings
    WHERE obs_date IS NOT NULL AND entry_type = 'TMIN' GROUP BY ALL),
days AS (
    SELECT station_id, unnest(generate_series(min(obs_date), max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
    FROM lows GROUP BY station_id)
SELECT d.station_id, d.obs_date,
    a.low + (b.low - a.low) * ((d.obs_date - a.obs_date) / greatest(b.obs_date - a.obs_date, 1)) AS min_temp_f,
    greatest(b.obs_date - a.obs_date - 1, 0)::INT AS gap_days
FROM days d
ASOF JOIN lows a ON a.station_id = d.station_id AND d.obs_date >= a.obs_date
ASOF JOIN lows b ON b.station_id = d.station_id AND d.obs_date <= b.obs_date
"""
