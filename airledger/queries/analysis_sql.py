"""DuckDB reference SQL for the guideline, regional, weather and spatial queries."""

from airledger.queries.common_sql import (
    AIR,
    NOW,
    COLUMN_RENAMES,
    local_time,
    mean,
    statement,
)

_EXCEEDANCE_FLAGS = "mean_pm2_5 > 15 AS above_pm2_5, mean_pm10 > 45 AS above_pm10"
_PLAUSIBLE = """(
    SELECT * REPLACE (CASE WHEN pm2_5 BETWEEN 0 AND 2000 THEN pm2_5 END AS pm2_5,
                      CASE WHEN temperature_c BETWEEN -20 AND 60 THEN temperature_c END AS temperature_c)
    FROM observed)"""
_DISTANCES = """
    located AS (FROM dim_city WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180),
    distances AS (
        SELECT a.city_id AS city_a, b.city_id AS city_b,
               2 * 6371 * asin(least(1, sqrt(
                   sin(radians(b.latitude - a.latitude) / 2) ^ 2
                   + cos(radians(a.latitude)) * cos(radians(b.latitude))
                     * sin(radians(b.longitude - a.longitude) / 2) ^ 2
               ))) AS distance_km,
               a.aqi_grid = b.aqi_grid AS same_cell
        FROM located a, located b)"""


def _cell_hours(region_expr: str) -> str:
    return f"""(SELECT {region_expr} AS governorate, aqi_grid, date_key, observed_at, avg(pm2_5) AS level, min(pm2_5) AS lowest
                FROM observed WHERE pm2_5 IS NOT NULL GROUP BY ALL)"""


ROLLING_GUIDELINE = statement(
    f"""
    SELECT *, {_EXCEEDANCE_FLAGS} FROM (
        SELECT city_id, observed_at, count(pm2_5) OVER w AS pm2_5_hours, count(pm10) OVER w AS pm10_hours,
               {mean("pm2_5", "OVER w")} AS mean_pm2_5, {mean("pm10", "OVER w")} AS mean_pm10
        FROM observed
        WINDOW w AS (PARTITION BY city_id ORDER BY observed_at RANGE INTERVAL '23:59:59.999999' PRECEDING))"""
)

LOCAL_DAY_GUIDELINE = statement(f"""
    WITH days AS (
        SELECT city_id, {local_time("observed_at")}::DATE AS local_date, count(*) AS hours_observed,
               {mean("pm2_5")} AS mean_pm2_5, {mean("pm10")} AS mean_pm10
        FROM observed GROUP BY ALL),
    lengths AS (
        SELECT local_date,
               count(*) FILTER ({local_time("local_date + to_hours(shift)")}::DATE = local_date) AS hours_in_day
        FROM (SELECT DISTINCT local_date FROM days), range(-24, 48) around(shift) GROUP BY ALL)
    SELECT city_id, local_date, hours_in_day, hours_observed, mean_pm2_5, mean_pm10, {_EXCEEDANCE_FLAGS}
    FROM days JOIN lengths USING (local_date)""")

POLLUTION_EPISODES = statement(f"""
    WITH marked AS (
        SELECT *, (lag(observed_at) OVER w + INTERVAL 1 HOUR = observed_at
                   AND lag(pm2_5) OVER w > 15) IS TRUE AS goes_on
        FROM observed WINDOW w AS (PARTITION BY city_id ORDER BY observed_at))
    SELECT city_id, first_hour, max(observed_at) AS last_hour, count(*) AS episode_hours, avg(pm2_5) AS mean_pm2_5,
           max(pm2_5) AS peak_pm2_5, first(observed_at ORDER BY pm2_5 DESC, observed_at) AS peak_at,
           last_hour = {NOW} AS ongoing
    FROM (SELECT *, max(observed_at) FILTER (NOT goes_on) OVER (PARTITION BY city_id ORDER BY observed_at) AS first_hour
          FROM marked WHERE pm2_5 > 15)
    GROUP BY city_id, first_hour HAVING episode_hours >= 6""")

WEEKEND_BY_REGION = statement(f"""
    SELECT governorate, is_weekend, count(*) AS cell_hours, avg(level) AS avg_pm2_5
    FROM {_cell_hours("governorate")} JOIN dim_date USING (date_key) GROUP BY ALL""")

WORST_MONTH = statement(f"""
    SELECT row_number() OVER (ORDER BY round(avg_pm2_5, 6) DESC, year_month) AS sort_pos, *
    FROM (SELECT year_month, count(*) AS cell_hours, count(DISTINCT date_key) AS days_observed, avg(level) AS avg_pm2_5
          FROM {_cell_hours("NULL")} JOIN dim_date USING (date_key) GROUP BY ALL)""")

REGION_DAILY_ROLLUP = statement(f"""
    SELECT area_level, governorate, date_key, count(DISTINCT aqi_grid) AS cells, count(*) AS cell_hours,
           avg(level) AS avg_pm2_5, max(level) AS max_pm2_5
    FROM (SELECT 'governorate' AS area_level, * FROM {_cell_hours("governorate")}
          UNION ALL SELECT 'network', * FROM {_cell_hours("NULL::VARCHAR")})
    GROUP BY ALL""")

SORTED_MONTHLY_PM25 = statement(f"""
    SELECT governorate, year_month, list(lowest ORDER BY lowest) AS ascending
    FROM {_cell_hours("governorate")} JOIN dim_date USING (date_key) GROUP BY ALL""")

WORST_DAYS_BY_REGION = statement("""
    SELECT governorate,
           row_number() OVER (PARTITION BY governorate ORDER BY us_aqi DESC, observed_at, city_id) AS sort_pos,
           aqi_grid, city_id, observed_at, us_aqi
    FROM (SELECT DISTINCT ON (governorate, aqi_grid, date_key) * FROM observed WHERE us_aqi IS NOT NULL
          ORDER BY us_aqi DESC, observed_at, city_id)
    QUALIFY sort_pos <= 5""")

POPULATION_EXPOSURE = statement("""
    SELECT *, person_hours / nullif(sum(person_hours) OVER (PARTITION BY date_key), 0) AS day_share
    FROM (SELECT date_key, size_band, aqi_category, count(*) AS city_hours,
                 sum(CASE WHEN population > 0 THEN population ELSE 0 END)::BIGINT AS person_hours
          FROM observed GROUP BY ALL)""")

_MEASURE_PAIRS = " UNION ALL ".join(
    f"SELECT city_id, '{air_col}' AS air_measure, '{feed_name}' AS weather_measure, {air_col} AS x, {weather_col} AS y FROM plausible"
    for air_col in AIR
    for feed_name, weather_col in COLUMN_RENAMES[len(AIR) :]
)

WEATHER_CORRELATION = statement(f"""
    WITH plausible AS MATERIALIZED {_PLAUSIBLE}
    SELECT city_id, air_measure, weather_measure, count(x + y) AS pairs,
           CASE WHEN pairs >= 3 AND count(DISTINCT x) FILTER (y IS NOT NULL) > 1
                 AND count(DISTINCT y) FILTER (x IS NOT NULL) > 1 THEN corr(x, y) END AS correlation
    FROM ({_MEASURE_PAIRS}) GROUP BY city_id, air_measure, weather_measure""")

# Gram-Schmidt orthogonalisation: each step regresses the remaining columns on one predictor.
WEATHER_REGRESSION = statement(
    f"""
    WITH usable AS (
        SELECT city_id, pm2_5 AS p, temperature_c AS t, humidity_pct AS h, wind_speed_kmh AS w
        FROM {_PLAUSIBLE} WHERE p + t + h + w IS NOT NULL QUALIFY count(*) OVER (PARTITION BY city_id) >= 48),
    solvable AS (
        SELECT city_id FROM usable GROUP BY city_id
        HAVING least(count(DISTINCT p), count(DISTINCT t), count(DISTINCT h), count(DISTINCT w)) > 1
           AND (1 - corr(t, h) ^ 2) * (1 - corr(t, w) ^ 2) - (corr(h, w) - corr(t, h) * corr(t, w)) ^ 2 >= 1e-6),
    without_t AS (
        SELECT *, h - regr_slope(h, t) OVER c * t AS h1, w - regr_slope(w, t) OVER c * t AS w1
        FROM usable SEMI JOIN solvable USING (city_id) WINDOW c AS (PARTITION BY city_id)),
    without_h AS (SELECT *, w1 - regr_slope(w1, h1) OVER (PARTITION BY city_id) * h1 AS w2 FROM without_t),
    wind AS (SELECT *, regr_slope(p, w2) OVER (PARTITION BY city_id) AS per_wind FROM without_h),
    humidity AS (SELECT *, regr_slope(p - per_wind * w, h1) OVER (PARTITION BY city_id) AS per_humidity FROM wind),
    heat AS (
        SELECT *, regr_slope(p - per_wind * w - per_humidity * h, t) OVER (PARTITION BY city_id) AS per_degree
        FROM humidity),
    fits AS (
        SELECT city_id, avg(rest) AS intercept, per_degree, per_humidity, per_wind,
               1 - var_pop(rest) / var_pop(p) AS r_squared
        FROM (SELECT *, p - per_wind * w - per_humidity * h - per_degree * t AS rest FROM heat) GROUP BY ALL)
    FROM (SELECT city_id, count(*) AS sample_size FROM usable GROUP BY city_id) LEFT JOIN fits USING (city_id)"""
)

NEARBY_CITIES = statement(
    f"WITH {_DISTANCES} FROM distances WHERE city_a < city_b AND distance_km <= 11"
)

PROXIMITY_CLUSTERS = statement(f"""
    WITH RECURSIVE {_DISTANCES},
    reach(city_id, other) AS (
        SELECT city_id, city_id FROM dim_city
        UNION SELECT city_id, city_b FROM reach JOIN distances ON city_a = other AND distance_km <= 11)
    SELECT reach.city_id, min(other) AS cluster_id, count(*) AS cluster_cities,
           sum(CASE WHEN population > 0 THEN population ELSE 0 END)::BIGINT AS cluster_population
    FROM reach JOIN dim_city ON dim_city.city_id = other GROUP BY ALL""")

NEIGHBOUR_ESTIMATE = statement(f"""
    WITH {_DISTANCES},
    holes AS (SELECT city_id, observed_at FROM observed WHERE pm2_5 IS NULL),
    nearest AS (
        SELECT DISTINCT ON (h.city_id, h.observed_at, d.aqi_grid)
               h.*, d.pm2_5, 1 / greatest(distance_km, 1) ^ 2 AS weight
        FROM holes h JOIN distances ON city_a = h.city_id AND distance_km <= 50
        JOIN observed d ON d.city_id = city_b AND d.observed_at = h.observed_at AND d.pm2_5 BETWEEN 0 AND 2000
        ORDER BY distance_km, d.city_id)
    SELECT city_id, observed_at, count(weight) AS donors, sum(weight * pm2_5) / sum(weight) AS estimate
    FROM holes LEFT JOIN nearest USING (city_id, observed_at) GROUP BY ALL""")

REGIONAL_EPISODES = statement(
    f"""
    WITH RECURSIVE {_DISTANCES},
    bad AS MATERIALIZED (
        SELECT row_number() OVER (ORDER BY date_key, city_id) AS id, city_id, date_key, max(us_aqi) AS peak
        FROM observed WHERE us_aqi > 150 GROUP BY city_id, date_key),
    near AS (SELECT city_a, city_b FROM distances WHERE distance_km <= 50 UNION SELECT city_id, city_id FROM dim_city),
    links AS MATERIALIZED (
        SELECT a.id AS source, b.id AS target
        FROM bad a JOIN near ON city_a = a.city_id JOIN bad b ON b.city_id = city_b
        WHERE abs(a.date_key - b.date_key) <= 1),
    reach(origin, id) AS (
        SELECT id, id FROM bad UNION SELECT origin, target FROM reach JOIN links ON source = id AND target > origin)
    SELECT min(date_key) AS first_date, arg_min(city_id, id) AS first_city, max(date_key) AS last_date,
           count(DISTINCT city_id) AS cities, count(*) AS city_days, max(peak) AS peak_aqi
    FROM bad JOIN (SELECT id, min(origin) AS event FROM reach GROUP BY id) USING (id) GROUP BY event"""
)
