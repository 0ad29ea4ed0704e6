"""DuckDB statements for the exports and dashboard metrics."""

from airledger.queries.common_sql import mean, rounded, statement

_WORST_FIRST = (
    "row_number() OVER (ORDER BY us_aqi DESC NULLS LAST, city_name NULLS LAST, city_id)"
)
_TREND_ORDER = "row_number() OVER (ORDER BY date_key, city_name NULLS LAST, city_id)"
_PROFILE_ORDER = (
    "row_number() OVER (ORDER BY city_name NULLS LAST, hour_of_day_local, aqi_grid)"
)
_LABELS = """(
    SELECT aqi_grid, coalesce(string_agg(DISTINCT city_name, ' / ' ORDER BY city_name), '') AS label,
           count(DISTINCT city_name) AS name_count
    FROM observed GROUP BY aqi_grid)"""

EXPORT_CSV = statement(
    "SELECT row_number() OVER (ORDER BY date_key, city_id) AS sort_pos, * FROM mart_daily_city"
)

EXPORT_JSON = statement(f"""
    SELECT 'latest' AS section, {_WORST_FIRST} AS sort_pos, city_name, aqi_grid,
           strftime(observed_at, '%Y-%m-%dT%H:%M:%S') AS time_label, pm2_5
    FROM mart_latest_city
    UNION ALL SELECT 'daily', {_TREND_ORDER}, city_name, aqi_grid, date_key::VARCHAR, avg_pm2_5 FROM trend
    UNION ALL
    SELECT 'profile', {_PROFILE_ORDER}, city_name, aqi_grid, hour_of_day_local::VARCHAR, avg_pm2_5
    FROM mart_hourly_profile""")

DAILY_TREND = statement(f"""
    SELECT {_TREND_ORDER} AS sort_pos, city_name, aqi_grid, date_key::VARCHAR AS date_key, avg_pm2_5, avg_us_aqi
    FROM trend""")

PROFILE_FEED = statement(
    f"SELECT {_PROFILE_ORDER} AS sort_pos, city_name, aqi_grid, hour_of_day_local, avg_pm2_5 FROM mart_hourly_profile"
)

LATEST_WORST_FIRST = statement(f"""
    SELECT {_WORST_FIRST} AS sort_pos, city_id, city_name, aqi_grid, observed_at, pm2_5, us_aqi, aqi_category,
           temperature_c, count(*) OVER (PARTITION BY aqi_grid) > 1 AS shared_cell
    FROM mart_latest_city""")

HEADLINE_KPIS = statement(
    f"""
    WITH rated AS (FROM mart_latest_city WHERE us_aqi IS NOT NULL)
    SELECT fact_rows, cities,
           (SELECT city_name FROM rated ORDER BY us_aqi DESC, city_name NULLS LAST LIMIT 1) AS worst_city,
           (SELECT floor(max(us_aqi) + 0.5)::BIGINT FROM rated) AS worst_aqi, mean_aqi, cells
    FROM mart_health, (SELECT floor({mean("lowest")} + 0.5)::BIGINT AS mean_aqi, count(*) AS cells
                       FROM (SELECT min(us_aqi) AS lowest FROM rated GROUP BY aqi_grid))"""
)

CELL_LABELS = statement(
    f"""
    SELECT *, series_index % 8 AS color_slot
    FROM (SELECT *, row_number() OVER (ORDER BY label, aqi_grid) - 1 AS series_index FROM {_LABELS})"""
)

CELL_TREND_SERIES = statement(f"""
    SELECT aqi_grid, label, date_key, first(avg_pm2_5 ORDER BY city_name NULLS LAST, city_id) AS avg_pm2_5,
           (SELECT count(DISTINCT date_key) FROM trend) AS date_count, 15::DOUBLE AS guideline
    FROM (FROM (SELECT DISTINCT aqi_grid FROM trend), (SELECT DISTINCT date_key FROM trend))
    JOIN {_LABELS} USING (aqi_grid) LEFT JOIN trend USING (aqi_grid, date_key)
    GROUP BY aqi_grid, label, date_key""")

CELL_PROFILE_SERIES = statement(f"""
    SELECT aqi_grid, label, hour_of_day_local, first(avg_pm2_5 ORDER BY city_name NULLS LAST) AS avg_pm2_5
    FROM (SELECT *, unnest(range(24)) AS hour_of_day_local FROM {_LABELS})
    LEFT JOIN mart_hourly_profile USING (aqi_grid, hour_of_day_local)
    GROUP BY aqi_grid, label, hour_of_day_local""")

CITY_RANKING = statement(
    f"""
    SELECT row_number() OVER (ORDER BY pm25 DESC NULLS LAST, city_name NULLS LAST) AS sort_pos, *
    FROM (SELECT city_name, {rounded(mean("avg_pm2_5"), 1)} AS pm25 FROM mart_daily_city GROUP BY city_name)"""
)
