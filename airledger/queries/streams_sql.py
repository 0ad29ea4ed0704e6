"""DuckDB statements for the streaming jobs' final tables, which must not depend on micro-batch boundaries."""

from airledger.queries.common_sql import NOW, mean, statement

STREAM_INGEST = statement("SELECT left(observed_at, 10) AS obs_date, * FROM ingested")
STREAM_RAW_FOLDER = statement("FROM stg_readings", "FROM scanned")
STREAM_FACT_UPSERT = statement("FROM fact_hourly")
STREAM_DAILY_CITY = statement("FROM mart_daily_city")
STREAM_LATEST_CITY = statement("FROM mart_latest_city")

STREAM_RUN_QUALITY = """
    SELECT time_bucket(INTERVAL 6 HOURS, ingested_at) AS slot_start, count(*) AS row_count,
           count(*) FILTER (city_id IS NULL OR observed_at IS NULL) AS null_keys,
           count(city_id) FILTER (city_id NOT IN (SELECT city_id FROM city_registry)) AS unknown_city,
           count(*) FILTER (observed_at > ingested_at) AS forecast_rows,
           count(*) FILTER (ingested_at::DATE - observed_at::DATE > 2) AS late_rows,
           count(*) FILTER (isfinite(pm2_5) IS NOT TRUE) AS pm2_5_missing,
           count(*) FILTER (isfinite(pm2_5) AND pm2_5 NOT BETWEEN 0 AND 2000) AS pm2_5_implausible
    FROM raw_readings GROUP BY 1"""

STREAM_SILENCE_ALERTS = f"""
    SELECT city_id, ingested_at AS last_seen, ingested_at + INTERVAL 36 HOURS AS alert_at,
           lead(ingested_at) OVER (PARTITION BY city_id ORDER BY ingested_at) AS resumed_at
    FROM (SELECT DISTINCT city_id, ingested_at FROM raw_readings SEMI JOIN city_registry USING (city_id)
          WHERE ingested_at <= {NOW})
    QUALIFY alert_at <= coalesce(resumed_at, {NOW})"""

STREAM_GUIDELINE_ALERTS = statement(f"""
    SELECT city_id, time_bucket(INTERVAL 6 HOURS, observed_at) - to_hours(back) AS period_start,
           count(pm2_5) AS pm2_5_hours, {mean("pm2_5")} AS mean_pm2_5, max(pm2_5) AS peak_pm2_5
    FROM observed, range(0, 24, 6) earlier(back)
    GROUP BY ALL HAVING pm2_5_hours >= 18 AND mean_pm2_5 > 15""")
