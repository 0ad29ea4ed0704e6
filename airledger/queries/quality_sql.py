"""DuckDB statements for the data quality checks and diagnostics."""

from airledger.queries.common_sql import CATEGORIES, NOW, expand_template, statement

CHECK_RESULTS = statement("SELECT check_no, name, passed, value, severity FROM checks")

_FAILED = "coalesce(string_agg(check_no::VARCHAR, ',' ORDER BY check_no) FILTER (NOT passed AND severity = '{}'), '')"

QUALITY_GATE = statement(f"""
    SELECT published, {_FAILED.format("error")} AS failed_errors, {_FAILED.format("warn")} AS failed_warnings,
           CASE WHEN published THEN (SELECT count(*) FROM mart_daily_city) ELSE 0 END AS exported_rows
    FROM checks, verdict GROUP BY published""")

CUSTOM_CHECKS = statement(f"""
    WITH cells AS ({expand_template("SELECT '@' AS measure, @ AS reading FROM fact_hourly", separator=" UNION ALL ")})
    SELECT rule_id, rule_name, (value = 0) = expect_zero AS passed, value, severity, note
    FROM (SELECT r.*, count(measure) FILTER (
                     (rule_kind = 'missing' AND reading IS NULL)
                     OR (rule_kind = 'outside' AND NOT isnan(low_bound) AND reading < low_bound)
                     OR (rule_kind = 'outside' AND NOT isnan(high_bound) AND reading > high_bound)) AS value
          FROM check_rules r LEFT JOIN cells ON measure = measure_name GROUP BY ALL)""")

MODEL_ASSERTIONS = statement(f"""
    SELECT *, violations = 0 AS passed FROM (
        SELECT 'accepted_categories' AS assertion, count(*) AS violations FROM fact_hourly
        WHERE NOT list_contains({CATEGORIES}, aqi_category)
        UNION ALL
        SELECT 'local_hours', count(*) FILTER (hour IS NULL OR hour_of_day_local IS NULL)
        FROM range(24) clock(hour)
        FULL JOIN (SELECT DISTINCT hour_of_day_local FROM mart_hourly_profile) ON hour = hour_of_day_local
        UNION ALL SELECT 'cities_present', count(*) FROM dim_city ANTI JOIN fact_hourly USING (city_id)
        UNION ALL SELECT 'cells_filled', count(*) - count(aqi_grid) FROM dim_city
        UNION ALL
        SELECT 'marts_filled', 3 - EXISTS (FROM mart_daily_city)::INT - EXISTS (FROM mart_latest_city)::INT
                                 - EXISTS (FROM mart_hourly_profile)::INT)""")

RAW_KEY_CHECKS = """
    SELECT observed_at::DATE AS obs_date, count(*) AS row_count,
           count(*) FILTER (city_id IS NULL OR observed_at IS NULL) AS null_keys,
           count(*) FILTER (city_id IS NOT NULL AND observed_at IS NOT NULL AND copy_no = 2) AS repeated_keys,
           count(*) FILTER (city_id IS NULL OR city_id NOT IN (SELECT city_id FROM city_registry)) AS orphan_rows
    FROM (SELECT *, row_number() OVER (PARTITION BY city_id, observed_at) AS copy_no FROM raw_readings)
    GROUP BY 1"""

UNKNOWN_CITIES = statement(
    """
    WITH spelled AS (
        SELECT city_id,
               translate(trim(city_id, ' '), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS plain
        FROM (SELECT city_id FROM logged UNION SELECT city_id FROM registry))
    SELECT city_id, count(*) AS raw_rows, count(DISTINCT observed_at) AS lost_hours, min(observed_at) AS first_hour,
           max(observed_at) AS last_hour,
           (SELECT min(b.city_id) FROM spelled a JOIN spelled b USING (plain)
            WHERE a.city_id = u.city_id AND b.city_id IN (SELECT city_id FROM registry)) AS likely_city
    FROM logged u WHERE city_id NOT IN (SELECT city_id FROM registry) GROUP BY city_id"""
)

RANGE_VIOLATIONS = statement("""
    SELECT city_id, observed_at, 'pm2_5' AS measure_name, l.pm2_5 AS bad_value, count(*) AS copies,
           l.pm2_5 IS NOT DISTINCT FROM f.pm2_5 AS in_fact
    FROM logged l JOIN fact_hourly f USING (city_id, observed_at) WHERE l.pm2_5 NOT BETWEEN 0 AND 2000 GROUP BY ALL
    UNION ALL
    SELECT city_id, observed_at, 'temperature_c', l.temperature_c, count(*),
           l.temperature_c IS NOT DISTINCT FROM f.temperature_c
    FROM logged l JOIN fact_hourly f USING (city_id, observed_at) WHERE l.temperature_c NOT BETWEEN -20 AND 60
    GROUP BY ALL""")

CITY_FEED_HEALTH = statement(f"""
    SELECT city_id, count(observed_at) AS fact_rows, max(ingested_at) AS last_ingest_at, max(observed_at) AS last_hour,
           coalesce(last_ingest_at > {NOW} - INTERVAL 36 HOURS, false) AS fresh,
           coalesce(last_hour > {NOW} - INTERVAL 48 HOURS, false) AS reporting,
           (fact_rows - count(pm2_5)) / nullif(fact_rows, 0) AS null_share,
           5 * (fact_rows - count(pm2_5)) < fact_rows AS populated
    FROM dim_city LEFT JOIN fact_hourly USING (city_id) GROUP BY city_id""")

FLATLINE_RUNS = statement("""
    WITH marked AS (
        SELECT *, (lag(observed_at) OVER w + INTERVAL 1 HOUR = observed_at
                   AND lag(pm2_5) OVER w = pm2_5) IS TRUE AS goes_on
        FROM observed WINDOW w AS (PARTITION BY city_id ORDER BY observed_at))
    SELECT city_id, first_hour, max(observed_at) AS last_hour, count(*) AS run_hours, pm2_5
    FROM (SELECT *, max(observed_at) FILTER (NOT goes_on) OVER (PARTITION BY city_id ORDER BY observed_at) AS first_hour
          FROM marked)
    GROUP BY ALL HAVING run_hours >= 6""")

PM25_SPIKES = statement("""
    SELECT *, (pm2_5 - city_median) / (1.4826::DOUBLE * city_mad) AS score
    FROM (SELECT *, median(abs(pm2_5 - city_median)) OVER (PARTITION BY city_id) AS city_mad
          FROM (SELECT city_id, observed_at, pm2_5, median(pm2_5) OVER (PARTITION BY city_id) AS city_median
                FROM observed WHERE pm2_5 IS NOT NULL))
    WHERE city_mad > 0 AND abs(score) > 6""")

DUPLICATE_SERIES_PAIRS = statement("FROM twins")

ALL_NEAR_TWINS = statement("""
    SELECT a.city_id AS city_a, b.city_id AS city_b, count(*) AS shared_hours,
           count(*) FILTER (a.pm2_5 = b.pm2_5) AS equal_hours
    FROM placed a JOIN placed b ON a.observed_at = b.observed_at AND a.city_id < b.city_id AND a.aqi_grid <> b.aqi_grid
    WHERE a.pm2_5 IS NOT NULL AND b.pm2_5 IS NOT NULL
    GROUP BY ALL HAVING shared_hours >= 48 AND 5 * equal_hours >= 4 * shared_hours""")

TWIN_CELL_GROUPS = statement(
    """
    WITH RECURSIVE links AS (SELECT cell_a, cell_b FROM twins UNION SELECT cell_b, cell_a FROM twins),
    reach(cell, other) AS (
        SELECT aqi_grid, aqi_grid FROM dim_city UNION SELECT cell, cell_b FROM reach JOIN links ON cell_a = other)
    SELECT c.city_id, c.aqi_grid, min(m.city_id) AS group_id, count(*) AS group_cities,
           count(DISTINCT m.aqi_grid) AS group_cells
    FROM dim_city c JOIN reach ON cell = c.aqi_grid JOIN dim_city m ON m.aqi_grid = other GROUP BY ALL"""
)

EXACT_LOG_OVERLAP = statement("""
    SELECT *, (SELECT count(DISTINCT (city_id, observed_at)) FROM logged
               WHERE ingested_at::DATE BETWEEN ingest_date - 6 AND ingest_date) AS city_hours_7d
    FROM (SELECT ingested_at::DATE AS ingest_date, count(*) AS row_count, count(DISTINCT city_id) AS cities,
                 count(DISTINCT (city_id, observed_at)) AS city_hours
          FROM logged WHERE ingested_at IS NOT NULL GROUP BY ALL)""")

HEAVY_HITTER_CITIES = """
    SELECT city_id, count(*) AS est_rows, (sum(count(*)) OVER ())::BIGINT AS total_rows
    FROM raw_readings WHERE city_id IS NOT NULL GROUP BY city_id QUALIFY 50 * est_rows >= total_rows"""
