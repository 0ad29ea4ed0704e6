"""Common table expressions (CTEs) shared by the DuckDB reference queries.

They favour simplicity, using decimals, self-joins and whole-table windows, and share no logic with the Spark
code. They are too slow for large datasets but provide an independent cross-check on small ones.
"""

NOW = "TIMESTAMP '2025-11-10 13:00:00'"

# Feed and warehouse column names for the ten measures.
AIR = [
    "pm2_5",
    "pm10",
    "carbon_monoxide",
    "nitrogen_dioxide",
    "sulphur_dioxide",
    "ozone",
    "us_aqi",
]
WEATHER = ["temperature_2m", "relative_humidity_2m", "wind_speed_10m"]
FEED_NAMES = AIR + WEATHER
WAREHOUSE_NAMES = AIR + ["temperature_c", "humidity_pct", "wind_speed_kmh"]
COLUMN_RENAMES = list(zip(FEED_NAMES, WAREHOUSE_NAMES))

# US AQI categories from best to worst, and the twelve quality check names in published order.
CATEGORIES = [
    "Good",
    "Moderate",
    "Unhealthy for sensitive groups",
    "Unhealthy",
    "Very unhealthy",
    "Hazardous",
]
CHECK_NAMES = [
    "fact table is not empty",
    "no null keys",
    "grain is unique",
    "referential integrity",
    "pm2_5 within plausible range",
    "temperature within plausible range",
    "latest readings are observations, not forecasts",
    "daily averages exclude forecast hours",
    "data is fresh",
    "all cities reporting",
    "no undeclared duplicate grid cells",
    "pm2_5 mostly populated",
]


def expand_template(
    template: str, columns: list[str] = WAREHOUSE_NAMES, separator: str = ", "
) -> str:
    return separator.join(template.replace("@", column) for column in columns)


def rounded(expr: str, scale: int) -> str:
    return f"(round(({expr}) * 1e{scale}) / 1e{scale} + 0.0)"


def mean(column: str, over: str = "") -> str:
    return f"(CAST(sum(CAST({column} AS DECIMAL(18, 4))) {over} * 10000 AS DOUBLE) / (count({column}) {over} * 1e4))"


def local_time(timestamp_expr: str) -> str:
    return f"timezone('Africa/Cairo', timezone('UTC', {timestamp_expr}))"


def parse_number_sql(expr: str) -> str:
    pattern = r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *"
    cast_expr = f"TRY_CAST(trim({expr}) AS DOUBLE)"
    return f"CASE WHEN regexp_full_match({expr}, '{pattern}') AND isfinite({cast_expr}) THEN {cast_expr} END"


def parse_timestamp_sql(expr: str) -> str:
    pattern = r"^(\d{4}-\d\d-\d\d[T ]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d)?)(Z|[+-]\d\d(:?\d\d)?)?$"
    return f"TRY_CAST(regexp_extract({expr}, '{pattern}', 1) AS TIMESTAMP)"


def parse_date_sql(expr: str) -> str:
    return rf"CASE WHEN regexp_full_match({expr}, '\d{{4}}-\d\d-\d\d') THEN TRY_CAST({expr} AS DATE) END"


LATEST_VERSION_ORDER = expand_template(
    "@ DESC NULLS LAST", ["ingested_at", *WAREHOUSE_NAMES]
)

LOGGED = f"""
logged AS (
    SELECT city_id, observed_at, ingested_at,
           {", ".join(f"CASE WHEN isfinite({source}) THEN {source} END AS {target}" for source, target in COLUMN_RENAMES)}
    FROM raw_readings WHERE city_id IS NOT NULL AND observed_at IS NOT NULL)"""

RAW_FILES = rf"""
filed AS (
    SELECT *, file_name LIKE '%.jsonl' OR file_name LIKE '%.jsonl.gz' AS is_log,
           regexp_replace(file_name, '\.jsonl(\.gz)?$', '') AS stem,
           CASE WHEN is_log THEN {parse_date_sql("stem")} END AS file_date,
           CASE WHEN json_valid(line_text) AND trim(line_text) LIKE '{{%' THEN line_text::JSON END AS doc
    FROM log_lines),
parsed AS (
    SELECT *, doc ->> 'city_id' AS city_id,
           {parse_timestamp_sql("(doc ->> 'observed_at')")} AS observed_at,
           {parse_timestamp_sql("(doc ->> 'ingested_at')")} AS ingested_at,
           {", ".join(parse_number_sql(f"(doc ->> '{source}')") + f" AS {target}" for source, target in COLUMN_RENAMES)},
           CASE WHEN doc IS NULL THEN 'not_object'
                WHEN city_id IS NULL OR (doc ->> 'observed_at') IS NULL THEN 'null_key'
                WHEN observed_at IS NULL OR (ingested_at IS NULL AND (doc ->> 'ingested_at') IS NOT NULL)
                THEN 'bad_time' END AS reason
    FROM filed WHERE is_log),
scanned AS (SELECT city_id, observed_at, ingested_at, {expand_template("@")} FROM parsed WHERE reason IS NULL)"""

_ELEMENT = parse_number_sql("(@[i] ->> '$')")
_SERIES = expand_template(
    "json_extract(doc, '$.hourly.@[*]') AS @", ["time", *FEED_NAMES]
)

RESPONSES = f"""
responses AS (
    SELECT DISTINCT *, CASE WHEN json_valid(body) AND trim(body) LIKE '{{%' THEN body::JSON END AS doc
    FROM payloads WHERE feed IN ('air', 'weather')),
response_hours AS (
    SELECT response_id, city_id, feed, ingested_at, time[i] ->> '$' AS observed_at,
           {expand_template(f"CASE WHEN feed = 'air' THEN {_ELEMENT} END AS @", AIR)},
           {expand_template(f"CASE WHEN feed = 'weather' THEN {_ELEMENT} END AS @", WEATHER)}
    FROM (SELECT *, generate_subscripts(time, 1) AS i
          FROM (SELECT response_id, city_id, feed, ingested_at, {_SERIES} FROM responses))
    WHERE json_type(time[i]) = 'VARCHAR'
    QUALIFY i = max(i) OVER (PARTITION BY response_id, time[i] ->> '$')),
chosen AS (
    SELECT city_id, ingested_at, min(response_id) FILTER (feed = 'air') AS air_id,
           min(response_id) FILTER (feed = 'weather') AS weather_id
    FROM responses WHERE doc IS NOT NULL GROUP BY ALL),
ingested AS (
    SELECT a.city_id, a.observed_at, a.ingested_at, {expand_template("a.@", AIR)}, {expand_template("w.@", WEATHER)}
    FROM chosen JOIN response_hours a ON a.response_id = air_id
    LEFT JOIN response_hours w ON w.response_id = weather_id AND w.observed_at = a.observed_at
    WHERE weather_id IS NOT NULL),
landed AS (
    SELECT city_id, {parse_timestamp_sql("i.observed_at")} AS hour, {parse_timestamp_sql("i.ingested_at")} AS stamp, {expand_template("@", FEED_NAMES)}
    FROM ingested i WHERE hour IS NOT NULL AND stamp IS NOT NULL)"""

WAREHOUSE = f"""
stg_readings AS (
    SELECT DISTINCT ON (city_id, observed_at) * FROM readings ORDER BY city_id, observed_at, {LATEST_VERSION_ORDER}),
dim_city AS (
    SELECT city_id, name AS city_name, governorate, lat AS latitude, lon AS longitude, population,
           CASE WHEN aqi_grid <> '' THEN aqi_grid ELSE city_id END AS aqi_grid,
           CASE WHEN population >= 4000000 THEN 'mega' WHEN population >= 1000000 THEN 'large'
                ELSE 'mid' END AS size_band
    FROM registry),
dim_date AS (
    SELECT date_key, year(date_key) AS year, month(date_key) AS month, day(date_key) AS day,
           left(date_key::VARCHAR, 7) AS year_month, dayname(date_key) AS day_name,
           dayname(date_key) IN ('Friday', 'Saturday') AS is_weekend
    FROM (SELECT unnest(generate_series(min(observed_at)::DATE, max(observed_at)::DATE, INTERVAL 1 DAY))::DATE
                 AS date_key
          FROM readings)),
fact_hourly AS (
    SELECT city_id, observed_at, observed_at::DATE AS date_key, hour(observed_at) AS hour_of_day,
           hour({local_time("observed_at")}) AS hour_of_day_local, {expand_template("@")},
           {CATEGORIES}[1 + {expand_template("(us_aqi > @)::INT", ["50", "100", "150", "200", "300"], " + ")}] AS aqi_category,
           pm2_5 > 15 AS exceeds_who_pm25, ingested_at
    FROM stg_readings SEMI JOIN dim_city USING (city_id)),
placed AS (SELECT * FROM fact_hourly JOIN dim_city USING (city_id)),
observed AS (SELECT * FROM placed WHERE observed_at <= {NOW}),
mart_daily_city AS (
    SELECT city_id, city_name, governorate, aqi_grid, date_key, count(*) AS hours_observed,
           {rounded(mean("pm2_5"), 2)} AS avg_pm2_5, {rounded("max(pm2_5)", 2)} AS max_pm2_5,
           {rounded(mean("pm10"), 2)} AS avg_pm10,
           {rounded(mean("us_aqi"), 1)} AS avg_us_aqi, {rounded("max(us_aqi)", 1)} AS max_us_aqi,
           {rounded(mean("temperature_c"), 1)} AS avg_temp_c, {rounded(mean("wind_speed_kmh"), 1)} AS avg_wind_kmh,
           count(*) FILTER (pm2_5 > 15) AS hours_above_who
    FROM observed GROUP BY ALL),
mart_latest_city AS (
    SELECT DISTINCT ON (city_id) city_id, city_name, governorate, aqi_grid, latitude, longitude, observed_at,
           pm2_5, pm10, us_aqi, aqi_category, temperature_c, humidity_pct, wind_speed_kmh
    FROM observed ORDER BY city_id, observed_at DESC),
mart_hourly_profile AS (
    SELECT city_name, aqi_grid, hour_of_day_local, {rounded(mean("pm2_5"), 2)} AS avg_pm2_5,
           {rounded(mean("us_aqi"), 1)} AS avg_us_aqi, count(*) AS sample_size
    FROM observed GROUP BY ALL),
mart_health AS (
    SELECT count(*) AS fact_rows, count(DISTINCT city_id) AS cities, min(observed_at) AS earliest_observation,
           max(observed_at) AS latest_observation, max(ingested_at) AS last_ingest_at, {NOW} AS built_at
    FROM fact_hourly),
trend AS (SELECT * FROM mart_daily_city WHERE date_key > {NOW}::DATE - 14),
twins AS (
    SELECT a.city_id AS city_a, b.city_id AS city_b, a.aqi_grid AS cell_a, b.aqi_grid AS cell_b,
           count(*) AS shared_hours
    FROM placed a JOIN placed b ON a.observed_at = b.observed_at AND a.city_id < b.city_id AND a.aqi_grid <> b.aqi_grid
    GROUP BY ALL HAVING bool_and((a.pm2_5, a.us_aqi) IS NOT DISTINCT FROM (b.pm2_5, b.us_aqi))),
check_values AS (
    SELECT [
        (count(*) = 0)::BIGINT,
        count(*) FILTER (city_id IS NULL OR observed_at IS NULL),
        (SELECT count(*) FILTER (n > 1) FROM (SELECT count(*) AS n FROM fact_hourly GROUP BY city_id, observed_at)),
        (SELECT count(*) FROM fact_hourly ANTI JOIN dim_city USING (city_id)),
        count(*) FILTER (pm2_5 NOT BETWEEN 0 AND 2000),
        count(*) FILTER (temperature_c NOT BETWEEN -20 AND 60),
        (SELECT count(*) FILTER (observed_at > {NOW}) FROM mart_latest_city),
        (SELECT count(*) FILTER (date_key > {NOW}::DATE) FROM mart_daily_city),
        (count(*) FILTER (ingested_at > {NOW} - INTERVAL 36 HOURS) = 0)::BIGINT,
        (count(DISTINCT city_id) FILTER (observed_at > {NOW} - INTERVAL 48 HOURS) < 6)::BIGINT,
        (SELECT count(*) FROM twins),
        (5 * count(pm2_5) <= 4 * count(*))::BIGINT] AS found
    FROM fact_hourly),
checks AS (
    SELECT *, value = 0 AS passed, CASE WHEN check_no <= 9 THEN 'error' ELSE 'warn' END AS severity
    FROM (SELECT generate_subscripts(found, 1) AS check_no, unnest(found) AS value,
                 unnest({CHECK_NAMES}) AS name
          FROM check_values)),
verdict AS (SELECT bool_and(passed OR severity = 'warn') AS published FROM checks)"""


def statement(
    query: str,
    readings: str = "FROM logged",
    payloads: str = "FROM feed_payloads",
    registry: str = "FROM city_registry",
) -> str:
    """Build a SQL statement that runs ``query`` with all shared CTEs defined over the given sources."""
    return f"""
WITH payloads AS ({payloads}), registry AS ({registry}), {LOGGED}, {RAW_FILES}, {RESPONSES},
readings AS ({readings}), {WAREHOUSE}
SELECT * FROM ({query})"""
