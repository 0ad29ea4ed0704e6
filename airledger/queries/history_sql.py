"""DuckDB reference SQL for the gap and version history queries."""

from airledger.queries.common_sql import (
    LATEST_VERSION_ORDER,
    NOW,
    COLUMN_RENAMES,
    expand_template,
    statement,
)

_VERSIONS = f"""(
    SELECT DISTINCT ON (city_id, observed_at, ingested_at) * FROM logged WHERE ingested_at IS NOT NULL
    ORDER BY city_id, observed_at, {LATEST_VERSION_ORDER})"""
_IN_ORDER = "WINDOW w AS (PARTITION BY city_id, observed_at ORDER BY ingested_at)"

COVERAGE_GAPS = statement("""
    SELECT *, ceil(epoch(first_after - last_before) / 3600)::BIGINT - 1 AS missing_hours
    FROM (SELECT city_id, lag(observed_at) OVER (PARTITION BY city_id ORDER BY observed_at) AS last_before,
                 observed_at AS first_after
          FROM observed)
    WHERE first_after > last_before + INTERVAL 1 HOUR""")

BACKFILL_PLAN = statement(f"""
    WITH expected AS (
        SELECT city_id, unnest(generate_series(TIMESTAMP '2025-10-11', {NOW}, INTERVAL 1 HOUR)) AS observed_at
        FROM registry),
    seen AS (
        SELECT city_id, observed_at, bool_or((ingested_at >= observed_at) IS TRUE) AS confirmed
        FROM logged GROUP BY ALL)
    SELECT city_id, count(*) FILTER (confirmed IS NULL) AS missing_hours,
           count(*) FILTER (NOT confirmed) AS unconfirmed_hours,
           min(observed_at) FILTER (confirmed IS NOT TRUE) AS first_bad_hour,
           coalesce({NOW}::DATE - first_bad_hour::DATE, 0) AS past_days, past_days > 2 AS needs_backfill
    FROM expected LEFT JOIN seen USING (city_id, observed_at) GROUP BY city_id""")

GAP_FILL = statement("""
    WITH known AS (FROM observed WHERE pm2_5 IS NOT NULL AND observed_at = date_trunc('hour', observed_at)),
    clock AS (
        SELECT city_id, unnest(generate_series(min(observed_at), max(observed_at), INTERVAL 1 HOUR)) AS hour
        FROM known GROUP BY city_id),
    framed AS (
        SELECT clock.*, a.pm2_5 AS earlier, b.pm2_5 AS later, date_diff('hour', a.observed_at, hour) AS gone,
               date_diff('hour', a.observed_at, b.observed_at) AS span
        FROM clock ASOF JOIN known a ON a.city_id = clock.city_id AND hour >= a.observed_at
                   ASOF JOIN known b ON b.city_id = clock.city_id AND hour <= b.observed_at)
    SELECT city_id, hour AS observed_at,
           CASE WHEN span = 0 THEN earlier WHEN span <= 6 THEN earlier + (later - earlier) * gone / span END AS pm2_5,
           CASE WHEN span = 0 THEN 'measured' WHEN span <= 6 THEN 'interpolated' ELSE 'missing' END AS origin
    FROM framed""")

READING_HISTORY = statement(f"""
    SELECT city_id, observed_at, row_number() OVER w AS state_no, ingested_at AS valid_from,
           lead(ingested_at) OVER w AS valid_to, {expand_template("@")}
    FROM (SELECT * FROM {_VERSIONS} WINDOW v AS (PARTITION BY city_id, observed_at ORDER BY ingested_at)
          QUALIFY row_number() OVER v = 1 OR {expand_template("@ IS DISTINCT FROM lag(@) OVER v", separator=" OR ")})
    {_IN_ORDER}""")

_STEPS = " UNION ALL ".join(
    f"""(SELECT '{feed_name}' AS measure_name, ingested_at::DATE - observed_at::DATE AS age_days, {column} AS later,
                lag({column}) OVER w AS earlier
         FROM versions {_IN_ORDER} QUALIFY row_number() OVER w > 1)"""
    for feed_name, column in COLUMN_RENAMES
)

REVISION_SUMMARY = statement(f"""
    WITH versions AS {_VERSIONS}
    SELECT measure_name, age_days, count(*) AS pairs, count(*) FILTER (earlier <> later) AS changed,
           count(earlier) FILTER (later IS NULL) AS lost, count(later) FILTER (earlier IS NULL) AS gained,
           avg(abs(later - earlier)) FILTER (earlier <> later) AS mean_abs_change
    FROM ({_STEPS}) GROUP BY ALL""")

FORECAST_ERROR = statement(f"""
    SELECT city_id, lead_hours, count(*) AS pairs, avg(miss) AS bias, avg(abs(miss)) AS mae,
           sqrt(avg(miss * miss)) AS rmse
    FROM (SELECT city_id, ceil(epoch(observed_at - f.ingested_at) / 3600)::BIGINT AS lead_hours,
                 f.pm2_5 - a.pm2_5 AS miss
          FROM {_VERSIONS} f JOIN stg_readings a USING (city_id, observed_at)
          WHERE observed_at <= {NOW} AND f.ingested_at < observed_at AND a.ingested_at >= observed_at
            AND f.pm2_5 BETWEEN 0 AND 2000 AND a.pm2_5 BETWEEN 0 AND 2000)
    GROUP BY ALL""")

LATEST_AS_KNOWN = statement(
    f"""
    SELECT refresh_at, city_id, observed_at, ingested_at, pm2_5, us_aqi, ingested_at < observed_at AS was_forecast
    FROM generate_series(TIMESTAMP '2025-09-28', {NOW}, INTERVAL 6 HOURS) schedule(refresh_at)
    JOIN logged ON observed_at <= refresh_at AND ingested_at <= refresh_at SEMI JOIN registry USING (city_id)
    QUALIFY row_number() OVER (PARTITION BY refresh_at, city_id ORDER BY observed_at DESC, {LATEST_VERSION_ORDER}) = 1"""
)
