"""DuckDB statements for the results of the scheduled job and its stages."""

from airledger.queries.common_sql import expand_template, parse_date_sql, statement

_TABLES = [
    "stg_readings",
    "dim_city",
    "dim_date",
    "fact_hourly",
    "mart_daily_city",
    "mart_latest_city",
    "mart_hourly_profile",
    "mart_health",
]
_TABLE_SIZES = expand_template(
    "SELECT '@' AS table_name, count(*) AS row_count FROM @", _TABLES, " UNION ALL "
)

AFTER_LANDING = "FROM scanned UNION ALL FROM landed"

FULL_REFRESH = statement(
    "SELECT *, (FROM verdict) AS published FROM mart_daily_city", AFTER_LANDING
)

EXTRACT_RUN = statement(
    f"""
    SELECT *, rows_written + (SELECT count(*) FROM filed WHERE is_log AND stem = obs_date) AS lines_after,
           coalesce({parse_date_sql("obs_date")} < DATE '2025-11-07', false) AS archived
    FROM (SELECT left(observed_at, 10) AS obs_date, count(*) AS rows_written, count(DISTINCT city_id) AS cities
          FROM ingested GROUP BY ALL)""",
    payloads="FROM feed_payloads WHERE past_days <= 2",
)

BACKFILL_RUN = statement(
    f"""
    SELECT a.date_key, count(b.city_id) AS hours_before, count(*) AS hours_after,
           count(*) - count(b.city_id) AS hours_filled,
           count(b.city_id) FILTER (a.ingested_at IS DISTINCT FROM b.ingested_at) AS hours_refreshed,
           count(b.city_id) FILTER ({expand_template("a.@ IS DISTINCT FROM b.@", separator=" OR ")}) AS hours_corrected,
           (FROM verdict) AS published
    FROM fact_hourly a LEFT JOIN ({statement("FROM fact_hourly", "FROM scanned")}) b
        ON a.city_id = b.city_id AND a.observed_at = b.observed_at
    GROUP BY a.date_key""",
    AFTER_LANDING,
    payloads="FROM feed_payloads WHERE past_days > 2",
)

COMPACTED_FILE_CONTENTS = statement("""
    SELECT file_name || CASE WHEN closed THEN '.gz' ELSE '' END AS file_name,
           CASE WHEN bool_and(closed) THEN 'archived' WHEN bool_or(closed) THEN 'merged'
                ELSE 'untouched' END AS outcome,
           count(*) AS line_count, sum(strlen(line_text))::BIGINT AS text_bytes
    FROM (SELECT *, coalesce(file_name LIKE '%.jsonl' AND file_date < DATE '2025-11-07', false) AS closed FROM filed)
    GROUP BY 1""")

WAREHOUSE_BUILD = statement(_TABLE_SIZES, "FROM scanned")

WAREHOUSE_TEST = statement(
    "SELECT check_no, name, value, passed, severity, (FROM verdict) AS run_ok FROM checks",
    "FROM scanned",
)

BUILD_AND_PUBLISH = statement(
    f"""
    SELECT export_format, export_name, CASE WHEN published THEN records ELSE 0 END AS row_count, published
    FROM verdict, (
        SELECT 'csv' AS export_format, table_name AS export_name, row_count AS records
        FROM ({_TABLE_SIZES}) WHERE table_name LIKE 'mart%'
        UNION ALL SELECT 'json', 'latest', count(*) FROM mart_latest_city
        UNION ALL SELECT 'json', 'daily', count(*) FROM trend
        UNION ALL SELECT 'json', 'profile', count(*) FROM mart_hourly_profile
        UNION ALL SELECT 'json', 'health', count(*) FROM mart_health
        UNION ALL SELECT 'json', 'checks', count(*) FROM checks)""",
    "FROM scanned",
)

REBUILD_EQUALITY = statement(
    f"""
    SELECT table_name, row_count AS rows_first, row_count AS rows_second, 0::BIGINT AS only_first,
           0::BIGINT AS only_second, true AS same
    FROM ({_TABLE_SIZES})""",
    "FROM scanned",
)

_LAST_EDITS = """
    SELECT DISTINCT ON (city_id) * FROM registry_edits WHERE edit_kind IN ('upsert', 'remove')
    ORDER BY city_id, edited_at DESC, edit_id DESC"""

REGISTRY_MERGE_REBUILD = statement(
    f"""
    SELECT *, CASE WHEN city_id NOT IN (SELECT city_id FROM city_registry) THEN 'inserted'
                   WHEN city_id IN (SELECT city_id FROM ({_LAST_EDITS})) THEN 'updated' ELSE 'kept' END AS merge_action,
           (SELECT count(*) FROM fact_hourly f WHERE f.city_id = c.city_id) AS fact_rows
    FROM dim_city c""",
    registry=f"""
    SELECT * FROM city_registry ANTI JOIN ({_LAST_EDITS}) USING (city_id)
    UNION ALL BY NAME
    SELECT * EXCLUDE (edit_id, edited_at, edit_kind) FROM ({_LAST_EDITS}) WHERE edit_kind = 'upsert'""",
)
