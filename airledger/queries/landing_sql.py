"""DuckDB statements for the queries on feed responses and the raw folder."""

from airledger.queries.common_sql import FEED_NAMES, expand_template, statement

PAYLOAD_TO_ROWS = statement("FROM response_hours")

INGEST_BATCH = statement("FROM ingested")

_FEED_STATE = """CASE WHEN count(doc) FILTER (feed = '@') > 0 THEN 'ok'
                      WHEN count(*) FILTER (feed = '@') > 0 THEN 'failed' ELSE 'absent' END AS @_state"""

INGEST_FAILURES = statement(
    f"""
    SELECT city_id, ingested_at, {expand_template(_FEED_STATE, ["air", "weather"])}, count(DISTINCT response_id) AS attempts
    FROM responses GROUP BY city_id, ingested_at HAVING air_state <> 'ok' OR weather_state <> 'ok'"""
)

PARTITIONED_APPEND = """
    SELECT observed_at::DATE AS obs_date, count(*) FILTER (ingested_at < TIMESTAMP '2025-11-04') AS rows_first,
           count(*) AS rows_total, count(*) FILTER (isfinite(pm2_5)) AS pm2_5_values
    FROM raw_readings WHERE observed_at IS NOT NULL GROUP BY ALL"""

RAW_SCAN = statement("FROM scanned")

RAW_QUARANTINE = statement(
    "SELECT line_no, file_name, line_text, reason FROM parsed WHERE reason IS NOT NULL AND trim(line_text, ' ') <> ''"
)

COMPACT_LATE_MERGE = statement("""
    SELECT stem || '.jsonl.gz' AS file_name,
           row_number() OVER (PARTITION BY stem ORDER BY filed.file_name DESC, line_no) AS line_pos, line_text
    FROM filed WHERE file_date < DATE '2025-11-07'
    QUALIFY count(DISTINCT filed.file_name) OVER (PARTITION BY stem) = 2""")

RAW_DAY_LOOKUP = statement(
    "FROM stg_readings",
    f"""SELECT city_id, observed_at, ingested_at, {expand_template("@")} FROM parsed
        WHERE reason IS NULL AND stem = '2025-11-02' AND observed_at::DATE = DATE '2025-11-02'""",
)

RAW_PARTITION_AUDIT = statement("""
    SELECT file_name, file_date, count(*) AS line_count, count(*) FILTER (reason IS NULL) AS readings,
           count(DISTINCT (city_id, observed_at)) FILTER (reason IS NULL) AS city_hours,
           CASE WHEN file_date IS NOT NULL
                THEN count(*) FILTER (reason IS NULL AND observed_at::DATE <> file_date) END AS misfiled
    FROM parsed GROUP BY file_name, file_date""")

RAW_SCHEMA_DRIFT = statement(f"""
    SELECT field_name, json_kind, count(*) AS line_count, min(file_name) AS first_file, max(file_name) AS last_file,
           field_name IN ('city_id', 'observed_at', 'ingested_at', {expand_template("'@'", FEED_NAMES)}) AS expected
    FROM (SELECT file_name, f.key AS field_name,
                 CASE WHEN f.type = 'VARCHAR' THEN 'string'
                      WHEN f.type IN ('BOOLEAN', 'ARRAY', 'OBJECT', 'NULL') THEN lower(f.type)
                      ELSE 'number' END AS json_kind
          FROM filed, json_each(doc) f WHERE is_log
          QUALIFY f.id = max(f.id) OVER (PARTITION BY line_no, f.key))
    GROUP BY field_name, json_kind""")
