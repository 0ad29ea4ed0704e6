"""DuckDB statements for the warehouse tables and their incremental updates."""

from airledger.queries.common_sql import statement
from airledger.queries.warehouse import EXAMPLE_MODELS, EXAMPLE_STATEMENT

STG_READINGS = statement("FROM stg_readings")
DIM_CITY = statement("FROM dim_city")
DIM_DATE = statement("FROM dim_date")
FACT_HOURLY = statement("FROM fact_hourly")
STAR_JOIN = statement("FROM observed JOIN dim_date USING (date_key)")
MART_DAILY_CITY = statement("FROM mart_daily_city")
MART_LATEST_CITY = statement("FROM mart_latest_city")
MART_HOURLY_PROFILE = statement("FROM mart_hourly_profile")
MART_HEALTH = statement("FROM mart_health")

FACT_UPSERT = statement("""
    SELECT f.*, CASE WHEN stored.city_id IS NULL THEN 'inserted'
                     WHEN f.ingested_at >= TIMESTAMP '2025-11-08' THEN 'updated' ELSE 'kept' END AS merge_action
    FROM fact_hourly f
    LEFT JOIN (SELECT DISTINCT city_id, observed_at FROM logged
               WHERE ingested_at IS NULL OR ingested_at < TIMESTAMP '2025-11-08') stored
        ON stored.city_id = f.city_id AND stored.observed_at = f.observed_at""")

_YESTERDAYS_MART = statement(
    "FROM mart_daily_city",
    "FROM logged WHERE greatest(observed_at, coalesce(ingested_at, observed_at)) <= TIMESTAMP '2025-11-09 13:00:00'",
)

DAILY_MART_REFRESH = statement(
    f"""
    SELECT today.*, CASE WHEN earlier.city_id IS NULL THEN 'inserted'
                         WHEN today IS DISTINCT FROM earlier THEN 'updated' ELSE 'unchanged' END AS change_kind
    FROM mart_daily_city today
    LEFT JOIN ({_YESTERDAYS_MART}) earlier ON earlier.city_id = today.city_id AND earlier.date_key = today.date_key"""
)

WAREHOUSE_SQL = statement(
    f"WITH mart_monthly_city AS ({EXAMPLE_MODELS['mart_monthly_city']}) {EXAMPLE_STATEMENT}"
)
