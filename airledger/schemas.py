"""Measure names and input table schemas."""

# The hourly variables of each feed, using the source field names.
AIR_MEASURES = (
    "pm2_5",
    "pm10",
    "carbon_monoxide",
    "nitrogen_dioxide",
    "sulphur_dioxide",
    "ozone",
    "us_aqi",
)
WEATHER_MEASURES = ("temperature_2m", "relative_humidity_2m", "wind_speed_10m")
FEEDS = {"air": AIR_MEASURES, "weather": WEATHER_MEASURES}
FEED_MEASURES = AIR_MEASURES + WEATHER_MEASURES

# The same ten measures, using the warehouse column names.
MEASURES = AIR_MEASURES + ("temperature_c", "humidity_pct", "wind_speed_kmh")
WAREHOUSE_NAME = dict(zip(FEED_MEASURES, MEASURES))

READING_KEY = ("city_id", "observed_at")
VERSION_KEY = (*READING_KEY, "ingested_at")
RAW_FIELDS = VERSION_KEY + FEED_MEASURES
READING_COLUMNS = VERSION_KEY + MEASURES

RAW_READINGS = (
    "city_id string, observed_at timestamp_ntz, ingested_at timestamp_ntz, "
    + ", ".join(f"{measure} double" for measure in FEED_MEASURES)
)
LOG_LINES = "line_no bigint, file_name string, line_text string"
FEED_PAYLOADS = "response_id bigint, city_id string, feed string, ingested_at string, past_days int, body string"
CITY_REGISTRY = "city_id string, name string, governorate string, lat double, lon double, population bigint, aqi_grid string"
REGISTRY_EDITS = (
    f"edit_id bigint, edited_at timestamp_ntz, edit_kind string, {CITY_REGISTRY}"
)
CHECK_RULES = (
    "rule_id bigint, rule_name string, measure_name string, rule_kind string, low_bound double, "
    "high_bound double, expect_zero boolean, severity string, note string"
)

INPUT_TABLES = {
    "raw_readings": RAW_READINGS,
    "earlier_readings": RAW_READINGS,
    "log_lines": LOG_LINES,
    "feed_payloads": FEED_PAYLOADS,
    "city_registry": CITY_REGISTRY,
    "registry_edits": REGISTRY_EDITS,
    "check_rules": CHECK_RULES,
}
