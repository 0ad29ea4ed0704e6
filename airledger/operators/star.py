"""The star schema: the city and date dimensions and the hourly fact table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, get, lit, weekday

from airledger.functions.categories import aqi_category, measurement_cell, size_band
from airledger.functions.temporal import local_hour, year_month
from airledger.operators.staging import get_measure_columns
from airledger.settings import Settings

# Indexed by Spark's weekday(). Formatting the date instead would depend on the session time zone.
DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def build_city_dimension(registry: DataFrame) -> DataFrame:
    """Build one row per registered city. Cities with the same ``aqi_grid`` share an air quality measurement."""
    return registry.select(
        "city_id",
        expr("name AS city_name"),
        "governorate",
        expr("lat AS latitude"),
        expr("lon AS longitude"),
        "population",
        measurement_cell().alias("aqi_grid"),
        size_band().alias("size_band"),
    )


def date_dimension(readings: DataFrame, settings: Settings) -> DataFrame:
    """Build one row per UTC date from the first reading to the last, including dates without readings."""
    date_bounds = readings.selectExpr(
        "cast(min(observed_at) AS date) AS first",
        "cast(max(observed_at) AS date) AS last",
    )
    day_offsets = date_bounds.selectExpr(
        "first", "explode(sequence(0, datediff(last, first))) AS step"
    )
    return with_calendar(
        day_offsets.selectExpr("date_add(first, step) AS date_key"), settings
    )


def with_calendar(rows: DataFrame, settings: Settings) -> DataFrame:
    """Add the calendar attributes of ``date_key``."""
    day_name = get(lit(list(DAY_NAMES)), weekday("date_key"))
    return rows.select(
        "*",
        *(
            expr(f"cast({part}(date_key) AS bigint) AS {part}")
            for part in ("year", "month", "day")
        ),
        year_month("date_key").alias("year_month"),
        day_name.alias("day_name"),
        day_name.isin(*settings.weekend_days).alias("is_weekend"),
    )


def build_hourly_facts(
    staged: DataFrame, cities: DataFrame, settings: Settings
) -> DataFrame:
    """Build facts for registered cities, including forecasts, with time keys, AQI category and exceedance flag."""
    derived_columns = {
        name: column.alias(name)
        for name, column in fact_attributes(staged, settings).items()
    }
    return join_city_dimension(staged, cities).select(
        "city_id",
        "observed_at",
        expr("cast(observed_at AS date) AS date_key"),
        derived_columns.pop("hour_of_day"),
        derived_columns.pop("hour_of_day_local"),
        *get_measure_columns(staged),
        *derived_columns.values(),
        "ingested_at",
    )


def fact_attributes(readings: DataFrame, settings: Settings) -> dict[str, Column]:
    """Return the fact columns derived from ``observed_at`` and the measures present in ``readings``."""
    attributes = {
        "hour_of_day": expr("cast(hour(observed_at) AS bigint)"),
        "hour_of_day_local": local_hour("observed_at", settings.local_zone),
    }
    if "us_aqi" in readings.columns:
        attributes["aqi_category"] = aqi_category()
    if "pm2_5" in readings.columns:
        attributes["exceeds_who_pm25"] = expr(f"pm2_5 > {settings.pm2_5_guideline}D")
    return attributes


def join_city_dimension(
    rows: DataFrame, cities: DataFrame, *attributes: str
) -> DataFrame:
    """Keep the rows of registered cities and add the named dimension attributes.

    The registry grows with the network, so there is no broadcast hint: Spark broadcasts it while it is
    under the size threshold, and otherwise shuffles and splits skewed partitions. An inner join is used
    even without attributes, so that duplicate registry IDs show up in the grain check.
    """
    return rows.join(cities.select("city_id", *attributes), "city_id")
