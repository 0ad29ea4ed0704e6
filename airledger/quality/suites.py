"""Built-in data quality checks for the warehouse."""

from airledger.functions.categories import AQI_CATEGORIES
from airledger.functions.temporal import timestamp_literal_sql
from airledger.operators.twins import count_identical_pairs
from airledger.quality import probes
from airledger.quality.checks import WARN, Check
from airledger.schemas import READING_KEY
from airledger.settings import Settings

FACTS = "fact_hourly"


def gate_checks(settings: Settings) -> list[Check]:
    """Return the twelve quality gate checks. Downstream consumers depend on their published names and order."""
    return [
        Check(
            "fact table is not empty",
            probes.is_empty(FACTS),
            note="No reading of a registered city reached the warehouse.",
        ),
        Check(
            "no null keys",
            probes.null_keys(FACTS, READING_KEY),
            note="A fact without its city or hour cannot be joined or updated.",
        ),
        Check(
            "grain is unique",
            probes.repeated_keys(FACTS, READING_KEY),
            note="A repeated city-hour gets extra weight in the marts. Look for an id that is registered twice.",
        ),
        Check(
            "referential integrity",
            probes.orphan_rows(FACTS, "dim_city", "city_id"),
            note="Facts whose city is missing from dim_city drop out of every join.",
        ),
        Check(
            "pm2_5 within plausible range",
            probes.outside_range(FACTS, "pm2_5", settings.pm2_5_range),
            note="Values outside {:g} to {:g} µg/m³ are sentinels or in another unit.".format(
                *settings.pm2_5_range
            ),
        ),
        Check(
            "temperature within plausible range",
            probes.outside_range(FACTS, "temperature_c", settings.temperature_range),
            note="Values outside {:g} to {:g} °C are sentinels or in another unit.".format(
                *settings.temperature_range
            ),
        ),
        Check(
            "latest readings are observations, not forecasts",
            probes.count_violations(
                "mart_latest_city",
                f"observed_at > {timestamp_literal_sql(settings.as_of)}",
            ),
            note="An hour that is still to come must not be shown as a city's current air.",
        ),
        Check(
            "daily averages exclude forecast hours",
            probes.count_violations(
                "mart_daily_city", f"date_key > DATE '{settings.today}'"
            ),
            note="The daily mart must end today.",
        ),
        Check(
            "data is fresh",
            probes.is_stale(
                FACTS, "ingested_at", settings.hours_ago(settings.fresh_hours)
            ),
            note=f"Something must have been ingested within the last {settings.fresh_hours} hours.",
        ),
        Check(
            "all cities reporting",
            probes.too_few_reporting(
                FACTS,
                settings.hours_ago(settings.reporting_hours),
                settings.min_reporting_cities,
            ),
            WARN,
            f"At least {settings.min_reporting_cities} cities should have a reading from the last "
            f"{settings.reporting_hours} hours.",
        ),
        Check(
            "no undeclared duplicate grid cells",
            lambda tables: count_identical_pairs(tables[FACTS], tables["dim_city"]),
            WARN,
            "Cities that never differ probably lie in one cell. Until the registry says so, it counts twice.",
        ),
        Check(
            "pm2_5 mostly populated",
            probes.too_many_nulls(FACTS, "pm2_5", settings.max_null_share),
            WARN,
            f"Under {settings.max_null_share:.0%} of the facts should lack a PM2.5 value.",
        ),
    ]


def model_assertions() -> list[Check]:
    """Return regression checks to run after changing a model. They assume healthy source data."""
    return [
        Check(
            "accepted_categories",
            probes.unaccepted_values(FACTS, "aqi_category", AQI_CATEGORIES),
        ),
        Check(
            "local_hours",
            probes.range_not_covered("mart_hourly_profile", "hour_of_day_local", 0, 23),
        ),
        Check("cities_present", probes.unused_keys("dim_city", FACTS, "city_id")),
        Check("cells_filled", probes.null_keys("dim_city", ["aqi_grid"])),
        Check(
            "marts_filled",
            probes.empty_tables(
                "mart_daily_city", "mart_latest_city", "mart_hourly_profile"
            ),
        ),
    ]
