"""Warehouse table queries over the historical readings log, and incremental updates that avoid a full rebuild."""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from airledger.functions.temporal import timestamp_literal
from airledger.operators import marts, star
from airledger.operators.compare import with_change_type
from airledger.operators.staging import latest_versions
from airledger.plans.incremental import CITY_DAY, DailyMart, FactTable
from airledger.plans.warehouse import register_sql_views
from airledger.queries.snapshot import Snapshot
from airledger.schemas import READING_KEY

# Session config key for the ``warehouse_sql`` statement, followed by the example used when it is unset.
STATEMENT = "spark.airledger.statement"
EXAMPLE_MODELS = {"mart_monthly_city": """
        SELECT m.city_id, d.year_month, count(*) AS days, sum(m.hours_observed) AS hours_observed,
               sum(m.hours_above_who) AS hours_above_who, max(m.max_us_aqi) AS max_us_aqi
        FROM mart_daily_city m JOIN dim_date d USING (date_key)
        GROUP BY m.city_id, d.year_month"""}
EXAMPLE_STATEMENT = """
    SELECT c.governorate, c.size_band, m.year_month, count(*) AS cities,
           cast(sum(m.hours_observed) AS bigint) AS hours_observed,
           cast(sum(m.hours_above_who) AS bigint) AS hours_above_who, max(m.max_us_aqi) AS max_us_aqi
    FROM mart_monthly_city m JOIN dim_city c USING (city_id)
    GROUP BY c.governorate, c.size_band, m.year_month"""


def stg_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently ingested reading for each city and hour."""
    return latest_versions(Snapshot(spark, data_dir).readings())


def dim_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registered cities with their measurement grid cell and size band."""
    return Snapshot(spark, data_dir).cities


def dim_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a contiguous date dimension covering the date range of the readings."""
    snapshot = Snapshot(spark, data_dir)
    return star.date_dimension(
        snapshot.readings(through="ingested_at"), snapshot.settings
    )


def fact_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per registered city and hour, with time keys, AQI category and guideline flag."""
    return Snapshot(spark, data_dir).facts()


def star_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join observed facts to the city and date dimensions, for tools that need a denormalized table."""
    snapshot = Snapshot(spark, data_dir)
    city_facts = star.join_city_dimension(
        snapshot.observed_facts(), snapshot.cities, *snapshot.cities.columns[1:]
    )
    return star.with_calendar(city_facts, snapshot.settings)


def mart_daily_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate hourly observations by city and day."""
    snapshot = Snapshot(spark, data_dir)
    return marts.build_daily_city(snapshot.facts(), snapshot.cities, snapshot.settings)


def mart_latest_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest hourly observation for each city."""
    snapshot = Snapshot(spark, data_dir)
    return marts.build_latest_city(
        snapshot.readings(), snapshot.cities, snapshot.settings
    )


def mart_hourly_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate pollution levels by local hour of day."""
    snapshot = Snapshot(spark, data_dir)
    return marts.build_hourly_profile(
        snapshot.facts(through="us_aqi"), snapshot.cities, snapshot.settings
    )


def mart_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a one-row summary of the warehouse's size, time range and freshness."""
    snapshot = Snapshot(spark, data_dir)
    return marts.health(snapshot.facts(through="ingested_at"), snapshot.settings)


def fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert recent batches, newest first, into a baseline fact table and return each fact with its merge action."""
    snapshot = Snapshot(spark, data_dir)
    readings = snapshot.readings()
    facts = FactTable(snapshot.workspace("facts"), snapshot.settings.city_buckets)
    ingested_at = col("ingested_at")
    baseline_cutoff, yesterday = (
        timestamp_literal(snapshot.settings.midnight(days_ago)) for days_ago in (2, 1)
    )

    facts.merge(
        readings.filter(ingested_at.isNull() | (ingested_at < baseline_cutoff)),
        snapshot.cities,
        snapshot.settings,
    )
    baseline = facts.table.read()
    for batch_filter in (
        ingested_at >= yesterday,
        (ingested_at >= baseline_cutoff) & (ingested_at < yesterday),
    ):
        facts.merge(readings.filter(batch_filter), snapshot.cities, snapshot.settings)
    return with_change_type(
        facts.table.read(), baseline, READING_KEY, "merge_action", same="kept"
    )


def daily_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh the daily mart from its state 24 hours ago and label each city-day's change type."""
    snapshot = Snapshot(spark, data_dir)
    readings = snapshot.readings()
    mart = DailyMart(snapshot.workspace("daily"), snapshot.settings.city_buckets)
    baseline_settings = replace(
        snapshot.settings, as_of=snapshot.settings.hours_ago(24)
    )
    is_new = coalesce(
        col("ingested_at") > timestamp_literal(baseline_settings.as_of), lit(False)
    )

    mart.refresh(readings.filter(~is_new), snapshot.cities, baseline_settings)
    baseline = mart.table.read()
    mart.refresh(readings.filter(is_new), snapshot.cities, snapshot.settings)
    return with_change_type(
        mart.table.read(), baseline, CITY_DAY, "change_kind", same="unchanged"
    )


def warehouse_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the SQL in ``spark.airledger.statement`` against the eight warehouse tables.

    Defaults to an example query that uses an additional model.
    """
    register_sql_views(Snapshot(spark, data_dir).warehouse(), EXAMPLE_MODELS)
    return spark.sql(spark.conf.get(STATEMENT, EXAMPLE_STATEMENT))
