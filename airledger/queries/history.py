"""Queries for time series gaps and the version history of readings."""

from pyspark.sql import DataFrame, SparkSession

from airledger.operators import gaps, versions
from airledger.queries.snapshot import FIRST_REFRESH, Snapshot


def coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps caused by outages in each city's hourly time series."""
    return gaps.find_coverage_gaps(
        Snapshot(spark, data_dir).observed_facts(through="ingested_at")
    )


def backfill_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the backfill window needed for each city."""
    snapshot = Snapshot(spark, data_dir)
    return gaps.build_backfill_plan(
        snapshot.readings(through="ingested_at"), snapshot.cities, snapshot.settings
    )


def gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a regular hourly PM2.5 series for each city, interpolating short gaps."""
    return gaps.fill_gaps(Snapshot(spark, data_dir).observed_facts(through="pm2_5"))


def reading_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change history of each reading with validity intervals (SCD Type 2)."""
    return versions.reading_history(Snapshot(spark, data_dir).readings())


def revision_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise how often re-ingestion changes a value, by measure and days since observation."""
    return versions.revision_summary(Snapshot(spark, data_dir).readings())


def forecast_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the stored PM2.5 forecasts per city and lead time."""
    snapshot = Snapshot(spark, data_dir)
    return versions.forecast_error(
        snapshot.readings(through="pm2_5"), snapshot.settings
    )


def latest_as_known(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's latest reading as of every past refresh, using only data ingested by then."""
    snapshot = Snapshot(spark, data_dir)
    readings = snapshot.readings(through="us_aqi")
    return versions.get_latest_per_refresh(
        readings, snapshot.cities, snapshot.time(FIRST_REFRESH), snapshot.settings
    )
