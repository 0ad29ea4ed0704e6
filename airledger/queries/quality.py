"""Data quality checks on the warehouse, and diagnostics for the raw log and the feeds."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from airledger.operators import registry, twins
from airledger.plans.publishing import Publication, csv_exports
from airledger.plans.warehouse import keep_facts
from airledger.quality import feed_faults, log_faults, suites, volume
from airledger.quality.checks import ERROR, WARN, QualityGateError, evaluate
from airledger.quality.rules import evaluate_rules
from airledger.queries.snapshot import Snapshot
from airledger.sources.exports import CSV

log = logging.getLogger(__name__)


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the twelve built-in checks and return their results."""
    snapshot = Snapshot(spark, data_dir)
    return evaluate(
        snapshot.warehouse(keep_facts), suites.gate_checks(snapshot.settings)
    ).to_table(spark)


def quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the marts unless an error-level check fails.

    Return the publish status, the failed checks and the number of daily mart rows exported.
    """
    snapshot = Snapshot(spark, data_dir)
    tables = snapshot.warehouse(keep_facts)
    publication = Publication(snapshot.workspace("published"))
    report = evaluate(tables, suites.gate_checks(snapshot.settings))
    try:
        report.enforce()
        publication.publish(csv_exports(tables), snapshot.settings)
        exported_df = publication.read(CSV, "mart_daily_city")
    except QualityGateError as exc:
        log.error("%s", exc)
        exported_df = tables["mart_daily_city"].limit(0)

    errors, warnings = (
        ",".join(str(result.check_no) for result in report.failed(severity))
        for severity in (ERROR, WARN)
    )
    return exported_df.agg(
        lit(report.ok).alias("published"),
        lit(errors).alias("failed_errors"),
        lit(warnings).alias("failed_warnings"),
        count("*").alias("exported_rows"),
    )


def custom_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the user-defined rules in ``check_rules``."""
    snapshot = Snapshot(spark, data_dir)
    return evaluate_rules(snapshot.facts(), snapshot.table("check_rules"))


def model_assertions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check for valid AQI categories, all 24 local hours, facts and a grid cell for every city, and non-empty marts."""
    report = evaluate(
        Snapshot(spark, data_dir).warehouse(keep_facts), suites.model_assertions()
    )
    return report.to_table(spark).selectExpr(
        "name AS assertion", "value AS violations", "passed"
    )


def raw_key_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw log's null keys, duplicate keys and rows without a registered city, per date."""
    snapshot = Snapshot(spark, data_dir)
    return log_faults.count_key_violations(
        snapshot.table("raw_readings"), snapshot.cities
    )


def unknown_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the unregistered city IDs whose readings are dropped, each with its likely registry match."""
    snapshot = Snapshot(spark, data_dir)
    return registry.find_unknown_cities(
        snapshot.readings(through="ingested_at"), snapshot.cities
    )


def range_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find out-of-range values in the raw log and flag those that reach the fact table."""
    snapshot = Snapshot(spark, data_dir)
    return log_faults.find_range_violations(
        snapshot.readings(through="temperature_c"), snapshot.cities, snapshot.settings
    )


def city_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute freshness, coverage and null rate for each city."""
    snapshot = Snapshot(spark, data_dir)
    return feed_faults.compute_city_health(
        snapshot.facts(through="pm2_5"), snapshot.cities, snapshot.settings
    )


def flatline_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of six or more consecutive hours in which a city's PM2.5 value is constant."""
    return feed_faults.detect_flatlines(
        Snapshot(spark, data_dir).observed_facts(through="pm2_5")
    )


def pm25_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find hourly PM2.5 values that are outliers for their city."""
    return feed_faults.detect_spikes(
        Snapshot(spark, data_dir).observed_facts(through="pm2_5")
    )


def duplicate_series_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city pairs that report identical series without declaring a shared grid cell."""
    snapshot = Snapshot(spark, data_dir)
    return twins.find_identical_pairs(snapshot.facts(through="us_aqi"), snapshot.cities)


def near_twin_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city pairs whose near-duplicate series suggest a shared grid cell."""
    snapshot = Snapshot(spark, data_dir)
    return twins.find_near_duplicates(snapshot.facts(through="pm2_5"), snapshot.cities)


def twin_cell_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose a grid cell for each city based on both declared cells and identical series."""
    snapshot = Snapshot(spark, data_dir)
    return twins.propose_cells(snapshot.facts(through="us_aqi"), snapshot.cities)


def approx_log_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct city-hours ingested per day and over a rolling seven-day window."""
    return volume.estimate_log_overlap(
        Snapshot(spark, data_dir).readings(through="ingested_at")
    )


def heavy_hitter_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cities that account for a large share of the raw log's rows."""
    return volume.find_heavy_hitters(Snapshot(spark, data_dir).table("raw_readings"))
