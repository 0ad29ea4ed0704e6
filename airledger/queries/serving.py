"""Serving-layer queries for the published exports and dashboard metrics."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from airledger.operators import dashboard, marts
from airledger.operators.staging import filter_observed
from airledger.operators.star import join_city_dimension
from airledger.plans.publishing import Publication, csv_exports, json_exports
from airledger.plans.warehouse import keep_facts_and_marts
from airledger.quality.checks import evaluate
from airledger.quality.suites import gate_checks
from airledger.queries.snapshot import Snapshot
from airledger.scaling.ranking import with_global_row_number
from airledger.session import run_concurrently
from airledger.sources.exports import CSV, JSON
from airledger.sources.scratch import materialize


def export_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four marts as sorted CSV and read back the daily export with row positions."""
    snapshot = Snapshot(spark, data_dir)
    publication = Publication(snapshot.workspace("published"))
    publication.publish(
        csv_exports(snapshot.warehouse(keep_facts_and_marts)), snapshot.settings
    )
    return publication.read(CSV, "mart_daily_city", in_order=True)


def export_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the five dashboard sections as JSON and read back the PM2.5 records from three of them, in order."""
    snapshot = Snapshot(spark, data_dir)
    tables = snapshot.warehouse(keep_facts_and_marts)
    publication = Publication(snapshot.workspace("published"))
    report = evaluate(tables, gate_checks(snapshot.settings))
    publication.publish(
        json_exports(tables, report, snapshot.settings), snapshot.settings
    )

    def read_section(section: str, time_column: str, value_column: str) -> DataFrame:
        return publication.read(JSON, section, in_order=True).selectExpr(
            f"'{section}' AS section",
            "sort_pos",
            "city_name",
            "aqi_grid",
            f"replace(cast({time_column} AS string), ' ', 'T') AS time_label",
            f"{value_column} AS pm2_5",
        )

    sections = [
        ("latest", "observed_at", "pm2_5"),
        ("daily", "date_key", "avg_pm2_5"),
        ("profile", "hour_of_day_local", "avg_pm2_5"),
    ]
    return reduce(
        DataFrame.union,
        run_concurrently(
            spark, [partial(read_section, *section) for section in sections]
        ),
    )


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's daily means for the last fourteen dates, in export order."""
    snapshot = Snapshot(spark, data_dir)
    daily_mart = marts.build_daily_city(
        snapshot.facts(through="us_aqi"), snapshot.cities, snapshot.settings
    )
    return dashboard.trend_feed(daily_mart, snapshot.settings)


def profile_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's mean PM2.5 by local hour, in export order."""
    snapshot = Snapshot(spark, data_dir)
    profile_mart = marts.build_hourly_profile(
        snapshot.facts(through="pm2_5"), snapshot.cities, snapshot.settings
    )
    return with_global_row_number(
        dashboard.profile_points(profile_mart), dashboard.profile_order()
    )


def latest_worst_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the latest readings by descending AQI, flagging cities that share a grid cell."""
    snapshot = Snapshot(spark, data_dir)
    return dashboard.current_readings(
        marts.build_latest_city(snapshot.readings(), snapshot.cities, snapshot.settings)
    )


def headline_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return fact and city counts, the city with the highest current AQI, and the mean AQI over distinct grid cells."""
    snapshot = Snapshot(spark, data_dir)
    latest_mart = marts.build_latest_city(
        snapshot.readings(), snapshot.cities, snapshot.settings
    )
    return dashboard.headline_figures(
        latest_mart,
        marts.health(snapshot.facts(through="ingested_at"), snapshot.settings),
    )


def cell_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each grid cell's label, series index and colour slot."""
    return dashboard.with_series_index(_labels(Snapshot(spark, data_dir)))


def cell_trend_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one dense fourteen-day series per grid cell, with the guideline value."""
    snapshot = Snapshot(spark, data_dir)
    daily_mart = marts.build_daily_city(
        snapshot.facts(through="us_aqi"), snapshot.cities, snapshot.settings
    )
    return dashboard.trend_chart_series(
        materialize(dashboard.recent_daily_means(daily_mart, snapshot.settings)),
        _labels(snapshot),
        snapshot.settings,
    )


def cell_profile_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one dense 24-hour profile per grid cell, in local time."""
    snapshot = Snapshot(spark, data_dir)
    profile_mart = marts.build_hourly_profile(
        snapshot.facts(through="pm2_5"), snapshot.cities, snapshot.settings
    )
    return dashboard.profile_chart_series(profile_mart, _labels(snapshot))


def city_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by the mean of their daily PM2.5 means, highest first."""
    snapshot = Snapshot(spark, data_dir)
    return dashboard.city_ranking(
        marts.build_daily_city(
            snapshot.facts(through="pm2_5"), snapshot.cities, snapshot.settings
        )
    )


def _labels(data: Snapshot) -> DataFrame:
    """Build grid cell labels for the cities in the three dashboard feeds.

    These are the cities with at least one observed row, so they can be read from the raw log without staging.
    """
    observed_cities = (
        filter_observed(data.readings(through="ingested_at"), data.settings.as_of)
        .select("city_id")
        .distinct()
    )
    return dashboard.cell_labels(
        dashboard.cell_members(
            join_city_dimension(observed_cities, data.cities, "city_name", "aqi_grid")
        )
    )
