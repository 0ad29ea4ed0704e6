"""Model queries. Predictive models are trained on older hours and scored on a holdout of the last few days."""

from pyspark.sql import DataFrame, SparkSession

from airledger.models import anomalies, levels, outlook, repair, rhythms, shifts
from airledger.queries.snapshot import Snapshot

HELD_OUT_DAYS = 6


def pm25_next_day_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each city's day-ahead PM2.5 forecast with the actual value and the previous day's value."""
    snapshot = Snapshot(spark, data_dir)
    holdout_start = snapshot.settings.midnight(HELD_OUT_DAYS)
    return outlook.next_day_forecast(
        snapshot.observed_facts(through="pm2_5"), holdout_start, snapshot.settings
    )


def exceedance_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the probability that a city exceeds the PM2.5 guideline six hours ahead, with the actual outcome."""
    snapshot = Snapshot(spark, data_dir)
    holdout_start = snapshot.settings.midnight(HELD_OUT_DAYS)
    return outlook.exceedance_risk(
        snapshot.observed_facts(through="pm2_5"), holdout_start, snapshot.settings
    )


def pm25_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute PM2.5 from the other measures of the same hour."""
    snapshot = Snapshot(spark, data_dir)
    return repair.impute_pm2_5(
        snapshot.observed_facts(),
        snapshot.settings.midnight(HELD_OUT_DAYS),
        snapshot.settings,
    )


def forecast_correction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply bias correction to the feed's PM2.5 forecasts."""
    snapshot = Snapshot(spark, data_dir)
    holdout_start = snapshot.settings.midnight(HELD_OUT_DAYS)
    return repair.correct_forecasts(
        snapshot.readings(through="pm2_5"), holdout_start, snapshot.settings
    )


def profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into four groups by the shape of their diurnal PM2.5 profile."""
    snapshot = Snapshot(spark, data_dir)
    return rhythms.profile_clusters(
        snapshot.observed_facts(through="pm2_5"), snapshot.settings
    )


def adjusted_city_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each city's PM2.5 level, controlling for the days its data covers."""
    snapshot = Snapshot(spark, data_dir)
    return levels.adjusted_levels(
        snapshot.observed_facts(through="pm2_5"), snapshot.settings
    )


def reading_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a multivariate anomaly score for each hour and identify the measure most likely to be faulty."""
    snapshot = Snapshot(spark, data_dir)
    return anomalies.anomaly_scores(snapshot.observed_facts(), snapshot.settings)


def source_shift_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the most likely change points in each feed's level or spread, and whether each change persisted."""
    snapshot = Snapshot(spark, data_dir)
    return shifts.detect_change_points(
        snapshot.facts_by_city("raw_readings"), snapshot.cities, snapshot.settings
    )


def long_term_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute anomaly scores over the full history, including ``earlier_readings``."""
    snapshot = Snapshot(spark, data_dir)
    return anomalies.anomaly_scores(snapshot.long_term_facts(), snapshot.settings)


def long_term_source_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect change points in each feed's level or spread over the full history, including ``earlier_readings``."""
    snapshot = Snapshot(spark, data_dir)
    return shifts.detect_change_points(
        snapshot.facts_by_city("raw_readings", "earlier_readings"),
        snapshot.cities,
        snapshot.settings,
    )
