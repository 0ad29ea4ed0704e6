"""Air quality queries for guideline exceedances and regional, weather and spatial analysis."""

from pyspark.sql import DataFrame, SparkSession

from airledger.operators import guidelines, regions, spatial, weather
from airledger.queries.snapshot import Snapshot


def rolling_guideline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare trailing 24-hour PM2.5 and PM10 means with the guideline limits."""
    snapshot = Snapshot(spark, data_dir)
    return guidelines.compute_rolling_means(
        snapshot.observed_facts(through="pm10"), snapshot.settings
    )


def local_day_guideline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare PM2.5 and PM10 means per local calendar day with the guideline limits."""
    snapshot = Snapshot(spark, data_dir)
    return guidelines.compute_local_day_means(
        snapshot.observed_facts(through="pm10"), snapshot.settings
    )


def pollution_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of six or more consecutive hours above the PM2.5 guideline for each city."""
    snapshot = Snapshot(spark, data_dir)
    return guidelines.find_pollution_episodes(
        snapshot.observed_facts(through="pm2_5"), snapshot.settings
    )


def weekend_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare weekday and weekend mean PM2.5 by governorate."""
    snapshot = Snapshot(spark, data_dir)
    return regions.weekend_by_region(
        snapshot.observed_facts(through="pm2_5"), snapshot.cities, snapshot.settings
    )


def worst_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank months by mean PM2.5 in descending order."""
    snapshot = Snapshot(spark, data_dir)
    return regions.rank_months_by_pm25(
        snapshot.observed_facts(through="pm2_5"), snapshot.cities
    )


def region_daily_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily PM2.5 per governorate and for the whole network."""
    snapshot = Snapshot(spark, data_dir)
    return regions.compute_daily_rollup(
        snapshot.observed_facts(through="pm2_5"), snapshot.cities
    )


def worst_days_by_region(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five (grid cell, day) pairs by peak AQI for each governorate."""
    snapshot = Snapshot(spark, data_dir)
    return regions.rank_worst_days(
        snapshot.observed_facts(through="us_aqi"), snapshot.cities
    )


def approx_pm25_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper percentiles of hourly PM2.5 per governorate and month."""
    snapshot = Snapshot(spark, data_dir)
    return regions.compute_monthly_quantiles(
        snapshot.observed_facts(through="pm2_5"), snapshot.cities
    )


def population_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute person-hours of exposure by AQI category, day and city size band."""
    snapshot = Snapshot(spark, data_dir)
    return regions.compute_population_exposure(
        snapshot.observed_facts(through="us_aqi"), snapshot.cities
    )


def weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each pollutant's correlation with temperature, humidity and wind speed per city."""
    snapshot = Snapshot(spark, data_dir)
    return weather.compute_correlations(snapshot.observed_facts(), snapshot.settings)


def weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of PM2.5 on temperature, humidity and wind speed per city."""
    snapshot = Snapshot(spark, data_dir)
    return weather.fit_regressions(snapshot.observed_facts(), snapshot.settings)


def nearby_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of cities close enough to share a grid cell."""
    snapshot = Snapshot(spark, data_dir)
    return spatial.nearby_cities(snapshot.cities, snapshot.settings)


def proximity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into urban areas by proximity."""
    snapshot = Snapshot(spark, data_dir)
    return spatial.find_proximity_clusters(snapshot.cities, snapshot.settings)


def neighbour_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing PM2.5 values from neighbouring grid cells."""
    snapshot = Snapshot(spark, data_dir)
    return spatial.impute_from_neighbours(
        snapshot.observed_facts(through="pm2_5"), snapshot.cities, snapshot.settings
    )


def regional_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pollution episodes linked across neighbouring cities and consecutive days."""
    snapshot = Snapshot(spark, data_dir)
    return spatial.find_regional_episodes(
        snapshot.observed_facts(through="us_aqi"), snapshot.cities, snapshot.settings
    )
