"""Deduplicate the versioned readings log to one row per city-hour."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc_nulls_last, when

from airledger.functions.numeric import finite_or_null, within
from airledger.functions.temporal import timestamp_literal
from airledger.scaling.ranking import first_row_per_key
from airledger.scaling.skew import find_skewed_keys
from airledger.schemas import (
    MEASURES,
    READING_COLUMNS,
    READING_KEY,
    VERSION_KEY,
    WAREHOUSE_NAME,
)
from airledger.settings import Settings

# Skew threshold: a city with more rows than this is deduplicated before being shuffled to a single task.
MAX_ROWS_PER_CITY = 200_000


def to_typed_readings(
    raw_readings: DataFrame, through: str = MEASURES[-1]
) -> DataFrame:
    """Drop rows with a null key, rename measures to their warehouse names and nullify non-finite values.

    ``through`` names the last column to keep. Ties between versions are broken by the measures from left
    to right, so pruning later columns avoids reading them without changing the deduplicated values.
    """
    selected_columns = READING_COLUMNS[: READING_COLUMNS.index(through) + 1]
    measures = (
        finite_or_null(feed_name).alias(name)
        for feed_name, name in WAREHOUSE_NAME.items()
        if name in selected_columns
    )
    return raw_readings.filter(
        "city_id IS NOT NULL AND observed_at IS NOT NULL"
    ).select(*VERSION_KEY, *measures)


def get_measure_columns(rows: DataFrame) -> list[str]:
    """Return the measure columns present in ``rows``, in ``MEASURES`` order."""
    available_columns = set(rows.columns)
    return [name for name in MEASURES if name in available_columns]


def latest_version_order(readings: DataFrame) -> list[Column]:
    """Return the latest-first sort order for versions. It is a total order, so deduplication is deterministic."""
    return [
        desc_nulls_last(name)
        for name in ("ingested_at", *get_measure_columns(readings))
    ]


def latest_versions(
    readings: DataFrame, keys: Sequence[str] = READING_KEY
) -> DataFrame:
    """Return the most recently ingested row per key. The whole row is kept, so a newer null replaces a value."""
    if readings.columns == [*keys, "ingested_at"]:
        return readings.groupBy(*keys).agg(F.max("ingested_at").alias("ingested_at"))
    return first_row_per_key(readings, keys, latest_version_order(readings))


def latest_versions_by_date(
    readings: DataFrame, may_be_flooded: bool = True
) -> DataFrame:
    """Deduplicate like ``latest_versions`` and repartition for a date-partitioned write.

    Each date is salted by city across a sixteenth of the shuffle partitions, so each task gets few dates and large
    dates are split. A city-day stays in one partition, so marts and checks aggregate it to one row before shuffling.
    If one city-hour may be heavily skewed (``may_be_flooded``), the log is first deduplicated in a separate shuffle.
    """
    if may_be_flooded:
        readings = latest_versions(readings)
    num_salts = -(
        -int(readings.sparkSession.conf.get("spark.sql.shuffle.partitions")) // 16
    )
    salt_sql = f"pmod(hash(city_id), {num_salts}) AS share"
    salted = readings.selectExpr(
        "*", "cast(observed_at AS date) AS date_key", salt_sql
    ).repartition("date_key", "share")
    return latest_versions(salted, ["date_key", "share", *READING_KEY]).drop(
        "date_key", "share"
    )


def latest_versions_by_city(readings: DataFrame) -> DataFrame:
    """Deduplicate like ``latest_versions`` and partition by city, so grouping by city needs no further shuffle.

    Skewed cities are first deduplicated to one version per hour, which bounds their row count by the time range.
    """
    skewed_keys = find_skewed_keys(readings, ["city_id"], MAX_ROWS_PER_CITY)
    if skewed_keys is not None:
        non_skewed, skewed = (
            readings.join(skewed_keys, "city_id", how)
            for how in ("left_anti", "left_semi")
        )
        readings = non_skewed.unionByName(latest_versions(skewed))
    return latest_versions(readings.repartition("city_id"))


def filter_observed(readings: DataFrame, as_of: datetime) -> DataFrame:
    """Filter out forecasts (hours after ``as_of``), using ``date_key`` for partition pruning when present."""
    observed = readings.filter(col("observed_at") <= timestamp_literal(as_of))
    return (
        observed.filter(col("date_key") <= as_of.date())
        if "date_key" in readings.columns
        else observed
    )


def get_plausible_ranges(settings: Settings) -> dict[str, tuple[float, float]]:
    return {"pm2_5": settings.pm2_5_range, "temperature_c": settings.temperature_range}


def nullify_out_of_range(readings: DataFrame, settings: Settings) -> DataFrame:
    """Nullify values outside their plausible range, so sentinels such as -999 do not distort statistics."""
    ranges = {
        name: bounds
        for name, bounds in get_plausible_ranges(settings).items()
        if name in readings.columns
    }
    return readings.withColumns(
        {name: when(within(name, bounds), col(name)) for name, bounds in ranges.items()}
    )
