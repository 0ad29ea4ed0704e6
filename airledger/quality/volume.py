"""Volume profiling for the raw log, without the cost of staging it."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, theta_sketch_agg, xxhash64

from airledger.schemas import READING_KEY

# Each sketch retains 2**14 hashes. Counts are exact up to that cardinality, with about 0.8% relative error above it.
SKETCH_BITS = 14


def estimate_log_overlap(readings: DataFrame, days: int = 7) -> DataFrame:
    """Return the row count and approximate distinct cities and city-hours for each ingestion date.

    Also estimate distinct city-hours over a trailing window of ``days`` days by merging the daily sketches.
    Theta sketches retain the smallest hashes, so estimates depend only on the set of input values. Only the
    sketches are shuffled.
    """
    daily_sketches = (
        readings.filter("ingested_at IS NOT NULL")
        .groupBy(expr("cast(ingested_at AS date) AS day"))
        .agg(
            expr("count(*) AS row_count"),
            theta_sketch_agg(xxhash64("city_id"), SKETCH_BITS).alias("cities"),
            theta_sketch_agg(xxhash64(*READING_KEY), SKETCH_BITS).alias("city_hours"),
        )
    )
    return (
        daily_sketches.withColumn("later", expr(f"explode(sequence(0, {days - 1}))"))
        .groupBy(expr("date_add(day, later) AS ingest_date"))
        .agg(
            expr("max(row_count) FILTER (WHERE later = 0) AS row_count"),
            expr(
                "max(theta_sketch_estimate(cities)) FILTER (WHERE later = 0) AS cities"
            ),
            expr(
                "max(theta_sketch_estimate(city_hours)) FILTER (WHERE later = 0) AS city_hours"
            ),
            expr(
                f"theta_sketch_estimate(theta_union_agg(city_hours, {SKETCH_BITS})) AS city_hours_{days}d"
            ),
        )
        .filter("row_count IS NOT NULL")
    )


def find_heavy_hitters(raw_readings: DataFrame, min_percent: int = 2) -> DataFrame:
    """Return cities that account for at least ``min_percent`` percent of the rows with a non-null city ID.

    Map-side aggregation shuffles only one row per city from each task, so exact counts are cheap.
    """
    readings_with_city = raw_readings.filter("city_id IS NOT NULL")
    return (
        readings_with_city.groupBy("city_id")
        .agg(expr("count(*) AS est_rows"))
        .withColumn("total_rows", readings_with_city.selectExpr("count(*)").scalar())
        .filter(f"100 * est_rows >= {min_percent} * total_rows")
    )
