"""Version history analysis: revisions, forecast accuracy and point-in-time state."""

from collections.abc import Callable
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    desc,
    expr,
    greatest,
    inline,
    lead,
    lit,
    struct,
)

from airledger.functions.numeric import within
from airledger.functions.temporal import hours, hours_between, timestamp_literal
from airledger.operators.staging import (
    latest_versions,
    get_measure_columns,
    latest_version_order,
    filter_observed,
)
from airledger.operators.star import join_city_dimension
from airledger.scaling.ranking import first_row_per_key
from airledger.scaling.series import with_sequence_columns
from airledger.scaling.skew import find_skewed_keys
from airledger.schemas import MEASURES, READING_KEY, VERSION_KEY, WAREHOUSE_NAME
from airledger.settings import Settings
from airledger.sources.scratch import materialize

# Skew threshold: a city-hour with more rows than this is sorted in blocks rather than in one window partition.
MAX_ROWS_PER_CITY_HOUR = 20_000


def reading_history(readings: DataFrame) -> DataFrame:
    """Build the SCD Type 2 history of each city-hour, collapsing consecutive unchanged versions."""

    def build_history(versions: DataFrame, block_hours: int | None) -> DataFrame:
        unchanged_sql = " AND ".join(f"{name} <=> previous.{name}" for name in MEASURES)
        changes = (
            with_sequence_columns(
                versions, READING_KEY, "ingested_at", MEASURES, block_hours
            )
            .filter(f"previous IS NULL OR NOT ({unchanged_sql})")
            .select(versions.columns)
        )
        return with_sequence_columns(
            changes, READING_KEY, "ingested_at", block_hours=block_hours
        ).selectExpr(
            *READING_KEY,
            "seq_no AS state_no",
            "ingested_at AS valid_from",
            "next_at AS valid_to",
            *MEASURES,
        )

    return _apply_to_versions(readings, build_history)


def revision_summary(readings: DataFrame) -> DataFrame:
    """Summarize how often refetching revises each measure, by the reading's age in days at ingestion."""

    def pair_with_previous(versions: DataFrame, block_hours: int | None) -> DataFrame:
        return with_sequence_columns(
            versions, READING_KEY, "ingested_at", MEASURES, block_hours
        ).filter("previous IS NOT NULL")

    measure_aggregates = (
        f"""struct('{feed_name}' AS measure_name,
                   count(*) AS pairs,
                   count_if({name} != previous.{name}) AS changed,
                   count_if({name} IS NULL AND previous.{name} IS NOT NULL) AS lost,
                   count_if({name} IS NOT NULL AND previous.{name} IS NULL) AS gained,
                   avg(nullif(abs({name} - previous.{name}), 0)) AS mean_abs_change)"""
        for feed_name, name in WAREHOUSE_NAME.items()
    )
    age_days_sql = "cast(datediff(cast(ingested_at AS date), cast(observed_at AS date)) AS bigint) AS age_days"
    return (
        _apply_to_versions(readings, pair_with_previous)
        .groupBy(expr(age_days_sql))
        .agg(expr(f"array({', '.join(measure_aggregates)}) AS tallies"))
        .select("age_days", inline("tallies"))
        .select(
            "measure_name",
            "age_days",
            "pairs",
            "changed",
            "lost",
            "gained",
            "mean_abs_change",
        )
    )


def forecast_error(readings: DataFrame, settings: Settings) -> DataFrame:
    """Compute the error of the feed's PM2.5 forecasts against the latest actuals, per city and lead time."""
    versions = (
        filter_observed(readings, settings.as_of)
        .filter("ingested_at IS NOT NULL")
        .select(*VERSION_KEY, "pm2_5")
    )
    is_plausible = within("pm2_5", settings.pm2_5_range)
    latest_observed = latest_versions(
        versions.filter("ingested_at >= observed_at")
    ).filter(is_plausible)
    # Materialize so Spark can split the skewed join when a city-hour has very many forecasts.
    actuals = materialize(latest_observed.selectExpr(*READING_KEY, "pm2_5 AS actual"))
    forecasts = latest_versions(
        versions.filter("ingested_at < observed_at"), VERSION_KEY
    ).filter(is_plausible)
    return (
        forecasts.join(actuals, list(READING_KEY))
        .withColumn("error", expr("pm2_5 - actual"))
        .groupBy(
            "city_id",
            hours_between(col("ingested_at"), col("observed_at")).alias("lead_hours"),
        )
        .agg(
            expr("count(*) AS pairs"),
            expr("avg(error) AS bias"),
            expr("avg(abs(error)) AS mae"),
            expr("sqrt(avg(error * error)) AS rmse"),
        )
    )


def get_latest_per_refresh(
    readings: DataFrame, cities: DataFrame, first_refresh: datetime, settings: Settings
) -> DataFrame:
    """Return each city's latest reading as of every refresh since ``first_refresh``.

    Each row is assigned to the first refresh at which it was available, keeping only the latest row per city and
    refresh. A running maximum then forward-fills it, which avoids joining rows with all later refreshes.
    """
    num_refreshes = (settings.as_of - first_refresh) // timedelta(
        hours=settings.refresh_hours
    ) + 1
    hours_until_available = hours_between(
        timestamp_literal(first_refresh), greatest("observed_at", "ingested_at")
    )
    available = (
        readings.filter("ingested_at IS NOT NULL")
        .withColumn(
            "refresh_no",
            greatest(ceil(hours_until_available / settings.refresh_hours), lit(0)),
        )
        .filter(col("refresh_no") < num_refreshes)
    )
    latest_rows = first_row_per_key(
        available,
        ["city_id", "refresh_no"],
        [desc("observed_at"), *latest_version_order(readings)],
    )
    refresh_window = Window.partitionBy("city_id").orderBy("refresh_no")
    return (
        join_city_dimension(latest_rows, cities)
        .select(
            "city_id",
            "refresh_no",
            F.max(struct("observed_at", "ingested_at", *get_measure_columns(readings)))
            .over(refresh_window)
            .alias("shown"),
            lead("refresh_no", default=num_refreshes)
            .over(refresh_window)
            .alias("until"),
        )
        .selectExpr(
            "explode(sequence(refresh_no, until - 1)) AS number", "city_id", "shown.*"
        )
        .select(
            (
                timestamp_literal(first_refresh)
                + col("number") * hours(settings.refresh_hours)
            ).alias("refresh_at"),
            *VERSION_KEY,
            "pm2_5",
            "us_aqi",
            expr("ingested_at < observed_at AS was_forecast"),
        )
    )


def _apply_to_versions(
    readings: DataFrame, transform: Callable[[DataFrame, int | None], DataFrame]
) -> DataFrame:
    """Apply ``transform(versions, block_hours)`` to each city-hour's distinct versions with non-null ``ingested_at``.

    Most city-hours have only a few rows, so all their windows share one shuffle. Skewed city-hours,
    detected by row count, are split into blocks by ingestion hour instead.
    """
    timestamped = readings.filter("ingested_at IS NOT NULL")

    def transform_non_skewed(rows: DataFrame) -> DataFrame:
        return transform(
            latest_versions(rows.repartition(*READING_KEY), VERSION_KEY), None
        )

    skewed_keys = find_skewed_keys(timestamped, READING_KEY, MAX_ROWS_PER_CITY_HOUR)
    if skewed_keys is None:
        return transform_non_skewed(timestamped)
    non_skewed, skewed = (
        timestamped.join(skewed_keys, list(READING_KEY), how)
        for how in ("left_anti", "left_semi")
    )
    return transform_non_skewed(non_skewed).unionByName(
        transform(latest_versions(skewed, VERSION_KEY), 1)
    )
