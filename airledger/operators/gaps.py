"""Gap detection, backfill planning and short-gap interpolation for the hourly series."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import bit_count, coalesce, col, datediff, expr, lit, when

from airledger.functions.temporal import (
    hours,
    hours_between,
    timestamp_literal,
    is_on_the_hour,
)
from airledger.scaling.series import WEEK_HOURS, with_sequence_columns
from airledger.settings import Settings


def find_coverage_gaps(facts: DataFrame) -> DataFrame:
    """Find consecutive facts for each city that are more than an hour apart."""
    with_previous = with_sequence_columns(
        facts.select("city_id", "observed_at"), ["city_id"], "observed_at"
    )
    return with_previous.select(
        "city_id",
        expr("previous.observed_at AS last_before"),
        expr("observed_at AS first_after"),
        (hours_between(col("previous.observed_at"), col("observed_at")) - 1).alias(
            "missing_hours"
        ),
    ).filter("missing_hours > 0")


def build_backfill_plan(
    readings: DataFrame, cities: DataFrame, settings: Settings
) -> DataFrame:
    """Compute how many past days to fetch per city to fill missing hours and confirm old forecasts.

    An hour is confirmed once it has a row ingested at or after its observation time. Each city-day is reduced to two
    24-bit masks before the shuffle, which avoids generating the expected hours or staging the log.
    """
    first_day = settings.days_ago(settings.backfill_days)
    start = settings.midnight(settings.backfill_days)
    expected_hours = (settings.as_of - start) // timedelta(hours=1) + 1

    hour_bit_sql = "shiftleft(1, hour(observed_at))"
    daily_masks = (
        readings.filter(
            col("observed_at").between(
                timestamp_literal(start), timestamp_literal(settings.as_of)
            )
            & is_on_the_hour("observed_at")
        )
        .groupBy(
            "city_id",
            datediff(col("observed_at").cast("date"), lit(first_day)).alias("day"),
        )
        .agg(
            expr(f"bit_or({hour_bit_sql}) AS present"),
            expr(
                f"bit_or(if(ingested_at >= observed_at, {hour_bit_sql}, 0)) AS confirmed"
            ),
        )
    )
    # A day extends the initial contiguous run of confirmed hours only if every earlier hour is confirmed.
    cumulative_confirmed = expr("sum(bit_count(confirmed))").over(
        Window.partitionBy("city_id").orderBy("day")
    )
    leading_hours_sql = "bit_count(confirmed & ~(confirmed + 1))"
    city_coverage = (
        daily_masks.withColumn(
            "confirmed_before", cumulative_confirmed - bit_count("confirmed")
        )
        .groupBy("city_id")
        .agg(
            expr("sum(bit_count(present)) AS present_hours"),
            expr("sum(bit_count(present & ~confirmed)) AS unconfirmed_hours"),
            expr(
                f"sum(if(confirmed_before = day * 24, {leading_hours_sql}, 0)) AS good_hours"
            ),
        )
    )
    first_bad_hour = when(
        col("good_hours") < expected_hours,
        timestamp_literal(start) + col("good_hours") * hours(1),
    )
    past_days = coalesce(
        datediff(lit(settings.today), first_bad_hour.cast("date")), lit(0)
    ).cast("long")
    return (
        cities.select("city_id")
        .join(city_coverage, "city_id", "left")
        .fillna(0)
        .select(
            "city_id",
            (expected_hours - col("present_hours")).alias("missing_hours"),
            "unconfirmed_hours",
            first_bad_hour.alias("first_bad_hour"),
            past_days.alias("past_days"),
            (past_days > settings.refetch_days).alias("needs_backfill"),
        )
    )


def fill_gaps(
    facts: DataFrame, measure: str = "pm2_5", max_span_hours: int = 6
) -> DataFrame:
    """Resample to a regular hourly series per city, with ``origin`` set to measured, interpolated or missing.

    A gap is linearly interpolated if the surrounding observations are at most ``max_span_hours`` apart. Long gaps
    are exploded in weekly chunks, so that an outlier date from decades ago does not create a huge array.
    """
    observations = (
        facts.select("city_id", "observed_at", measure)
        .dropna()
        .filter(is_on_the_hour("observed_at"))
    )
    span = coalesce(
        hours_between(col("previous.observed_at"), col("observed_at")), lit(1)
    )
    origin_sql = f"CASE WHEN back = 0 THEN 'measured' WHEN span <= {max_span_hours} THEN 'interpolated' ELSE 'missing' END"
    interpolated_sql = (
        f"previous.{measure} + ({measure} - previous.{measure}) * (span - back) / span"
    )
    return (
        with_sequence_columns(observations, ["city_id"], "observed_at", [measure])
        .withColumn("span", span)
        .withColumn("week", expr(f"explode(sequence(0, span - 1, {WEEK_HOURS}))"))
        .withColumn(
            "back",
            expr(f"explode(sequence(week, least(week + {WEEK_HOURS}, span) - 1))"),
        )
        .withColumn("origin", expr(origin_sql))
        .selectExpr(
            "city_id",
            "observed_at - back * INTERVAL 1 HOUR AS observed_at",
            f"CASE origin WHEN 'measured' THEN {measure} WHEN 'interpolated' THEN {interpolated_sql} END AS {measure}",
            "origin",
        )
    )
