"""Exceedance checks for the particulate matter guidelines, which are defined on 24-hour means."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, convert_timezone, expr, lit, when

from airledger.functions.numeric import exact_mean, split_into_limbs, mean_of_limbs
from airledger.functions.temporal import local_date, timestamp_literal_sql
from airledger.scaling.series import Lookback, find_hourly_runs
from airledger.schemas import READING_KEY
from airledger.settings import Settings

PERIOD_HOURS = 24
PARTICULATE_MEASURES = ("pm2_5", "pm10")


def compute_rolling_means(facts: DataFrame, settings: Settings) -> DataFrame:
    """Compute rolling means over the 24-hour window ending at each fact."""
    lookback = Lookback(PERIOD_HOURS)
    limb_columns, window_aggs, means = {}, {}, []
    for name in PARTICULATE_MEASURES:
        *integer_limbs, remainder_limb = limb_names = [
            f"{name}_{index}" for index in range(len(split_into_limbs(name)))
        ]
        limb_columns |= dict(zip(limb_names, map(expr, split_into_limbs(name))))
        window_aggs |= {
            limb: lookback.total_and_count(limb, PERIOD_HOURS)[0]
            for limb in integer_limbs
        }
        window_aggs[remainder_limb] = lookback.sparse_total(
            remainder_limb, PERIOD_HOURS
        )
        window_aggs[f"{name}_hours"] = lookback.total_and_count(
            integer_limbs[0], PERIOD_HOURS
        )[1]
        means.append(mean_of_limbs(limb_names, f"{name}_hours").alias(f"mean_{name}"))
    rolling_totals = lookback.with_columns(
        facts.withColumns(limb_columns).select(*READING_KEY, *limb_columns), window_aggs
    )
    counts = (f"{name}_hours" for name in PARTICULATE_MEASURES)
    return rolling_totals.select(*READING_KEY, *counts, *means).select(
        "*", *_exceedance_flags(settings)
    )


def compute_local_day_means(facts: DataFrame, settings: Settings) -> DataFrame:
    """Compute means per city and local calendar day. Days with a DST transition have 23 or 25 hours."""

    def day_start_utc(date_sql: str) -> Column:
        return convert_timezone(
            lit(settings.local_zone),
            lit("UTC"),
            expr(f"cast({date_sql} AS timestamp_ntz)"),
        )

    day_seconds = (
        day_start_utc("date_add(local_date, 1)") - day_start_utc("local_date")
    ).cast("long")
    daily_means = facts.groupBy(
        "city_id", local_date("observed_at", settings.local_zone).alias("local_date")
    ).agg(
        expr("count(*) AS hours_observed"),
        *(exact_mean(name).alias(f"mean_{name}") for name in PARTICULATE_MEASURES),
    )
    hours_in_day = (day_seconds / 3600).cast("long").alias("hours_in_day")
    return daily_means.select(
        "city_id",
        "local_date",
        hours_in_day,
        *daily_means.columns[2:],
        *_exceedance_flags(settings),
    )


def compute_period_alerts(
    facts: DataFrame, settings: Settings, min_hours: int = 18
) -> DataFrame:
    """Return sliding 24-hour windows, one per refresh, with at least ``min_hours`` values and a mean above the guideline."""
    window = F.window(
        "observed_at", f"{PERIOD_HOURS} hours", f"{settings.refresh_hours} hours"
    )
    return (
        facts.filter("pm2_5 IS NOT NULL")
        .groupBy("city_id", window.start.alias("period_start"))
        .agg(
            expr("count(*) AS pm2_5_hours"),
            exact_mean("pm2_5").alias("mean_pm2_5"),
            expr("max(pm2_5) AS peak_pm2_5"),
        )
        .filter(
            (col("pm2_5_hours") >= min_hours)
            & (col("mean_pm2_5") > settings.pm2_5_guideline)
        )
    )


def find_pollution_episodes(
    facts: DataFrame, settings: Settings, min_hours: int = 6
) -> DataFrame:
    """Find each city's runs of consecutive hours above the PM2.5 guideline."""
    exceeds_guideline = when(col("pm2_5") > settings.pm2_5_guideline, True)
    current_hour = settings.as_of.replace(minute=0, second=0, microsecond=0)
    return find_hourly_runs(facts, exceeds_guideline, "pm2_5", min_hours).selectExpr(
        "city_id",
        "first_hour",
        "last_hour",
        "run_hours AS episode_hours",
        "total / run_hours AS mean_pm2_5",
        "peak AS peak_pm2_5",
        "peak_at",
        f"last_hour >= {timestamp_literal_sql(current_hour)} AS ongoing",
    )


def _exceedance_flags(settings: Settings) -> list[Column]:
    limits = zip(
        PARTICULATE_MEASURES, (settings.pm2_5_guideline, settings.pm10_guideline)
    )
    return [
        (col(f"mean_{name}") > limit).alias(f"above_{name}") for name, limit in limits
    ]
