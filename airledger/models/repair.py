"""Imputation of missing PM2.5 readings and bias correction of the feed's forecasts."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr

from airledger.functions.numeric import within
from airledger.functions.temporal import timestamp_literal
from airledger.models.linear import LogLinearModel, daily_harmonics
from airledger.operators.staging import (
    latest_versions,
    filter_observed,
    nullify_out_of_range,
)
from airledger.scaling.ranking import first_row_per_key
from airledger.schemas import MEASURES, READING_KEY, VERSION_KEY
from airledger.settings import Settings
from airledger.sources.scratch import materialize


def impute_pm2_5(facts: DataFrame, split: datetime, settings: Settings) -> DataFrame:
    """Regress PM2.5 on the same hour's other measures and return ``predicted`` for all hours outside the training set.

    The training set is the hours before ``split`` with non-null PM2.5. PM10 is required; every other measure may
    be null and has a missing-value indicator feature.
    """
    valid_df = materialize(nullify_out_of_range(facts, settings).filter("pm10 >= 0"))
    in_training = (col("observed_at") < timestamp_literal(split)) & col(
        "pm2_5"
    ).isNotNull()

    other_measures = [name for name in MEASURES if name not in ("pm2_5", "pm10")]
    features = [
        "log1p(pm10)",
        "pow(log1p(pm10), 2)",
        *(f"asinh({name}) - log1p(pm10)" for name in other_measures),
        *(f"{name} IS NULL" for name in other_measures),
        *daily_harmonics("hour_of_day_local", 2),
    ]
    model = LogLinearModel.fit(
        valid_df.filter(in_training), "pm2_5", "log1p(pm10)", features
    )
    predicted = model.estimate(settings.pm2_5_range).alias("predicted")
    return valid_df.filter(~in_training).select(
        *READING_KEY, expr("pm2_5 AS actual"), predicted
    )


def correct_forecasts(
    readings: DataFrame, split: datetime, settings: Settings
) -> DataFrame:
    """Fit the feed's forecast bias on hours before ``split`` and return ``corrected`` for the remaining hours.

    Each example pairs a city-hour's first version, which must be a forecast, with its latest, which must be an actual.
    """
    versions = filter_observed(readings, settings.as_of).select(*VERSION_KEY, "pm2_5")
    in_range = within("pm2_5", settings.pm2_5_range)
    forecasts = first_row_per_key(
        versions.filter("ingested_at < observed_at"),
        READING_KEY,
        ["ingested_at", desc("pm2_5")],
    )
    actuals = latest_versions(versions.filter("ingested_at >= observed_at"))
    examples = materialize(
        forecasts.filter(in_range)
        .selectExpr(
            *READING_KEY,
            "pm2_5 AS forecast",
            "cast(observed_at - ingested_at AS bigint) / 86400 AS lead_days",
        )
        .join(
            actuals.filter(in_range).selectExpr(*READING_KEY, "pm2_5 AS actual"),
            list(READING_KEY),
        )
    )
    in_training = col("observed_at") < timestamp_literal(split)

    features = [
        "log1p(forecast)",
        "lead_days",
        "lead_days * log1p(forecast)",
        *daily_harmonics("hour(observed_at)", 2),
    ]
    model = LogLinearModel.fit(
        examples.filter(in_training), "actual", "log1p(forecast)", features
    )
    corrected = model.estimate(settings.pm2_5_range).alias("corrected")
    return examples.filter(~in_training).select(
        *READING_KEY, "forecast", "actual", corrected
    )
