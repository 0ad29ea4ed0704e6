"""Forecast next-day PM2.5 and the risk of exceeding the guideline from each city's own history."""

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, tanh, try_divide

from airledger.functions.temporal import timestamp_literal
from airledger.models.linear import LogLinearModel, daily_harmonics
from airledger.operators.staging import nullify_out_of_range
from airledger.operators.star import with_calendar
from airledger.scaling.series import Lookback
from airledger.settings import Settings
from airledger.sources.scratch import materialize

# Window lengths, in hours, of the rolling mean features.
LOOKBACK_HOURS = (3, 24, 72, 240)

# Lags, in days, of the same-hour features that capture each city's daily seasonality.
SAME_HOUR_DAYS = (1, 2, 3, 4)


def next_day_forecast(
    facts: DataFrame, split: datetime, settings: Settings
) -> DataFrame:
    """Train on hours before ``split`` and return ``predicted`` and ``baseline`` values for the remaining hours."""
    model, _, test_df = _train(facts, 24, split, settings)
    predicted = model.estimate(settings.pm2_5_range).alias("predicted")
    return test_df.select(
        "city_id", "observed_at", expr("pm2_5 AS actual"), "baseline", predicted
    )


def exceedance_risk(
    facts: DataFrame, split: datetime, settings: Settings, horizon_hours: int = 6
) -> DataFrame:
    """Train on hours before ``split`` and return each remaining hour's ``risk`` of exceeding the guideline.

    The risk is the upper-tail probability of a logistic error distribution centered on the forecast. This
    takes two passes over the examples, whereas a classifier takes one per iteration.
    """
    model, train_df, test_df = _train(facts, horizon_hours, split, settings)
    mae = train_df.select(avg(F.abs(col("level") - model.log_estimate()))).first()[0]
    scale = max(1.0 if mae is None else mae, 1e-3) / (2 * math.log(2))
    margin = (model.log_estimate() - math.log1p(settings.pm2_5_guideline)) / scale
    return test_df.select(
        "city_id",
        "observed_at",
        (col("pm2_5") > settings.pm2_5_guideline).alias("exceeded"),
        ((1 + tanh(margin / 2)) / 2).alias("risk"),
    )


def _train(
    facts: DataFrame, horizon: int, split: datetime, settings: Settings
) -> tuple[LogLinearModel, DataFrame, DataFrame]:
    """Return the fitted model, the training set (before ``split``) and the test set (from ``split`` onward)."""
    examples = materialize(_build_examples(facts, horizon, settings))
    in_training = col("observed_at") < timestamp_literal(split)
    train_df = examples.filter(in_training)
    test_df = examples.filter(~in_training)
    lags = [name for name in examples.columns if name.startswith("past_")]
    features = [
        *(f"{name} - log1p(baseline)" for name in lags),
        *daily_harmonics("hour_of_day_local"),
        "is_weekend",
    ]
    return (
        LogLinearModel.fit(train_df, "pm2_5", "log1p(baseline)", features),
        train_df,
        test_df,
    )


def _build_examples(facts: DataFrame, horizon: int, settings: Settings) -> DataFrame:
    """Build lag features for the hours that have a reading exactly ``horizon`` hours earlier.

    No window frame extends past that reading, which prevents data leakage.
    """
    valid_df = with_calendar(
        nullify_out_of_range(facts, settings).filter("pm2_5 IS NOT NULL"), settings
    ).selectExpr(
        "city_id",
        "observed_at",
        "hour_of_day_local",
        "is_weekend",
        "pm2_5",
        "log1p(pm2_5) AS level",
    )
    lookback = Lookback(horizon + max(LOOKBACK_HOURS))
    columns = {"baseline": lookback.value("pm2_5", horizon)}
    for length in LOOKBACK_HOURS:
        columns[f"past_{length}_hours"] = try_divide(
            *lookback.total_and_count("level", length, horizon)
        )
    for days in SAME_HOUR_DAYS:
        if 24 * days > horizon:
            columns[f"past_day_{days}"] = lookback.value("level", 24 * days)
    return lookback.with_columns(valid_df, columns).filter("baseline IS NOT NULL")
