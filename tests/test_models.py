"""Fitted models against held-out hours, direct solutions and planted faults."""

from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, desc, expr, when

from airledger.models import anomalies, levels, outlook, repair, rhythms, shifts
from airledger.queries import models
from airledger.queries.catalog import named_queries
from airledger.queries.snapshot import Snapshot
from airledger.sources.scratch import materialize
from tests import awkward
from tests.building import (
    SETTINGS,
    ago,
    cities,
    city,
    facts,
    reading,
    collect_sorted_rows,
    series,
    make_typed_readings,
    write_snapshot,
)
from tests.comparing import assert_tables_equal

SPLIT = datetime(2025, 11, 4)
JOIN_KEYS = ["city_id", "observed_at"]
MODEL_QUERIES = [
    query for query in named_queries().values() if query.__module__ == models.__name__
]


@pytest.fixture(scope="module")
def observed(spark, data_dir):
    return materialize(Snapshot(spark, data_dir).observed_facts())


@pytest.fixture(scope="module")
def plausible(observed) -> pd.DataFrame:
    return observed.where("pm2_5 BETWEEN 0 AND 2000").toArrow().to_pandas()


@pytest.fixture(scope="module", params=[awkward.tables, dict], ids=["awkward", "empty"])
def odd_dir(request, spark, tmp_path_factory):
    return write_snapshot(spark, tmp_path_factory.mktemp("odd"), request.param())


def to_pandas(rows) -> pd.DataFrame:
    return rows.toArrow().to_pandas()


def absolute_log_errors(estimate, actual) -> np.ndarray:
    return np.abs(np.log1p(estimate) - np.log1p(actual))


def with_lagged_baseline(plausible: pd.DataFrame, hours: int) -> pd.DataFrame:
    earlier = plausible[[*JOIN_KEYS, "pm2_5"]].assign(
        observed_at=plausible.observed_at + pd.Timedelta(hours=hours)
    )
    return plausible.merge(earlier.rename(columns={"pm2_5": "baseline"}), on=JOIN_KEYS)


@pytest.mark.parametrize("query", MODEL_QUERIES, ids=lambda query: query.__name__)
def test_models_stay_finite_on_odd_tables(spark, odd_dir, query):
    numbers = to_pandas(query(spark, odd_dir).drop("actual")).select_dtypes("float")
    assert np.isfinite(numbers.to_numpy()).all()


def test_the_next_day_forecast_beats_yesterdays_value(spark, data_dir, plausible):
    scored = to_pandas(models.pm25_next_day_forecast(spark, data_dir))
    examples = with_lagged_baseline(plausible, 24).query("observed_at >= @SPLIT")
    expected = examples[[*JOIN_KEYS, "pm2_5", "baseline"]].values.tolist()
    assert sorted(scored[[*JOIN_KEYS, "actual", "baseline"]].values.tolist()) == sorted(
        expected
    )
    model, naive = (
        np.linalg.norm(absolute_log_errors(scored[name], scored.actual))
        for name in ("predicted", "baseline")
    )
    assert scored.predicted.min() >= 0 and model <= 0.98 * naive


def test_exceedance_risk_beats_the_base_rate(spark, data_dir, plausible):
    scored = to_pandas(models.exceedance_risk(spark, data_dir))
    examples = with_lagged_baseline(plausible, 6)
    base_rate = (examples.query("observed_at < @SPLIT").pm2_5 > 15).mean()
    assert (
        len(scored) == len(examples.query("observed_at >= @SPLIT"))
        and scored.risk.between(0, 1).all()
    )
    assert np.mean((scored.risk - scored.exceeded) ** 2) <= 0.8 * np.mean(
        (base_rate - scored.exceeded) ** 2
    )


def test_a_forecast_sees_nothing_of_its_last_24_hours(observed):
    original = observed.where("pm2_5 <= 2000")
    altered = original.withColumn(
        "pm2_5", expr("pm2_5 / if(date_key >= '2025-11-06', 2, 1)")
    )
    original, other = (
        outlook.next_day_forecast(rows, SPLIT, SETTINGS).where(
            "observed_at < '2025-11-07'"
        )
        for rows in (original, altered)
    )
    assert_tables_equal(original.drop("actual"), other.drop("actual"), 1e-6)


def test_a_risk_sees_nothing_of_its_last_six_hours(observed):
    original = observed.where("pm2_5 <= 2000")
    altered = original.withColumn(
        "pm2_5", expr("pm2_5 / if(date_key >= '2025-11-06', 2, 1)")
    )
    original, other = (
        outlook.exceedance_risk(rows, SPLIT, SETTINGS)
        .where("observed_at < '2025-11-06 06:00'")
        .select(*JOIN_KEYS, "risk")
        for rows in (original, altered)
    )
    assert_tables_equal(original, other, 1e-6)


def test_imputation_sees_no_held_out_value(observed):
    original = observed.where("pm2_5 <= 2000")
    altered = original.withColumn(
        "pm2_5", expr(f"pm2_5 / if(observed_at >= '{SPLIT}', 2, 1)")
    )
    assert_tables_equal(
        *(
            repair.impute_pm2_5(rows, SPLIT, SETTINGS).drop("actual")
            for rows in (original, altered)
        ),
        1e-6,
    )


def test_a_correction_sees_no_held_out_observation(spark, data_dir):
    original = (
        Snapshot(spark, data_dir).readings(through="pm2_5").where("pm2_5 <= 2000")
    )
    is_held_out = (
        f"observed_at >= '{SPLIT}' AND (ingested_at < observed_at) IS NOT TRUE"
    )
    altered = original.withColumn("pm2_5", expr(f"pm2_5 / if({is_held_out}, 2, 1)"))
    assert_tables_equal(
        *(
            repair.correct_forecasts(rows, SPLIT, SETTINGS).drop("actual")
            for rows in (original, altered)
        ),
        1e-6,
    )


def test_imputation_beats_the_median_and_covers_missing_values(
    spark, data_dir, observed, plausible
):
    scored = to_pandas(models.pm25_imputation(spark, data_dir))
    training = plausible.query("observed_at < @SPLIT and pm10 >= 0")
    assert (
        len(scored) == observed.where("pm10 >= 0").count() - len(training)
        and scored.actual.isna().any()
    )
    model, naive = (
        absolute_log_errors(guess, scored.actual).mean()
        for guess in (scored.predicted, training.pm2_5.median())
    )
    assert model <= 0.5 * naive


def test_corrected_forecasts_beat_the_feeds_own(spark, data_dir):
    scored = to_pandas(models.forecast_correction(spark, data_dir))
    assert len(scored) >= 1000 and scored.observed_at.min() >= SPLIT
    assert (
        absolute_log_errors(scored.corrected, scored.actual).mean()
        <= 0.8 * absolute_log_errors(scored.forecast, scored.actual).mean()
    )


def test_an_example_pairs_a_first_version_that_was_a_forecast_with_a_last_that_was_not(
    spark,
):
    histories = {
        "example": {20: 1.0, 15: 2.0, 10: 3.0, 5: 4.0},
        "never confirmed": {20: 1.0, 11: 2.0},
        "never forecast": {10: 1.0, 5: 2.0},
        "implausible at first": {20: -999.0, 15: 2.0, 5: 3.0},
        "withdrawn at last": {20: 1.0, 8: 2.0, 5: None},
    }
    rows = [
        reading(name, ago(10), ago(age), pm2_5=x)
        for name, known in histories.items()
        for age, x in known.items()
    ]
    scored = repair.correct_forecasts(make_typed_readings(spark, rows), SPLIT, SETTINGS)
    assert collect_sorted_rows(scored, "city_id", "forecast", "actual") == [
        ("example", 1.0, 4.0)
    ]


def test_clusters_are_settled_and_tighter_than_peak_hour_groups(
    spark, data_dir, plausible
):
    found = (
        to_pandas(models.profile_clusters(spark, data_dir))
        .set_index("city_id")
        .sort_index()
    )
    means = (
        plausible.query("pm2_5 > 0")
        .pivot_table("pm2_5", "city_id", "hour_of_day_local")
        .dropna()
    )
    shapes = means.div(means.mean(axis=1), axis=0)
    assert found.peak_hour.to_dict() == means.round(6).idxmax(axis=1).to_dict()

    centres = shapes.groupby(found.cluster_no).mean()
    distances = np.linalg.norm(shapes.to_numpy()[:, None] - centres.to_numpy(), axis=2)
    assert found.distance.to_numpy() == pytest.approx(
        distances[np.arange(len(found)), found.cluster_no]
    )
    assert np.mean(distances.argmin(axis=1) != found.cluster_no) <= 0.05
    by_peak = shapes - shapes.groupby(found.peak_hour // 6).transform("mean")
    assert (found.distance**2).sum() <= (by_peak.to_numpy() ** 2).sum() + 1e-9


def test_cities_that_peak_together_are_still_told_apart(spark):
    heights = {"flat": 1.1, "flat too": 1.1, "flat again": 1.1, "steep": 9.0}
    rows = [
        row
        for name, peak in heights.items()
        for row in series(name, ago(23), [peak] + [1.0] * 23)
    ]
    found = dict(
        collect_sorted_rows(
            rhythms.profile_clusters(facts(spark, rows), SETTINGS),
            "city_id",
            "cluster_no",
        )
    )
    assert found["flat"] == found["flat too"] != found["steep"]


def test_adjusted_levels_equal_a_direct_least_squares_fit(spark, data_dir, plausible):
    days = np.log1p(
        plausible.groupby(["city_id", "date_key"]).pm2_5.mean()
    ).reset_index()
    by_city, by_date = (
        pd.get_dummies(days[name], dtype=float) for name in ("city_id", "date_key")
    )
    fit = np.linalg.lstsq(np.hstack([by_city, by_date]), days.pm2_5)[0]
    city_levels, date_effects = np.split(fit, [by_city.shape[1]])
    expected = dict(zip(by_city.columns, np.expm1(city_levels + date_effects.mean())))
    found = dict(
        collect_sorted_rows(
            models.adjusted_city_levels(spark, data_dir), "city_id", "adjusted_pm2_5"
        )
    )
    assert found == pytest.approx(expected, 1e-9)


def test_date_effects_are_centred_within_each_connected_set_of_dates(spark):
    # Levels 2, 3 and 4 under date effects of -1, 0 and 1, and on two unconnected dates of -0.5 and 0.5.
    logs = {
        ("a", 1): 1,
        ("a", 2): 2,
        ("b", 2): 3,
        ("b", 3): 4,
        ("c", 8): 3.5,
        ("c", 9): 4.5,
    }
    rows = [
        reading(name, ago(24 * day), pm2_5=float(np.expm1(y)))
        for (name, day), y in logs.items()
    ]
    found = collect_sorted_rows(
        levels.adjusted_levels(facts(spark, rows), SETTINGS),
        "city_id",
        "adjusted_pm2_5",
    )
    assert np.log1p([level for _, level in found]) == pytest.approx([2, 3, 4])


def test_a_value_in_the_wrong_unit_is_flagged_and_named(observed):
    planted = expr(
        "hour(observed_at) = 5 AND day(observed_at) = 5 AND pm2_5 BETWEEN 5 AND 100 AND pm10 + us_aqi > 0"
    )
    faulty = observed.withColumn(
        "pm10", when(planted, col("pm10") * 100).otherwise(col("pm10"))
    )
    truth = observed.select(*JOIN_KEYS, planted.alias("planted"))
    scores = to_pandas(
        anomalies.anomaly_scores(faulty, SETTINGS).join(truth, JOIN_KEYS)
    )
    hit = scores.planted.eq(True)
    assert (
        hit.sum() > 20
        and scores[hit].flagged.all()
        and set(scores[hit].suspect_measure) == {"pm10"}
    )
    assert scores[~hit].flagged.mean() < 0.02


def test_a_measure_that_most_hours_lack_is_still_learnt_and_scored(spark):
    generator = np.random.default_rng(10)
    values = generator.lognormal(3, 0.5, 1000).tolist()
    rows = [reading("a", ago(hour), pm2_5=x) for hour, x in enumerate(values)]
    ratios = generator.uniform(1.9, 2.1, 200)
    rows += [
        reading("b", ago(hour), pm2_5=x, pm10=x * ratio)
        for hour, (x, ratio) in enumerate(zip(values, ratios))
    ]
    scores = anomalies.anomaly_scores(
        facts(spark, [*rows, reading("c", ago(0), pm2_5=10.0, pm10=900.0)]), SETTINGS
    )
    assert collect_sorted_rows(scores.where("flagged"), "city_id") == [("c",)]


def test_lasting_steps_are_dated_and_passing_ones_ignored(spark, data_dir, observed):
    def scaled(name: str, factor: float, where: str):
        return expr(f"{name} * if({where}, {factor}, 1)")

    longest = (
        observed.groupBy("city_id")
        .count()
        .orderBy(desc("count"), "city_id")
        .first()
        .city_id
    )
    faulty = observed.withColumns(
        {
            "sulphur_dioxide": scaled(
                "sulphur_dioxide",
                4,
                f"city_id = '{longest}' AND date_key >= '2025-10-20'",
            ),
            "ozone": scaled("ozone", 0.5, "date_key >= '2025-10-25'"),
            "carbon_monoxide": scaled(
                "carbon_monoxide", 4, "date_key BETWEEN '2025-10-14' AND '2025-10-16'"
            ),
        }
    )
    steps = shifts.detect_change_points(
        faulty, Snapshot(spark, data_dir).cities, SETTINGS
    )
    found = steps.where("shifted AND aspect = 'level'")
    assert collect_sorted_rows(found, "city_id", "measure_name", "shift_date") == [
        (None, "ozone", date(2025, 10, 25)),
        (longest, "sulphur_dioxide", date(2025, 10, 20)),
    ]


def test_several_steps_a_change_of_spread_and_short_days_count_but_a_regional_storm_does_not(
    spark,
):
    generator = np.random.default_rng(9)
    start = datetime(2025, 9, 1)
    day, hour = np.divmod(np.arange(60 * 24), 24)
    factors = {
        f"east {number}": np.where((day >= 15) & (day < 35), 5, 1)
        for number in range(6)
    }
    factors |= {f"west {number}": 1 for number in range(8)} | {
        "wilder": 1,
        "half days": np.where(day >= 25, 4, 1),
    }
    factors |= {
        "twice up": 4.0 ** (day // 20),
        "up and down": np.array([1, 10, 2])[day // 20],
    }
    factors["own storm"] = np.where((day >= 20) & (day < 29), 4, 1)

    rows = []
    for name, factor in factors.items():
        swing = np.where((name == "wilder") & (day >= 30), 0.8, 0.2) * np.sin(
            hour * np.pi / 12
        )
        noise = 0.1 * generator.normal(size=60)[day] + 0.05 * generator.normal(
            size=len(day)
        )
        values = 20 * factor * np.exp(swing + noise)
        rows += series(name, start, values.tolist())[:: 2 if name == "half days" else 1]
    registered = cities(
        spark,
        *(
            city(name, governorate="East" if "east" in name else "West")
            for name in factors
        ),
    )

    found = shifts.detect_change_points(facts(spark, rows), registered, SETTINGS).where(
        "shifted"
    )
    assert collect_sorted_rows(
        found.selectExpr(
            "city_id", "aspect", f"datediff(shift_date, '{start.date()}')", "days_after"
        )
    ) == [
        ("half days", "level", 25, 35),
        ("twice up", "level", 20, 20),
        ("twice up", "level", 40, 20),
        ("up and down", "level", 20, 20),
        ("up and down", "level", 40, 20),
        ("wilder", "spread", 30, 30),
    ]
