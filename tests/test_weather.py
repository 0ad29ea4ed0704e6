"""Test weather statistics on synthetic cities where a measure is constant (zero variance)."""

import pytest

from airledger.operators import weather
from tests.building import SETTINGS, ago, facts, reading, collect_sorted_rows


@pytest.fixture
def stuck_and_moving(spark):
    rows = []
    for hour in range(60):
        temperature = float(hour % 7)
        humidity = float(hour % 5)
        wind_speed = float(hour % 3)
        measures = {
            "temperature_2m": temperature,
            "relative_humidity_2m": humidity,
            "wind_speed_10m": wind_speed,
        }
        rows.append(
            reading("stuck", ago(hour), pm2_5=9.0, pm10=2 * temperature, **measures)
        )
        rows.append(
            reading(
                "moving",
                ago(hour),
                pm2_5=1 + 2 * temperature + 3 * humidity + 4 * wind_speed,
                **measures
            )
        )
    return facts(spark, rows)


def test_correlation_is_null_for_constant_measure(stuck_and_moving):
    correlations_df = weather.compute_correlations(stuck_and_moving, SETTINGS)
    constant_city_df = correlations_df.filter(
        "city_id = 'stuck' AND weather_measure = 'temperature_2m' AND pairs > 0"
    )
    assert collect_sorted_rows(
        constant_city_df, "air_measure", "pairs", "correlation"
    ) == [
        ("pm10", 60, pytest.approx(1)),
        ("pm2_5", 60, None),
    ]


def test_regression_coefficients_are_null_for_constant_measure(stuck_and_moving):
    varying_fit, constant_fit = collect_sorted_rows(
        weather.fit_regressions(stuck_and_moving, SETTINGS)
    )
    assert varying_fit[1:] == pytest.approx((60, 1, 2, 3, 4, 1))
    assert constant_fit == ("stuck", 60, None, None, None, None, None)
