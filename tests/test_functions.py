import math
import random
from datetime import datetime, timedelta, timezone
from fractions import Fraction
from itertools import permutations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from airledger.functions import geo, parsing, temporal
from airledger.functions.categories import aqi_category, size_band
from airledger.functions.numeric import (
    exact_mean,
    finite_or_null,
    split_into_limbs,
    round_scaled,
    round_half_up,
)
from airledger.session import create_small_dataframe
from airledger.settings import Settings
from tests.building import collect_sorted_rows


@pytest.fixture
def check(spark):
    """Return a helper asserting that an expression on column ``x`` maps each input to its expected output."""

    def assert_expression(data_type: str, expression, expected: dict) -> None:
        df = create_small_dataframe(
            spark, [(value,) for value in expected], f"x {data_type}"
        )
        assert [row[0] for row in df.select(expression).collect()] == list(
            expected.values()
        )

    return assert_expression


def test_non_finite_values_become_null(check):
    check(
        "double",
        finite_or_null("x"),
        {1e308: 1e308, math.nan: None, math.inf: None, -math.inf: None, None: None},
    )


def test_rounding_uses_double_scaling_and_expected_tie_breaking(check):
    check(
        "double",
        round_scaled(col("x"), 2),
        {1.005: 1.0, 0.125: 0.13, -0.125: -0.13, 2.675: 2.68, None: None},
    )
    check(
        "double",
        expr(split_into_limbs("x")[0]),
        {0.00005: 1, -0.00005: -1, 0.00004: 0, 12.3: 123000},
    )
    check("double", round_half_up(col("x")), {2.5: 3, -2.5: -2, 2.4: 2})


def test_mean_is_exact_under_any_partitioning(spark):
    rng = random.Random(1)
    tenths = [rng.randrange(-9990, 20000) for _ in range(5000)]
    df = create_small_dataframe(
        spark, [(t / 10,) for t in tenths] + [(None,)], "x double"
    )
    for num_partitions in (1, 7):
        assert df.repartition(num_partitions).agg(exact_mean("x")).first()[0] == float(
            Fraction(sum(tenths), 50000)
        )
    assert df.filter("x IS NULL").agg(exact_mean("x")).first()[0] is None


def test_mean_is_exact_for_extreme_values_in_any_order(spark):
    expected_means = {
        (1e30,): 1e30,
        (-1e300,): -1e300,
        (2e6, 0.1): 1000000.05,
        (1e16, 12.3, -1e16): 4.1,
    }
    expected_means[(9.97e36, 1e16, 20.5, -1e16, -9.97e36)] = 4.1
    cases = [
        (permutation, mean)
        for values, mean in expected_means.items()
        for permutation in permutations(values)
    ]
    df = create_small_dataframe(
        spark,
        [
            (case_id, x)
            for case_id, (permutation, _) in enumerate(cases)
            for x in permutation
        ],
        "id int, x double",
    )
    assert dict(df.groupBy("id").agg(exact_mean("x")).collect()) == dict(
        enumerate(mean for _, mean in cases)
    )


def test_categories_include_their_upper_bound(check):
    expected = {
        -1.0: "Good",
        50.0: "Good",
        50.1: "Moderate",
        150.0: "Unhealthy for sensitive groups",
        200.0: "Unhealthy",
        300.0: "Very unhealthy",
        300.1: "Hazardous",
        None: None,
    }
    check("double", aqi_category("x"), expected)


def test_size_bands_include_their_lower_bound(check):
    check(
        "bigint",
        size_band("x"),
        {999_999: "mid", 1_000_000: "large", 4_000_000: "mega", None: "mid"},
    )


def test_local_hour_follows_daylight_saving(check):
    expected = {
        datetime(2026, 8, 29, 14): 17,
        datetime(2026, 1, 15, 14): 16,
        datetime(2026, 4, 23, 21): 23,
        datetime(2026, 4, 23, 22): 1,
        datetime(2026, 10, 29, 20): 23,
        datetime(2026, 10, 29, 21): 23,
    }
    check("timestamp_ntz", temporal.local_hour("x", "Africa/Cairo"), expected)


def test_timestamp_arithmetic_ignores_session_timezone(check):
    new_york_dst_gap = datetime(2025, 3, 9, 2, 30)
    expected_slots = {
        new_york_dst_gap: datetime(2025, 3, 9, 2),
        datetime(1969, 12, 31, 23): datetime(1969, 12, 31, 22),
    }
    check("timestamp_ntz", temporal.slot_start("x", 2), expected_slots)
    elapsed_hours = temporal.hours_between(
        temporal.timestamp_literal(new_york_dst_gap), col("x")
    )
    check(
        "timestamp_ntz",
        elapsed_hours,
        {datetime(2025, 3, 9, 4, 30): 2, datetime(2025, 3, 9, 4, 30, 0, 1): 3},
    )


def test_timezone_aware_as_of_is_converted_to_utc():
    assert Settings(
        datetime(2025, 1, 1, 1, tzinfo=timezone(timedelta(hours=2)))
    ).as_of == datetime(2024, 12, 31, 23)


def test_parse_measure_accepts_only_decimal_numbers(check):
    invalid_cases = dict.fromkeys(
        [
            "1.5d",
            "0x1p3",
            "NaN",
            "inf",
            "1e999",
            "1,5",
            "1_000",
            "\t1",
            "1\n",
            "",
            "-",
            "١",
        ]
    )
    check(
        "string",
        parsing.parse_measure("x"),
        {" 2.5 ": 2.5, "-1E+2": -100.0, ".5": 0.5, **invalid_cases},
    )


def test_parse_time_accepts_only_complete_valid_timestamps(check):
    valid = [
        "2025-11-08T05:00",
        "2025-11-08 05:00:00",
        "2025-11-08T05:00Z",
        "2025-11-08T05:00:00+02:00",
    ]
    invalid = [
        "2025-11-08",
        "2025-02-29T05:00",
        "2025-11-08T24:00",
        "2025-1-8T5:00",
        "2025-11-08T05:00\n",
        "now",
    ]
    check(
        "string",
        parsing.parse_time("x"),
        dict.fromkeys(valid, datetime(2025, 11, 8, 5)) | dict.fromkeys(invalid),
    )


def test_text_must_be_exactly_one_json_object(spark):
    # Synthetic inputs that are deliberately not a single valid JSON object.
    invalid = ['{"a":1} x', '{"a":1}{"a":2}', '{"a":1},{"a":2}', '{"a":1},{"_seal":0}]']
    invalid += ["[{}]", "null", "{'a':1}", "", None]
    valid = ["{}", ' {"a":1}\r', '{"a":1,"a":2}', '{"_seal":"x"}']
    df = create_small_dataframe(
        spark, [(text,) for text in invalid + valid], "x string"
    )
    parsed_df = parsing.with_json_object(df, "x", "a: string", "doc")
    assert [row.x for row in parsed_df.filter("doc IS NOT NULL").collect()] == valid


def test_json_field_kinds_classifies_quoted_literals_as_strings(spark):
    text = r'{"n":5,"s":"5","q":"a\"b","t":"true","b":false,"z":null,"a":["x"],'
    text += '"o":{"k":1,"k":2},"r":1,"r":"x","":1e999}'
    field_types_df = parsing.json_field_kinds(
        create_small_dataframe(spark, [(text,)], "x string"), "x"
    )
    expected = {
        "n": "number",
        "": "number",
        "b": "boolean",
        "z": "null",
        "a": "array",
        "o": "object",
    }
    assert collect_sorted_rows(field_types_df, "field_name", "json_kind") == sorted(
        (expected | dict.fromkeys("sqtr", "string")).items()
    )


def test_distance_across_antimeridian(spark):
    points_df = create_small_dataframe(
        spark, [(0.0, 179.5), (0.0, -179.5)], "latitude double, longitude double"
    )
    endpoints_df = points_df.agg(
        F.min(geo.position()).alias("a"), F.max(geo.position()).alias("b")
    )
    assert endpoints_df.select(geo.distance_km("a", "b")).first()[0] == pytest.approx(
        111.19492664
    )
