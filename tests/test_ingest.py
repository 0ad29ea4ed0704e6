"""Tests for ingesting feed responses and raw log lines. The malformed bodies and lines are synthetic."""

import json
from datetime import datetime

import pytest

from airledger.operators import ingest, raw_lines
from tests.building import (
    RESPONSE_TIMESTAMP,
    line,
    log_lines,
    payloads,
    make_response,
    collect_sorted_rows,
)

ONE, TWO, THREE = (f"2025-11-10T0{hour}:00" for hour in (1, 2, 3))


def merged(spark, *responses, verbatim=False):
    return ingest.merge_feeds(
        ingest.filter_valid_responses(payloads(spark, responses)), verbatim
    )


def test_ragged_arrays_are_aligned_by_index(spark):
    body = {
        "time": [ONE, TWO],
        "pm2_5": [1.5],
        "pm10": [1, 2, 3],
        "temperature_2m": [9, 9],
    }
    body = {"ozone": "", "us_aqi": {"time": [1]}, "sulphur_dioxide": 5, **body}
    readings_df = ingest.explode_responses(
        payloads(spark, [make_response(1, "a", "air", body)] * 2)
    )
    assert collect_sorted_rows(
        readings_df, "observed_at", "pm2_5", "pm10", "ozone", "us_aqi", "temperature_2m"
    ) == [
        (ONE, 1.5, 1.0, None, None, None),
        (TWO, None, 2.0, None, None, None),
    ]


def test_duplicate_timestamp_keeps_last_value_even_if_null(spark):
    body = {"time": [ONE, None, 7, ONE], "pm2_5": [1, 2, 3, None], "pm10": [1, 2, 3, 4]}
    readings_df = ingest.explode_responses(
        payloads(spark, [make_response(1, "a", "air", body)])
    )
    assert collect_sorted_rows(readings_df, "observed_at", "pm2_5", "pm10") == [
        (ONE, None, 4.0)
    ]


@pytest.mark.parametrize(
    "body", ["{}", '{"hourly":null}', '{"hourly":[1]}', '{"hourly":{"time":"x"}}']
)
def test_response_without_timestamps_is_valid_but_yields_no_rows(spark, body):
    responses_df = payloads(spark, [make_response(1, "a", "air", body)])
    assert (
        ingest.filter_valid_responses(responses_df).count(),
        ingest.explode_responses(responses_df).count(),
    ) == (1, 0)


def test_merge_keeps_only_air_feed_timestamps(spark):
    readings_df = merged(
        spark,
        make_response(1, "a", "air", {"time": [ONE, TWO], "pm2_5": [1, 2]}),
        make_response(
            2, "a", "weather", {"time": [THREE, TWO], "temperature_2m": [30, 20]}
        ),
    )
    assert collect_sorted_rows(
        readings_df, "observed_at", "pm2_5", "temperature_2m"
    ) == [
        (ONE, 1.0, None),
        (TWO, 2.0, 20.0),
    ]


def test_fetch_requires_both_feeds_and_uses_first_valid_attempts(spark):
    responses = [
        make_response(1, "retried", "air", '{"hourly":{"ti'),
        make_response(3, "retried", "air", {"time": [TWO], "pm2_5": [3]}),
        make_response(2, "retried", "air", {"time": [ONE], "pm2_5": [2]}),
        make_response(4, "retried", "weather", "{}"),
        make_response(5, "corrupt", "air", {"time": [ONE]}),
        make_response(6, "corrupt", "weather", "<html>"),
        make_response(6, "corrupt", "weather", "<html>"),
        make_response(7, "halved", "weather", "{}"),
    ]
    assert collect_sorted_rows(merged(spark, *responses), "city_id", "pm2_5") == [
        ("retried", 2.0)
    ]
    assert collect_sorted_rows(ingest.skipped_fetches(payloads(spark, responses))) == [
        ("corrupt", RESPONSE_TIMESTAMP, "ok", "failed", 2),
        ("halved", RESPONSE_TIMESTAMP, "absent", "ok", 1),
    ]


def test_json_lines_preserve_raw_values_and_timestamps(spark):
    air = make_response(
        1,
        "a",
        "air",
        {"time": [ONE], "pm2_5": ["2.50"], "pm10": [1.25], "ozone": ["n/a"]},
        stamp="first",
    )
    weather = make_response(2, "a", "weather", "{}", stamp="first")
    row = raw_lines.to_json_lines(merged(spark, air, weather, verbatim=True)).first()
    fields = json.loads(row.line_text)
    assert (row.obs_date, fields["ingested_at"]) == ("2025-11-10", "first")
    assert [fields[name] for name in ("pm2_5", "pm10", "ozone", "us_aqi")] == [
        "2.50",
        1.25,
        "n/a",
        None,
    ]


def test_lines_are_accepted_or_rejected_with_first_matching_reason(spark):
    expected = {
        line("a", ONE, None, pm2_5="bad", unknown=1): None,
        line("", ONE): None,
        "  ": "blank",
        "404": "not_object",
        line(None, "soon"): "null_key",
        '{"CITY_ID":"a","observed_at":"2025-11-10T01:00"}': "null_key",
        line("a", ""): "bad_time",
        line("a", ONE, "later"): "bad_time",
    }
    parsed_df = raw_lines.parse_lines(log_lines(spark, {"x.jsonl": list(expected)}))
    assert dict(collect_sorted_rows(parsed_df, "line_text", "reason")) == expected
    assert collect_sorted_rows(
        raw_lines.get_accepted_readings(parsed_df), "city_id", "ingested_at", "pm2_5"
    ) == [
        ("", datetime(2025, 11, 10, 12), None),
        ("a", None, None),
    ]
    assert raw_lines.get_rejected_lines(parsed_df).count() == 5


def test_timestamps_are_deduplicated_without_aggregation(spark):
    body = {"time": [ONE, TWO, ONE, None, 7], "pm2_5": [1, 2, None, 4, 5]}
    readings_df = ingest.explode_responses(
        payloads(spark, [make_response(1, "a", "air", body)])
    )
    assert collect_sorted_rows(readings_df, "observed_at", "pm2_5") == [
        (ONE, None),
        (TWO, 2.0),
    ]
    assert (
        "Aggregate" not in readings_df._jdf.queryExecution().optimizedPlan().toString()
    )


def test_feeds_are_aligned_without_grouping_by_hour(spark):
    air = make_response(1, "a", "air", {"time": [ONE, TWO, THREE], "pm2_5": [1, 2, 3]})
    weather = make_response(
        2, "a", "weather", {"time": [ONE, THREE, ONE], "temperature_2m": [10, 30, 11]}
    )
    readings_df = merged(spark, air, weather)
    assert collect_sorted_rows(readings_df, "pm2_5", "temperature_2m") == [
        (1.0, 11.0),
        (2.0, None),
        (3.0, 30.0),
    ]
    assert (
        readings_df._jdf.queryExecution().optimizedPlan().toString().count("Aggregate")
        == 1
    )


def test_invalid_measures_with_numeric_prefix_parse_as_null(spark):
    invalid_values = ["1.5d", "1f", "1x1", "1_0", "1 2", "1,5", "1e999", "1\t", "0x1p3"]
    json_lines = [
        line(text, ONE, pm2_5=text)
        for text in ["12.5", "1e2", "7 ", "7.", *invalid_values]
    ]
    parsed_df = raw_lines.parse_lines(
        log_lines(spark, {"2025-11-10.jsonl": json_lines})
    )
    expected = {"12.5": 12.5, "1e2": 100.0, "7 ": 7.0, "7.": 7.0} | dict.fromkeys(
        invalid_values
    )
    assert dict(collect_sorted_rows(parsed_df, "city_id", "pm2_5")) == expected
