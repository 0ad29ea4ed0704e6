"""Test that each data quality check passes on a valid warehouse and fails on an injected fault."""

import pytest
from pyspark.sql.functions import expr

from airledger.plans.warehouse import derive_tables, keep_facts_and_marts
from airledger.quality import probes
from airledger.quality.checks import ERROR, WARN, Check, QualityGateError, evaluate
from airledger.quality.rules import append_rule_results
from airledger.quality.suites import FACTS, gate_checks, model_assertions
from airledger.schemas import CHECK_RULES
from airledger.session import create_small_dataframe
from tests.building import SETTINGS, ago, registry, series, make_typed_readings

CITY_IDS = "abcdef"
CHECKS = {check.name: check for check in gate_checks(SETTINGS) + model_assertions()}


def changed(column: str, value_expr: str, condition: str = "true"):
    return lambda df: df.withColumn(
        column, expr(f"if({condition}, {value_expr}, {column})")
    )


def only(condition: str):
    return lambda df: df.filter(condition)


def last_hours_predicate(hours: int) -> str:
    return f"observed_at > TIMESTAMP_NTZ '{ago(hours)}'"


# Check name -> (target table, transform that injects the fault, expected check value).
FAULTS = {
    "fact table is not empty": (FACTS, only("false"), 1),
    "no null keys": (FACTS, changed("city_id", "null", last_hours_predicate(1)), 6),
    "grain is unique": (
        FACTS,
        lambda df: df.union(df).filter(last_hours_predicate(1)).union(df),
        6,
    ),
    "referential integrity": ("dim_city", only("city_id != 'a'"), 25),
    "pm2_5 within plausible range": (
        FACTS,
        changed("pm2_5", "2000.1", last_hours_predicate(1)),
        6,
    ),
    "temperature within plausible range": (
        FACTS,
        changed("temperature_c", "-20.1", last_hours_predicate(2)),
        12,
    ),
    "latest readings are observations, not forecasts": (
        "mart_latest_city",
        changed("observed_at", "observed_at + INTERVAL 1 HOUR"),
        6,
    ),
    "daily averages exclude forecast hours": (
        "mart_daily_city",
        changed("date_key", "date_key + 1"),
        6,
    ),
    "data is fresh": (
        FACTS,
        changed("ingested_at", "ingested_at - INTERVAL 36 HOURS"),
        1,
    ),
    "all cities reporting": (
        FACTS,
        changed("observed_at", "observed_at - INTERVAL 48 HOURS", "city_id = 'a'"),
        1,
    ),
    "no undeclared duplicate grid cells": (
        FACTS,
        changed("pm2_5", "null", "city_id <= 'c'"),
        3,
    ),
    "pm2_5 mostly populated": (
        FACTS,
        changed("pm2_5", "null", last_hours_predicate(5)),
        1,
    ),
    "accepted_categories": (
        FACTS,
        changed("aqi_category", "'Fine'", last_hours_predicate(1)),
        6,
    ),
    "local_hours": (
        "mart_hourly_profile",
        changed("hour_of_day_local", "24", "hour_of_day_local = 0"),
        2,
    ),
    "cities_present": (FACTS, only("city_id != 'a'"), 1),
    "cells_filled": ("dim_city", changed("aqi_grid", "null", "city_id = 'a'"), 1),
    "marts_filled": ("mart_latest_city", only("false"), 1),
}


@pytest.fixture(scope="module")
def tables(spark):
    """Warehouse tables for six cities with 25 hourly readings each, including plausible-range boundary values."""
    rows = []
    for index, city_id in enumerate(CITY_IDS):
        rows += series(
            city_id,
            ago(24),
            [0.0, 2000.0] + [float(index)] * 23,
            us_aqi=40.0,
            temperature_2m=-20.0,
        )
    return derive_tables(
        make_typed_readings(spark, rows),
        registry(spark, *CITY_IDS),
        SETTINGS,
        keep_facts_and_marts,
    )


def test_valid_warehouse_passes_all_checks(tables):
    report = evaluate(tables, list(CHECKS.values()))
    assert [(result.name, result.passed) for result in report.results] == [
        (name, True) for name in FAULTS
    ]


@pytest.mark.parametrize("name", CHECKS)
def test_check_detects_injected_fault(tables, name):
    table_name, inject_fault, expected_value = FAULTS[name]
    (result,) = evaluate(
        {**tables, table_name: inject_fault(tables[table_name])}, [CHECKS[name]]
    ).results
    assert (result.passed, result.value) == (False, expected_value)


def test_quality_gate_reports_all_errors_and_ignores_warnings(tables):
    failing_probe = probes.count_violations(FACTS, "true")
    evaluate(tables, [Check("mild", failing_probe, WARN)]).enforce()
    with pytest.raises(QualityGateError, match="first.*second") as exc_info:
        evaluate(
            tables,
            [
                Check("first", failing_probe),
                Check("mild", failing_probe, WARN),
                Check("second", failing_probe),
            ],
        ).enforce()
    assert "mild" not in str(exc_info.value)
    assert [result.check_no for result in exc_info.value.report.failed(ERROR)] == [1, 3]


def test_sql_checks_handle_nulls_and_inverted_expectations(tables):
    checks = [
        Check("null", probes.sql("SELECT cast(NULL AS int)")),
        Check("no row", probes.sql("SELECT 1 WHERE false")),
        Check("wanted", probes.sql("SELECT 2"), expect_zero=False),
        Check("wanted but absent", probes.sql("SELECT 0"), expect_zero=False),
    ]
    assert [result.passed for result in evaluate(tables, checks).results] == [
        True,
        True,
        True,
        False,
    ]


def test_quality_gate_includes_declarative_rules(spark, tables):
    rules = [
        (7, "no frost", "temperature_c", "outside", 0.0, None, True, ERROR, None),
        (
            3,
            "ozone is not collected",
            "ozone",
            "missing",
            None,
            None,
            False,
            ERROR,
            "inverted",
        ),
    ]
    builtin_report = evaluate(tables, [CHECKS["no null keys"]])
    report = append_rule_results(
        builtin_report, tables[FACTS], create_small_dataframe(spark, rules, CHECK_RULES)
    )
    assert [result[:4] for result in report.results[1:]] == [
        (2, "ozone is not collected", True, 150),
        (3, "no frost", False, 150),
    ]
    assert builtin_report.ok and not report.ok


def test_check_rejects_invalid_severity():
    with pytest.raises(ValueError, match="severity"):
        Check("x", probes.sql("SELECT 1"), "eror")
