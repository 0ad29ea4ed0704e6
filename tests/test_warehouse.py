from dataclasses import replace
from datetime import date, datetime

import pytest

from airledger import schemas
from airledger.operators import dashboard, marts, star
from airledger.operators.compare import row_differences
from airledger.operators.staging import latest_versions, to_typed_readings
from airledger.plans.incremental import DailyMart, FactTable, apply_edits
from airledger.plans.warehouse import TABLES, Warehouse
from airledger.session import create_small_dataframe
from airledger.sources.tables import TablePartition, UnpartitionedTable
from tests import awkward
from tests.building import (
    NOW,
    SETTINGS,
    ago,
    cities,
    city,
    facts,
    make_raw_readings,
    reading,
    registry,
    collect_sorted_rows,
    series,
    make_typed_readings,
)
from tests.comparing import assert_tables_equal


def test_deduplication_keeps_entire_latest_row(spark):
    rows = [
        reading("newer null", NOW, ago(2), pm2_5=5.0, pm10=5.0),
        reading("newer null", NOW, ago(1), pm10=1.0),
        reading("unstamped", NOW, None, pm2_5=9.0),
        reading("unstamped", NOW, ago(99), pm2_5=1.0),
        reading("tied", NOW, pm2_5=1.0, pm10=9.0),
        reading("tied", NOW, pm2_5=2.0, pm10=3.0),
        reading("tied", NOW, pm2_5=float("nan"), pm10=4.0),
        reading(None, NOW),
        reading("no hour", None),
    ]
    expected = [("newer null", None, 1.0), ("tied", 2.0, 3.0), ("unstamped", 1.0, None)]
    for input_rows in (rows, rows[::-1] * 2):
        assert (
            collect_sorted_rows(
                latest_versions(make_typed_readings(spark, input_rows)),
                "city_id",
                "pm2_5",
                "pm10",
            )
            == expected
        )


@pytest.mark.parametrize("through", ["ingested_at", "pm2_5", "us_aqi"])
def test_pruning_trailing_measure_columns_preserves_latest_versions(spark, through):
    raw_df = make_raw_readings(spark, awkward.readings())
    pruned_df = latest_versions(to_typed_readings(raw_df, through))
    assert pruned_df.columns[-1] == through
    assert_tables_equal(
        pruned_df, latest_versions(to_typed_readings(raw_df)).select(pruned_df.columns)
    )


def test_date_dimension_has_no_gaps_and_configurable_weekend(spark):
    readings_df = make_typed_readings(
        spark,
        [reading("a", datetime(2024, 1, 4, 23)), reading("b", datetime(2024, 1, 7))],
    )
    assert collect_sorted_rows(
        star.date_dimension(readings_df, SETTINGS), "day", "day_name", "is_weekend"
    ) == [
        (4, "Thursday", False),
        (5, "Friday", True),
        (6, "Saturday", True),
        (7, "Sunday", False),
    ]
    custom_weekend_df = star.date_dimension(
        readings_df, replace(SETTINGS, weekend_days=("Sunday",))
    )
    assert collect_sorted_rows(custom_weekend_df.filter("is_weekend"), "day") == [(7,)]


def test_daily_mart_counts_null_hours_and_excludes_forecasts(spark):
    facts_df = facts(spark, series("a", ago(3), [10.0, 20.0, None, 15.0, 500.0]))
    daily_df = marts.build_daily_city(facts_df, cities(spark, "a"), SETTINGS)
    assert collect_sorted_rows(facts_df, "observed_at", "exceeds_who_pm25")[2:] == [
        (ago(1), None),
        (NOW, False),
        (ago(-1), True),
    ]
    assert collect_sorted_rows(daily_df, "hours_observed", "hours_above_who") == [
        (4, 1)
    ]
    assert collect_sorted_rows(daily_df, "avg_pm2_5", "max_pm2_5", "avg_pm10") == [
        (15.0, 20.0, None)
    ]


def test_latest_city_mart_keeps_null_readings_and_excludes_forecasts(spark):
    facts_df = facts(
        spark,
        series("a", ago(1), [1.0, None, 3.0])
        + series("only forecasts", ago(-1), [4.0]),
    )
    latest_df = marts.build_latest_city(
        facts_df, cities(spark, "a", "only forecasts"), SETTINGS
    )
    assert collect_sorted_rows(latest_df, "city_id", "observed_at", "pm2_5") == [
        ("a", NOW, None)
    ]


def test_warehouse_build_is_persisted_queryable_and_idempotent(spark, root):
    rows = awkward.readings()
    registry_df = registry(spark, *awkward.REGISTRY)
    models = {
        "worst_hours": "SELECT city_id, max(us_aqi) AS peak FROM fact_hourly_air_quality GROUP BY city_id"
    }
    first_build = Warehouse(root).build(
        make_typed_readings(spark, rows), registry_df, SETTINGS, models
    )
    Warehouse(root).build(
        make_typed_readings(spark, rows[::-1] + rows[:99]).repartition(3),
        registry_df,
        SETTINGS,
        models,
    )

    second_build = Warehouse(root).open()
    assert set(second_build) == {*TABLES, "worst_hours"}
    for table_name in second_build:
        assert_tables_equal(second_build[table_name], first_build[table_name])
    ranking_df = dashboard.city_ranking(second_build["mart_daily_city"])
    assert_tables_equal(
        spark.sql(dashboard.city_means_sql()), ranking_df.drop("sort_pos")
    )


def test_failed_build_keeps_previous_release_current(spark, root):
    Warehouse(root).build(
        make_typed_readings(spark, []), registry(spark, "a"), SETTINGS
    )
    conflicting_models = {"dim_city": "SELECT 1"}
    with pytest.raises(ValueError, match="name of a model"):
        Warehouse(root).build(
            make_typed_readings(spark, [reading("a", NOW)]),
            registry(spark, "a"),
            SETTINGS,
            conflicting_models,
        )
    assert Warehouse(root).open()["fact_hourly"].isEmpty()


def test_tables_are_compared_as_multisets(spark):
    left_df, right_df = (
        create_small_dataframe(spark, [(v,) for v in values], "x int")
        for values in ([1, 1, None], [1, None, 2, 2])
    )
    assert collect_sorted_rows(row_differences(left_df, right_df)) == [
        (3, 4, 1, 2, False)
    ]


def test_merge_rewrites_only_affected_partitions_and_is_idempotent(spark, root):
    fact_table = FactTable(root)
    cities_df = cities(spark, "a")
    fact_table.merge(
        make_typed_readings(
            spark, [reading("a", ago(h), ago(5), pm2_5=1.0) for h in (0, 1, 48)]
        ),
        cities_df,
        SETTINGS,
    )
    batch = [
        reading("a", NOW, ago(4), pm2_5=2.0),
        reading("a", ago(1), ago(6), pm2_5=3.0),
        reading("ghost", ago(48)),
    ]
    for _ in range(2):
        assert fact_table.merge(
            make_typed_readings(spark, batch), cities_df, SETTINGS
        ) == {TablePartition(NOW.date(), bucket=0)}
        assert collect_sorted_rows(fact_table.table.read(), "observed_at", "pm2_5") == [
            (ago(48), 1.0),
            (ago(1), 1.0),
            (NOW, 2.0),
        ]


def test_daily_mart_reflects_as_of_changes_without_new_rows(spark, root):
    mart = DailyMart(root)
    cities_df = cities(spark, "a")
    empty_df = make_typed_readings(spark, [])
    yesterday_settings = replace(SETTINGS, as_of=ago(15))
    mart.refresh(
        make_typed_readings(spark, series("a", ago(15), [1.0, 2.0, 3.0])),
        cities_df,
        yesterday_settings,
    )

    mart.refresh(empty_df, cities_df, SETTINGS)
    assert collect_sorted_rows(mart.table.read(), "date_key", "avg_pm2_5") == [
        (date(2025, 11, 9), 1.5),
        (date(2025, 11, 10), 3.0),
    ]
    mart.refresh(empty_df, cities_df, yesterday_settings)
    assert collect_sorted_rows(mart.table.read(), "date_key", "avg_pm2_5") == [
        (date(2025, 11, 9), 1.0)
    ]


def test_applying_registry_edits_is_idempotent(spark, root):
    registry_table = UnpartitionedTable(root)
    edits_df = create_small_dataframe(spark, awkward.EDITS, schemas.REGISTRY_EDITS)
    registry_table.replace(registry(spark, "alba", "brin", "cora"))
    actions = collect_sorted_rows(
        apply_edits(registry_table, edits_df), "city_id", "name", "merge_action"
    )
    assert actions == [
        ("alba", None, "updated"),
        ("cora", "Cora", "kept"),
        ("ghost", "Ghost", "inserted"),
    ]

    first_result_df = registry_table.read()
    apply_edits(registry_table, edits_df)
    assert_tables_equal(registry_table.read(), first_result_df)


def test_headline_figures_count_each_grid_cell_once(spark):
    cities_df = cities(
        spark,
        city("a", aqi_grid="x"),
        city("b", aqi_grid="x"),
        city("c", name=None),
        "d",
        "e",
    )
    aqi_by_city = {"a": 80.0, "b": 60.0, "c": 100.5, "d": 100.5, "e": None}
    facts_df = facts(
        spark,
        [reading(city_id, NOW, us_aqi=aqi) for city_id, aqi in aqi_by_city.items()],
    )
    metrics_df = dashboard.headline_figures(
        marts.build_latest_city(facts_df, cities_df, SETTINGS),
        marts.health(facts_df, SETTINGS),
    )
    assert collect_sorted_rows(metrics_df) == [(5, 5, "D", 101, 87, 3)]


def test_grid_cell_trend_series_is_dense_and_uses_first_city_per_date(spark):
    cities_df = cities(spark, city("a", aqi_grid="x"), city("b", aqi_grid="x"), "c")
    rows = [
        reading("a", NOW),
        reading("b", NOW, pm2_5=1.0),
        reading("b", ago(13 * 24), pm2_5=2.0),
    ]
    rows += [reading("c", NOW, pm2_5=3.0), reading("c", ago(14 * 24), pm2_5=4.0)]
    recent_df = dashboard.recent_daily_means(
        marts.build_daily_city(facts(spark, rows), cities_df, SETTINGS), SETTINGS
    )
    trend_df = dashboard.trend_chart_series(
        recent_df,
        dashboard.cell_labels(dashboard.cell_members(recent_df, cities_df)),
        SETTINGS,
    )
    assert collect_sorted_rows(
        trend_df, "label", "date_key", "avg_pm2_5", "date_count"
    ) == [
        ("A / B", date(2025, 10, 28), 2.0, 2),
        ("A / B", date(2025, 11, 10), None, 2),
        ("C", date(2025, 10, 28), None, 2),
        ("C", date(2025, 11, 10), 3.0, 2),
    ]
