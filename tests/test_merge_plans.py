"""Test the shuffle behaviour of merging a batch of synthetic readings into stored tables."""

import re
from datetime import datetime

import pytest
from pyspark.sql import DataFrameWriter

from airledger.plans import incremental
from airledger.plans.incremental import DailyMart, FactTable, GuidelineAlerts
from tests.building import (
    SETTINGS,
    ago,
    cities,
    facts,
    reading,
    series,
    make_typed_readings,
)
from tests.comparing import assert_tables_equal

READINGS = [
    row
    for name in "ab"
    for row in series(name, datetime(2025, 11, 1), [20.0] * 60, ingested_at=ago(9))
]
CORRECTIONS = [
    reading("a", datetime(2025, 11, 2, 3), ago(hour), pm2_5=50.0 + hour, us_aqi=120.0)
    for hour in range(12)
]


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of each Parquet write, in order."""
    plans = []
    original_parquet = DataFrameWriter.parquet

    def capture_plan_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_parquet(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


def test_batch_is_shuffled_and_written_once(spark, root, written_plans):
    target = FactTable(root)
    target.merge(
        make_typed_readings(spark, READINGS + CORRECTIONS),
        cities(spark, "a", "b"),
        SETTINGS,
    )
    assert [len(re.findall(r"\bExchange ", plan)) for plan in written_plans] == [1]
    assert_tables_equal(target.table.read(), facts(spark, READINGS + CORRECTIONS))


def test_skewed_key_is_partially_deduplicated_before_first_shuffle(
    spark, root, written_plans, monkeypatch
):
    monkeypatch.setattr(incremental, "FLOOD_SAMPLE", 1.0)
    monkeypatch.setattr(incremental, "VERSIONS_PER_TASK", 10)
    target = FactTable(root)
    target.merge(
        make_typed_readings(spark, READINGS + CORRECTIONS),
        cities(spark, "a", "b"),
        SETTINGS,
    )
    assert re.search(r"WindowGroupLimit .* Partial", written_plans[0])
    assert_tables_equal(target.table.read(), facts(spark, READINGS + CORRECTIONS))


@pytest.mark.parametrize("kind", [DailyMart, GuidelineAlerts])
def test_changed_days_over_broadcast_limit_are_semi_joined_after_aggregation(
    spark, root, written_plans, monkeypatch, setting, kind
):
    monkeypatch.setattr(incremental, "MAX_BROADCAST_DAYS", 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    target = kind(root)
    cities_df = cities(spark, "a", "b")
    for batch in (READINGS, CORRECTIONS):
        target.refresh(make_typed_readings(spark, batch), cities_df, SETTINGS)
    assert written_plans[-1].rindex("LeftSemi") < written_plans[-1].index(
        "partial_count"
    )
    assert_tables_equal(
        target.table.read(),
        target.derive(facts(spark, READINGS + CORRECTIONS), cities_df, SETTINGS),
    )


def test_derived_columns_are_computed_after_shuffle(spark, root, written_plans):
    target = FactTable(root, buckets=2)
    for batch in (READINGS, CORRECTIONS):
        target.merge(
            make_typed_readings(spark, batch), cities(spark, "a", "b"), SETTINGS
        )
    post_shuffle, _, pre_shuffle = written_plans[-1].partition(
        "Exchange rangepartitioning"
    )
    assert "hour_of_day_local" in post_shuffle and not re.search(
        "hour_of_day|aqi_category|exceeds_who_pm25", pre_shuffle
    )
    assert_tables_equal(target.table.read(), facts(spark, READINGS + CORRECTIONS))


def test_deduplication_and_file_ordering_share_one_sort(spark, root, written_plans):
    FactTable(root).merge(
        make_typed_readings(spark, READINGS + CORRECTIONS),
        cities(spark, "a", "b"),
        SETTINGS,
    )
    assert len(re.findall(r"\bSort \[", written_plans[-1])) == 1


@pytest.mark.parametrize("kind", [DailyMart, GuidelineAlerts])
def test_merge_task_count_scales_with_new_and_existing_rows(
    spark, root, written_plans, monkeypatch, kind
):
    monkeypatch.setattr(incremental, "ROWS_PER_MERGE_TASK", 10)
    target = kind(root)
    cities_df = cities(spark, "a", "b")
    for batch in (READINGS, CORRECTIONS):
        target.refresh(make_typed_readings(spark, batch), cities_df, SETTINGS)
    assert re.findall(
        r"rangepartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", "".join(written_plans)
    ) == ["12", "6"]
    assert_tables_equal(
        target.table.read(),
        target.derive(facts(spark, READINGS + CORRECTIONS), cities_df, SETTINGS),
    )
