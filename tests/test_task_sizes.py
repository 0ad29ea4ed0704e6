"""Test that larger inputs produce more tasks, not larger ones. Limits are scaled down to a few KB of synthetic data."""

import re
from unittest.mock import Mock

import pytest

from airledger import session
from airledger.queries import history, models, quality, serving, streams, warehouse
from airledger.queries.snapshot import Snapshot
from airledger.streaming.replay import replay
from tests.building import ago, city, reading, write_snapshot

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"
SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"

SORTING_QUERIES = [
    streams.stream_daily_city,
    streams.stream_guideline_alerts,
    serving.export_csv,
    warehouse.fact_hourly,
    serving.latest_worst_first,
    warehouse.mart_latest_city,
    quality.model_assertions,
    models.pm25_imputation,
    models.reading_anomaly_scores,
    warehouse.stg_readings,
    history.latest_as_known,
    streams.stream_fact_upsert,
]


@pytest.fixture
def snapshot(spark, tmp_path, setting) -> str:
    setting(MAX_PARTITION_BYTES_KEY, "128m")
    setting(SHUFFLE_PARTITIONS_KEY, 1)
    rows = [
        reading("a", ago(hour), ago(hour), pm2_5=20.0 + hour % 7, pm10=40.0 + hour % 5)
        for hour in range(140, 200)
    ]
    return write_snapshot(
        spark, tmp_path, {"raw_readings": rows, "city_registry": [city("a")]}
    )


@pytest.fixture
def small_tasks(monkeypatch):
    monkeypatch.setattr(session, "MAX_SPLIT_BYTES", 2048)
    monkeypatch.setattr(session, "STORED_BYTES_PER_PARTITION", 2048)


def test_scan_and_shuffle_partitions_scale_with_input_size(
    spark, tmp_path, snapshot, small_tasks
):
    expected_partitions = -(-(tmp_path / "raw_readings.parquet").stat().st_size // 2048)
    assert (
        Snapshot(spark, snapshot).readings().rdd.getNumPartitions()
        == expected_partitions
        > 1
    )
    plan = (
        warehouse.stg_readings(spark, snapshot)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert re.search(rf"hashpartitioning\(.*, {expected_partitions}\)", plan)


def test_partition_tuning_skips_small_tables_and_preserves_finer_settings(
    spark, snapshot, setting
):
    Snapshot(spark, snapshot).readings()
    assert (
        spark.conf.get(MAX_PARTITION_BYTES_KEY),
        spark.conf.get(SHUFFLE_PARTITIONS_KEY),
    ) == ("128m", "1")
    setting(MAX_PARTITION_BYTES_KEY, "4MB")
    setting(SHUFFLE_PARTITIONS_KEY, 500)
    session.tune_partitions_for_size(spark, 2**30)
    assert (
        spark.conf.get(MAX_PARTITION_BYTES_KEY),
        spark.conf.get(SHUFFLE_PARTITIONS_KEY),
    ) == ("4MB", "500")


@pytest.mark.parametrize("query", SORTING_QUERIES)
def test_sorting_query_runs_with_bounded_partition_size(
    spark, snapshot, small_tasks, query
):
    assert query(spark, snapshot).collect()
    assert (
        spark.conf.get(MAX_PARTITION_BYTES_KEY) == "2048"
        and int(spark.conf.get(SHUFFLE_PARTITIONS_KEY)) > 1
    )


def test_replay_splits_rows_into_batches_without_sorting(spark, snapshot):
    job = Mock()
    raw_df = Snapshot(spark, snapshot).table("raw_readings")
    replay(raw_df, job)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    last_plan = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .last()
        .physicalPlanDescription()
    )
    assert "WriteFiles" in last_plan and "Sort" not in last_plan
    assert job.catch_up.call_count == 2
