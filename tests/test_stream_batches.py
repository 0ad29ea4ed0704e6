"""Test which rows of a micro-batch are materialized before the merge, using synthetic readings."""

import pytest

from airledger.operators.staging import latest_versions, latest_version_order
from airledger.scaling import ranking
from airledger.schemas import READING_KEY
from airledger.streaming.monitors import GuidelineAlertStream
from airledger.streaming.replay import replay
from airledger.streaming.warehouse import DailyMartStream, FactStream
from tests.building import (
    SETTINGS,
    ago,
    cities,
    make_raw_readings,
    reading,
    collect_sorted_rows,
    make_typed_readings,
)
from tests.comparing import assert_tables_equal


@pytest.mark.parametrize("kind", [FactStream, DailyMartStream, GuidelineAlertStream])
def test_versions_are_deduplicated_within_file_before_merge(
    spark, root, monkeypatch, kind
):
    rows = [
        reading(city_id, ago(20), ago(age), pm2_5=float(age))
        for age in (3, 1, 5, 2)
        for city_id in "ab"
    ]
    job = kind(root, cities(spark, "a", "b"), SETTINGS)
    merged_rows = []
    original_apply = job.apply

    def capture_and_apply(batch_df, settings) -> None:
        merged_rows.extend(collect_sorted_rows(batch_df, "city_id", "pm2_5"))
        original_apply(batch_df, settings)

    monkeypatch.setattr(job, "apply", capture_and_apply)
    replay(make_raw_readings(spark, rows).coalesce(1), job, deliveries=1)
    assert merged_rows == [("a", 1.0), ("b", 1.0)]


@pytest.mark.parametrize("rows_per_batch", [1, 3, 1000])
def test_local_deduplication_preserves_latest_versions(spark, setting, rows_per_batch):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", rows_per_batch)
    versions = [
        (None, 9.0),
        (ago(2), 8.0),
        (ago(1), None),
        (ago(1), 3.0),
        (ago(1), 4.0),
        (ago(1), 4.0),
    ]
    rows = [
        reading(city_id, ago(count), ingested_at, pm2_5=value)
        for city_id in ("a", "A", "a ")
        for count in range(1, len(versions) + 1)
        for ingested_at, value in versions[:count]
    ]
    readings_df = make_typed_readings(spark, rows).repartition(2)
    pruned_df = ranking.prune_duplicates_locally(
        readings_df, READING_KEY, latest_version_order(readings_df)
    )
    assert_tables_equal(latest_versions(pruned_df), latest_versions(readings_df))
