"""Test streaming jobs one micro-batch at a time: corrections, late data, an advancing clock and restarts."""

from dataclasses import replace
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from airledger import schemas
from airledger.plans.incremental import DailyMart
from airledger.scaling import skew
from airledger.session import create_small_dataframe
from airledger.sources.raw_folder import RawFolder
from airledger.sources.tables import DatePartitionedTable, UnpartitionedTable
from airledger.streaming.job import StreamJob
from airledger.streaming.landing import IngestStream, RawFolderStream
from airledger.streaming.monitors import (
    GuidelineAlertStream,
    RunQualityStream,
    SilenceAlertStream,
)
from airledger.streaming.warehouse import DailyMartStream, LatestCityStream
from tests.building import (
    NOW,
    SETTINGS,
    ago,
    backdate,
    cities,
    line,
    log_lines,
    reading,
    make_response,
    collect_sorted_rows,
    series,
)


def run_stream_batch(
    job: StreamJob, rows: list[tuple], schema: str = schemas.RAW_READINGS
):
    """Append rows to the job's input directory, run it from its checkpoint, and return its output table."""
    spark = job.root.spark
    input_path = (job.root / "inbox").path
    if rows:
        create_small_dataframe(spark, rows, schema).coalesce(1).write.mode(
            "append"
        ).parquet(input_path)
    job.catch_up(spark.readStream.schema(schema).parquet(input_path))
    return job.result()


@pytest.fixture
def deliver_and_die(monkeypatch):
    """Like ``run_stream_batch``, but fail the job right after its first write, before Spark commits the batch."""

    def run_failing_batch(
        job: StreamJob,
        rows: list[tuple],
        schema: str,
        table_cls: type,
        method_name: str,
    ) -> None:
        original_write = getattr(table_cls, method_name)

        def write_then_fail(*args, **kwargs):
            original_write(*args, **kwargs)
            raise InterruptedError

        with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
            patcher.setattr(table_cls, method_name, write_then_fail)
            run_stream_batch(job, rows, schema)

    return run_failing_batch


def test_feeds_join_across_batches_and_earlier_attempt_takes_precedence(
    root, deliver_and_die
):
    job = IngestStream(root, SETTINGS)
    schema = schemas.FEED_PAYLOADS
    assert run_stream_batch(
        job,
        [make_response(5, "a", "air", {"time": ["2025-11-09T01:00"], "pm2_5": [5]})],
        schema,
    ).isEmpty()
    joined_df = run_stream_batch(job, [make_response(6, "a", "weather", "{}")], schema)
    assert collect_sorted_rows(joined_df, "obs_date", "pm2_5") == [("2025-11-09", 5.0)]

    earlier_response = make_response(
        4, "a", "air", {"time": ["2025-11-10T01:00"], "pm2_5": [4]}
    )
    deliver_and_die(
        job, [earlier_response], schema, DatePartitionedTable, "replace_dates"
    )
    assert collect_sorted_rows(
        run_stream_batch(job, [], schema), "obs_date", "pm2_5"
    ) == [("2025-11-10", 4.0)]


def test_archiving_ingested_file_leaves_output_unchanged(spark, root):
    # The second line is deliberately malformed JSON.
    files = {"2025-11-01.jsonl": [line("a", "2025-11-01T01:00"), "{torn"]}
    raw_folder = RawFolder(root / "raw").restore(log_lines(spark, files))
    job = RawFolderStream(root / "job", SETTINGS)
    for _ in range(2):
        query = job.start(raw_folder.watch(files_per_batch=1), availableNow=True)
        query.awaitTermination()
        assert query.lastProgress.numInputRows == 2
        assert (
            job.result().count(),
            collect_sorted_rows(job.quarantine.read(), "line_text"),
        ) == (1, [("{torn",)])
        raw_folder.compact(SETTINGS.first_plain_day)


def test_backfill_recomputes_day_after_failure_between_table_writes(
    spark, root, deliver_and_die
):
    job = DailyMartStream(root, cities(spark, "a"), SETTINGS)
    run_stream_batch(
        job,
        series("a", ago(480), [10.0, 30.0], ingested_at=ago(400))
        + [reading("a", NOW, pm2_5=1.0)],
    )
    deliver_and_die(
        job,
        [reading("a", ago(479), pm2_5=2.0)],
        schemas.RAW_READINGS,
        DatePartitionedTable,
        "replace_dates",
    )
    assert collect_sorted_rows(job.result(), "max_pm2_5") == [(1.0,), (30.0,)]
    assert collect_sorted_rows(
        run_stream_batch(job, []), "hours_observed", "avg_pm2_5", "max_pm2_5"
    ) == [(1, 1.0, 1.0), (2, 6.0, 10.0)]


@pytest.mark.parametrize(
    "broadcast_bytes",
    [skew.MAX_BROADCAST_BYTES, 0],
    ids=["small registry", "large registry"],
)
def test_rows_are_counted_exactly_once_across_restarts(
    spark, root, deliver_and_die, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_BYTES", broadcast_bytes)
    job = RunQualityStream(root, cities(spark, "a"), SETTINGS)
    deliver_and_die(
        job,
        [reading("a", NOW), reading("ghost", NOW, None)],
        schemas.RAW_READINGS,
        UnpartitionedTable,
        "replace",
    )
    run_stream_batch(job, [reading("a", NOW)])
    slot_counts_df = run_stream_batch(job, [])
    assert collect_sorted_rows(
        slot_counts_df, "slot_start", "row_count", "unknown_city"
    ) == [(None, 1, 1), (ago(1), 2, 0)]


def test_forecast_becomes_latest_only_when_clock_reaches_its_event_time(spark, root):
    clock = [NOW]
    job = LatestCityStream(root, cities(spark, "a"), SETTINGS, clock=lambda: clock[0])
    assert collect_sorted_rows(
        run_stream_batch(job, series("a", ago(1), [1.0, 2.0, 3.0, 4.0])), "pm2_5"
    ) == [(2.0,)]
    clock[0] = ago(-1)
    assert collect_sorted_rows(
        run_stream_batch(job, [reading("a", ago(9), pm2_5=9.0)]), "pm2_5"
    ) == [(3.0,)]


def test_silence_alerts_are_opened_closed_split_and_retracted(spark, root):
    job = SilenceAlertStream(root, cities(spark, "a", "never seen"), SETTINGS)

    def ingest_and_get_alerts(*hours_ago: int) -> list[tuple]:
        return collect_sorted_rows(
            run_stream_batch(
                job, [reading("a", None, ago(hours)) for hours in hours_ago]
            ),
            "last_seen",
            "resumed_at",
        )

    assert ingest_and_get_alerts(100, -1) == [(ago(100), None)]
    assert ingest_and_get_alerts(20) == [(ago(100), ago(20))]
    assert ingest_and_get_alerts(64) == [(ago(100), ago(64)), (ago(64), ago(20))]
    assert ingest_and_get_alerts(65, 64) == [(ago(64), ago(20))]


def test_near_future_ingestion_timestamp_counts_once_clock_passes_it(spark, root):
    clock = [ago(25)]
    job = SilenceAlertStream(root, cities(spark, "a"), SETTINGS, clock=lambda: clock[0])
    assert run_stream_batch(
        job, [reading("a", None, ago(50)), reading("a", None, ago(25 - 5 / 3600))]
    ).isEmpty()
    clock[0] = NOW
    assert job.result().isEmpty()
    assert run_stream_batch(job, [reading("a", None, NOW)]).isEmpty()


def test_ingests_raw_file_with_old_modification_time(root, tmp_path):
    (tmp_path / "raw").mkdir()
    job = RawFolderStream(root / "job", SETTINGS)
    for day, age_days in (("2025-11-10", 0), ("2025-10-11", 30)):
        file = tmp_path / "raw" / f"{day}.jsonl"
        file.write_text(line("a", f"{day}T01:00"))
        backdate(file, age_days)
        job.catch_up(RawFolder(root / "raw").watch(files_per_batch=10))
    assert job.result().count() == 2


def test_late_row_rewrites_only_its_city_bucket_in_date_partition(spark, root):
    city_ids = [f"c{i}" for i in range(20)]
    job = DailyMartStream(root, cities(spark, *city_ids), SETTINGS)
    run_stream_batch(
        job, [reading(city_id, ago(480), ago(400), pm2_5=1.0) for city_id in city_ids]
    )
    tables = DailyMart(root).facts.table, DailyMart(root).table
    files_per_table = [set(table.read().inputFiles()) for table in tables]

    job.settings = replace(SETTINGS, city_buckets=7)
    daily_df = run_stream_batch(job, [reading("c3", ago(480), pm2_5=5.0)])
    assert dict(collect_sorted_rows(daily_df, "city_id", "avg_pm2_5")) == {
        **dict.fromkeys(city_ids, 1.0),
        "c3": 5.0,
    }
    for table, files_before in zip(tables, files_per_table):
        assert (
            len({Path(file).parent for file in files_before}) == SETTINGS.city_buckets
        )
        assert (
            len(
                {
                    Path(file).parent
                    for file in files_before - set(table.read().inputFiles())
                }
            )
            == 1
        )


def test_correction_retracts_previous_day_guideline_alerts(spark, root):
    job = GuidelineAlertStream(root, cities(spark, "a"), SETTINGS)
    start = datetime(2025, 11, 8, 18)
    alerts_df = run_stream_batch(
        job, series("a", start, [15.0] * 17 + [15.1], ingested_at=ago(1))
    )
    assert collect_sorted_rows(alerts_df, "period_start") == [
        (datetime(2025, 11, 8, 12),),
        (start,),
    ]
    assert run_stream_batch(
        job, [reading("a", datetime(2025, 11, 9, 11), pm2_5=15.0)]
    ).isEmpty()
