"""Test the I/O and shuffle behaviour of a refresh on a synthetic network."""

from datetime import date, datetime, timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql.functions import spark_partition_id

from airledger.operators import star
from airledger.operators.staging import latest_versions_by_date
from airledger.plans.landing import land
from airledger.plans.refresh import Refresh, Site
from airledger.session import create_small_dataframe
from airledger.sources.raw_folder import RawFolder
from tests.building import (
    NOW,
    SETTINGS,
    ago,
    payloads,
    reading,
    registry,
    make_response,
    collect_sorted_rows,
    series,
    make_typed_readings,
)


def test_only_open_days_are_landed_uncompressed(spark, root, monkeypatch):
    monkeypatch.setattr(RawFolder, "compact", lambda *_: [])
    expected_suffixes = {
        "2025-09-31": ".txt",
        "2025-11-06": ".gz",
        "2025-11-07": ".txt",
    }
    late_timestamps = [
        (datetime(2025, 11, 6) + timedelta(seconds=second)).isoformat()
        for second in range(10_000)
    ]
    hourly_data = {
        "time": ["2025-09-31T05:00", *late_timestamps, "2025-11-07T05:00"],
        "pm2_5": [1.0, 2.0, 3.0],
    }
    responses_df = payloads(
        spark,
        [
            make_response(1, "a", "air", hourly_data),
            make_response(2, "a", "weather", "{}"),
        ],
    )
    folder = Refresh(Site(root), SETTINGS, responses_df).run("extract").site.raw
    part_files = [
        (s.file_name, part.suffix)
        for s in folder.segments()
        for part in Path(s.location.path).rglob("part-*")
    ]
    assert part_files == [
        (f"{day}.jsonl", suffix) for day, suffix in expected_suffixes.items()
    ]
    assert collect_sorted_rows(folder.log_lines(), "file_name") == [
        (f"{timestamp[:10]}.jsonl",) for timestamp in hourly_data["time"]
    ]


def test_interrupted_append_resumes_for_closed_and_open_days(spark, root, kill):
    rows = [
        ("2025-11-05", "late"),
        *[("2025-11-06", "late too")] * 10_000,
        ("2025-11-07", "on time"),
    ]
    folder = RawFolder(root)
    lines_df = create_small_dataframe(spark, rows, "obs_date string, line_text string")
    kill(
        lambda: folder.append(lines_df, batch="one", first_plain_day=date(2025, 11, 7)),
        "2025-11-05",
    )
    assert folder.resume_append("one") == sorted({day for day, _ in rows})
    assert collect_sorted_rows(folder.log_lines()) == [
        (f"{day}.jsonl", text) for day, text in rows
    ]


def test_staging_spreads_date_across_partitions_and_colocates_each_city_day(
    spark, setting, many_partitions
):
    setting("spark.sql.shuffle.partitions", 64)
    rows = [
        row
        for city_id in "abcdefgh"
        for row in series(city_id, datetime(2025, 11, 1), [20.0] * 24)
    ]
    staged_df = latest_versions_by_date(
        make_typed_readings(spark, rows), may_be_flooded=False
    )
    city_partitions = set(
        collect_sorted_rows(staged_df.select("city_id", spark_partition_id()))
    )
    assert sorted(city_id for city_id, _ in city_partitions) == list("abcdefgh")
    assert len({partition_id for _, partition_id in city_partitions}) > 1


@pytest.mark.parametrize(
    "delivered, days, skipped",
    [(0, [], 0), (2, ["2025-11-01"], 0), (3, ["2025-11-01"], 1)],
)
def test_landing_does_not_rescan_to_count_rows(
    spark, root, caplog, delivered, days, skipped
):
    air_response = make_response(1, "a", "air", {"time": ["2025-11-01T05:00", None]})
    responses_df = payloads(
        spark,
        [
            air_response,
            make_response(2, "a", "weather", "{}"),
            make_response(3, "b", "air", None),
        ][:delivered]
        * 2,
    )
    site = Site(root)
    with patch.object(
        type(responses_df), "count", side_effect=AssertionError("a scan for a count")
    ):
        assert (
            land(
                responses_df,
                site.raw,
                site.skipped_fetches,
                first_plain_day=SETTINGS.first_plain_day,
            ).dates
            == days
        )
    assert site.skipped_fetches.read().count() == skipped
    assert ("skipped 1 fetches" in caplog.text) == bool(skipped)


@pytest.mark.parametrize(
    "log",
    [
        [],
        [
            reading("a", NOW),
            reading("a", NOW),
            reading("unknown", ago(85), None),
            reading(None, ago(500)),
        ],
        [
            reading("a", datetime(1, 1, 1)),
            reading("a", datetime(1, 1, 2, 23, 59, 59, 999_999)),
            reading("a", None),
        ],
    ],
    ids=["empty", "repeated and unregistered", "first year"],
)
def test_date_dimension_is_built_without_scanning_staged_readings(spark, root, log):
    readings_df = make_typed_readings(spark, log)
    with patch.object(
        star, "date_dimension", side_effect=star.date_dimension
    ) as date_dimension_spy:
        tables = Site(root).warehouse.build(readings_df, registry(spark, "a"), SETTINGS)
    assert date_dimension_spy.call_args.args[0].inputFiles() == []
    assert collect_sorted_rows(tables["dim_date"]) == collect_sorted_rows(
        star.date_dimension(readings_df, SETTINGS)
    )
