"""Test that jobs reuse parsed and staged data. All log lines, including the malformed ones, are synthetic."""

from dataclasses import replace
from datetime import date
from unittest.mock import patch

import pytest

from airledger.operators import raw_lines
from airledger.plans import landing
from airledger.plans.landing import MalformedLogError, TrackedLog
from airledger.plans.refresh import Refresh, Site
from airledger.plans.warehouse import TABLES
from airledger.queries import jobs
from tests.building import (
    SETTINGS,
    ago,
    city,
    line,
    log_lines,
    payloads,
    registry,
    make_response,
    collect_sorted_rows,
    write_snapshot,
)

FILES = {
    "2025-11-01.jsonl.gz": [
        line("a", "2025-11-01T05:00", "2025-11-01T06:00", pm2_5=1.0),
        "[]",
    ],
    "2025-11-02.jsonl": [
        *[line("a", "2025-11-02T05:00", None, pm2_5=2.0)] * 2,
        "",
        line(None, "2025-11-02T05:00"),
    ],
    "2025-11-10.jsonl": [
        line("b", "2025-11-10T05:00", pm2_5=None),
        line("unknown", "2025-11-10T20:00"),
        '{"city_id',
    ],
    "notes.txt": ["no log file"],
}
HOURS = ["2025-11-01T05:00", "2025-11-02T06:00", "2025-11-03T25:00", "2025-11-10T06:00"]
BACKFILL = [
    make_response(1, "a", "air", {"time": HOURS, "pm2_5": [5.0] * 4}, past_days=30),
    make_response(2, "a", "weather", "{}", past_days=30),
]


def restore_site(root) -> Site:
    site = Site(root)
    site.raw.restore(log_lines(root.spark, FILES))
    return site


def collect_site_tables(site: Site) -> dict[str, list[tuple]]:
    tables = {**site.warehouse.open(), "quarantine": site.quarantine.read()}
    return {name: collect_sorted_rows(df) for name, df in tables.items()}


@pytest.fixture
def parsed_lines():
    """Record the row count of each DataFrame passed to parse_lines during the test."""
    line_counts = []
    original_parse_lines = raw_lines.parse_lines

    def count_and_parse(lines_df):
        line_counts.append(lines_df.count())
        return original_parse_lines(lines_df)

    with patch.object(raw_lines, "parse_lines", count_and_parse):
        yield line_counts


def test_release_from_reused_staged_readings_matches_full_rebuild(
    spark, root, parsed_lines
):
    site = restore_site(root)
    first_run = Refresh(site, SETTINGS, registry=registry(spark, "a")).run("transform")
    settings = replace(SETTINGS, as_of=ago(24), local_zone="Asia/Kolkata")
    registry_df = registry(spark, "a", "b", "b")
    second_run = Refresh(
        site, settings, registry=registry_df, reuse=first_run.staged
    ).run("transform")
    assert parsed_lines == [9]
    assert second_run.staged is first_run.staged and tuple(second_run.tables) == TABLES
    assert all(
        "release=000002" in path
        for df in second_run.tables.values()
        for path in df.inputFiles()
    )

    tables_with_reuse = collect_site_tables(site)
    Refresh(site, settings, registry=registry_df).run("transform")
    assert parsed_lines == [9, 9]
    assert collect_site_tables(site) == tables_with_reuse


def test_staged_readings_are_not_reused_in_strict_mode_or_after_raw_folder_changes(
    spark, root
):
    site = restore_site(root)
    registry_df = registry(spark, "b")
    staged = Refresh(site, SETTINGS, registry=registry_df).run("transform").staged
    with pytest.raises(MalformedLogError):
        Refresh(site, SETTINGS, registry=registry_df, reuse=staged, strict=True).run(
            "transform"
        )

    (site.raw.root / "2025-11-09.jsonl").write_text(
        line("b", "2025-11-09T05:00", pm2_5=9.0)
    )
    result = Refresh(site, SETTINGS, registry=registry_df, reuse=staged).run(
        "transform"
    )
    assert collect_sorted_rows(result.tables["fact_hourly"], "pm2_5") == [
        (None,),
        (9.0,),
    ]


def test_backfill_and_comparison_parse_each_line_once(spark, tmp_path, parsed_lines):
    tables = {
        "log_lines": collect_sorted_rows(log_lines(spark, FILES)),
        "feed_payloads": BACKFILL,
        "city_registry": [city("a")],
    }
    assert collect_sorted_rows(
        jobs.backfill_run(spark, write_snapshot(spark, tmp_path, tables))
    ) == [
        (date(2025, 11, 1), 1, 1, 0, 1, 1, True),
        (date(2025, 11, 2), 1, 2, 1, 0, 0, True),
        (date(2025, 11, 10), 0, 1, 1, 0, 0, True),
    ]
    assert parsed_lines == [9, 4]


@pytest.mark.parametrize(
    "responses", [BACKFILL, []], ids=["late lines", "nothing to land"]
)
def test_tracked_log_tables_and_quarantine_match_rebuild_from_compacted_folder(
    spark, root, responses
):
    site = restore_site(root)
    settings = replace(SETTINGS, refetch_days=30)
    job = Refresh(
        site,
        settings,
        payloads(spark, responses),
        registry(spark, "a", "b"),
        require_readings=False,
    )
    replace(job, parsed=TrackedLog(site.raw)).run("extract").run("transform")
    incremental_tables = collect_site_tables(site)
    job.run("transform")
    assert collect_site_tables(site) == incremental_tables


def test_tracked_log_detects_rewritten_file_and_cumulative_key_skew(
    spark, root, monkeypatch
):
    monkeypatch.setattr(landing, "VERSIONS_PER_TASK", 3)
    folder = Site(root).raw
    text = line("a", "2025-11-09T05:00", pm2_5=1.0) + "\n"
    (folder.root / "2025-11-08.jsonl").write_text("")
    tracked_log = TrackedLog(folder)
    for day, copies, expected_count, is_skewed in (
        (9, 2, 2, False),
        (10, 2, 4, True),
        (9, 1, 3, False),
    ):
        (folder.root / f"2025-11-{day:02d}.jsonl").write_text(
            text * copies, update=True
        )
        tracked_log.catch_up()
        assert (tracked_log.readings().count(), tracked_log.is_flooded()) == (
            expected_count,
            is_skewed,
        )
