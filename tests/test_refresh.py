"""Test the scheduled refresh job end to end on a synthetic two-city network."""

import json
from pathlib import Path
from unittest.mock import patch

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from airledger import cli
from airledger.plans import publishing, refresh
from airledger.plans.landing import NoReadingsError
from airledger.plans.refresh import Refresh, Site
from airledger.quality.checks import QualityGateError
from airledger.settings import Settings
from airledger.sources.exports import CSV
from airledger.sources.files import Location
from airledger.sources.scratch import new_scratch_location
from tests.building import (
    NOW,
    SETTINGS,
    ago,
    backdate,
    payloads,
    make_raw_readings,
    reading,
    registry,
    make_response,
    collect_sorted_rows,
)

TIMES = ["2025-11-01T05:00", "2025-11-10T05:00"]


def make_fetch_responses(
    fetch_number: int, city_id: str, value: float, **request_kwargs
) -> list[tuple]:
    return [
        make_response(
            2 * fetch_number,
            city_id,
            "air",
            {"time": TIMES, "pm2_5": [value, value]},
            **request_kwargs,
        ),
        make_response(2 * fetch_number + 1, city_id, "weather", "{}", **request_kwargs),
    ]


def job(spark, root, responses: list[tuple]) -> Refresh:
    return Refresh(
        Site(root), SETTINGS, payloads(spark, responses), registry(spark, "a", "b")
    )


def published(root) -> dict[str, bytes]:
    release_dir = Path(Site(root).publication.releases.require_current().path)
    return {
        str(path.relative_to(release_dir)): path.read_bytes()
        for path in release_dir.rglob("*")
        if path.is_file()
    }


def test_refresh_is_idempotent_and_preserves_last_release_on_crash_or_quality_failure(
    spark, root, new_run, monkeypatch
):
    responses = (
        make_fetch_responses(1, "a", 7.0) + make_fetch_responses(2, "b", 8.0)[:1]
    )
    first_run = job(spark, root, responses).run()
    release_files = published(root)
    assert (
        collect_sorted_rows(
            first_run.site.publication.read(CSV, "mart_daily_city"),
            "city_id",
            "avg_pm2_5",
        )
        == [("a", 7.0)] * 2
    )
    assert collect_sorted_rows(
        first_run.site.skipped_fetches.read(), "city_id", "weather_state"
    ) == [("b", "absent")]
    assert set(first_run.site.raw.file_sizes()) == {
        "2025-11-01.jsonl.gz",
        "2025-11-10.jsonl",
    }
    assert (
        json.loads(release_files["index.json"])["generated_at"]
        == "2025-11-10T13:00:00+00:00"
    )

    new_run(root)
    job(
        spark,
        root,
        responses
        + make_fetch_responses(3, "a", 99.0, stamp="2025-11-08T00:00:00+00:00"),
    ).run()
    assert published(root) == release_files

    with monkeypatch.context() as patcher, pytest.raises(ZeroDivisionError):
        patcher.setattr(publishing, "write_sorted", lambda *_: 1 / 0)
        job(spark, root, make_fetch_responses(4, "b", 8.0)).run()
    with pytest.raises(
        QualityGateError, match="pm2_5 within plausible range.*sentinels"
    ):
        job(
            spark,
            root,
            make_fetch_responses(5, "a", -999.0, stamp="2025-11-10T12:30:00+00:00"),
        ).run()
    assert published(root) == release_files


@pytest.mark.parametrize(
    "last_file",
    [".jsonl.0", ".jsonl.gz.0"],
    ids=["while landing", "once an archive appears"],
)
def test_new_process_resumes_interrupted_run(
    spark, root, tmp_path, new_run, monkeypatch, last_file
):
    responses = make_fetch_responses(1, "a", 7.0)
    original_publish_as = Location.publish_as

    def publish_then_crash(source: Location, target: Location) -> None:
        original_publish_as(source, target)
        if last_file in target.name:
            raise InterruptedError

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(Location, "publish_as", publish_then_crash)
        patcher.setattr(Location, "discard_if_own", lambda _: None)
        job(spark, root, responses).run()
    assert list(tmp_path.glob("raw/_writing-*"))

    new_run(root)
    scratch_dir = Path(new_scratch_location(spark, "any").path).parent
    existing_tables = set(scratch_dir.iterdir())
    result = job(spark, root, responses).run("extract").run("test")
    assert (
        collect_sorted_rows(result.tables["fact_hourly"], "city_id", "pm2_5")
        == [("a", 7.0)] * 2
    )
    assert set(result.site.raw.file_sizes()) == {
        "2025-11-01.jsonl.gz",
        "2025-11-10.jsonl",
    }
    assert set(scratch_dir.iterdir()) == existing_tables


def test_settings_file_is_validated_and_omitted_keys_use_defaults():
    settings = Settings.from_toml(
        "refetch_days = 3\nkeep_plain_days = 9\npm2_5_range = [1, 500]"
    )
    assert settings == Settings(
        settings.as_of, refetch_days=3, keep_plain_days=9, pm2_5_range=(1.0, 500.0)
    )
    for invalid_toml in (
        "zone = 'UTC'",
        "weekend_days = 'Sunday'",
        "fresh_hours = true",
    ):
        with pytest.raises(ValueError, match=invalid_toml.split()[0]):
            Settings.from_toml(invalid_toml)


def test_exports_use_site_timezone_and_are_readable_at_stable_path_without_spark(
    spark, root, tmp_path, new_run
):
    (tmp_path / "site.toml").write_text(
        'local_zone = "Asia/Tokyo"\nattribution = "Données: réseau"', encoding="utf-8"
    )
    (tmp_path / "cities.json").write_text(
        json.dumps([{"city_id": "a", "name": "Alba"}])
    )
    options = {"--site": "site", "--settings": "site.toml", "--registry": "cities.json"}
    published_dir = tmp_path / "site" / "published"
    for value in (1.0, 2.0):
        new_run(root)
        payloads(spark, make_fetch_responses(1, "a", value)).write.parquet(
            str(tmp_path / f"responses-{value}")
        )
        options["--payloads"] = f"responses-{value}"
        path_args = (f"{option}={tmp_path / name}" for option, name in options.items())
        assert cli.main(["all", "--as-of", NOW.isoformat(), *path_args]) == 0

        manifest = json.loads(
            (published_dir / "current.json").read_text(encoding="utf-8")
        )
        (csv_file,) = manifest["files"]["csv/mart_hourly_profile"]
        for folder in ("current", manifest["release"]):
            profile_pdf = pd.read_csv(published_dir / folder / csv_file)
            assert profile_pdf[["hour_of_day_local", "avg_pm2_5"]].values.tolist() == [
                [14, value]
            ]
        assert manifest["attribution"] == "Données: réseau"


def test_extract_lands_only_regular_fetches_and_does_not_build_warehouse(spark, root):
    result = job(
        spark,
        root,
        make_fetch_responses(1, "a", 7.0)
        + make_fetch_responses(2, "b", 8.0, past_days=30),
    ).run("extract")
    assert result.site.raw.log_lines().count() == 2
    assert result.site.warehouse.releases.current() is None


def test_run_without_readings_fails_and_records_skipped_fetches(spark, root):
    with pytest.raises(NoReadingsError):
        job(spark, root, make_fetch_responses(1, "a", 7.0)[1:]).run()
    assert Site(root).skipped_fetches.read().count() == 1


def test_run_fails_fast_on_missing_input_or_unknown_stage(spark, root):
    with pytest.raises(ValueError, match="needs registry"):
        Refresh(
            Site(root), SETTINGS, payloads(spark, make_fetch_responses(1, "a", 7.0))
        ).run("all")
    with pytest.raises(ValueError, match="unknown stage"):
        job(spark, root, []).run("everything")
    assert root.entries() == []


def test_cli_runs_stages_and_returns_nonzero_on_failure(
    spark, root, tmp_path, capsys, new_run
):
    payloads(spark, make_fetch_responses(1, "a", 7.25)).write.parquet(
        str(tmp_path / "responses")
    )
    (tmp_path / "cities.json").write_text(
        json.dumps([{"city_id": "a", "name": "Alba"}], indent=1)
    )
    (tmp_path / "peaks.sql").write_text("SELECT max(pm2_5) AS peak FROM fact_hourly")
    site_args = ["--site", str(tmp_path / "site")]
    stage_args = [
        *site_args,
        "--as-of",
        NOW.isoformat(),
        "--registry",
        str(tmp_path / "cities.json"),
    ]

    assert cli.main(["transform", *stage_args]) == 1
    for _ in range(2):
        new_run(root)
        assert (
            cli.main(
                ["extract", *stage_args, "--payloads", str(tmp_path / "responses")]
            )
            == 0
        )
    assert cli.main(["test", *stage_args, "--model", str(tmp_path / "peaks.sql")]) == 0
    assert not (tmp_path / "site" / "published").exists()

    assert cli.main(["sql", *site_args, "SELECT * FROM peaks"]) == 0
    assert "7.25" in capsys.readouterr().out
    assert cli.main(["superseded", *site_args]) == 0
    assert "2025-11-01.jsonl.gz.000002" in capsys.readouterr().out


def test_cli_runs_streams_and_queries(spark, tmp_path, data_dir):
    make_raw_readings(spark, [reading("a", NOW, ingested_at=ago(40))]).write.parquet(
        str(tmp_path / "inbox")
    )
    registry(spark, "a").write.parquet(str(tmp_path / "cities"))
    stream_args = [
        "stream",
        "silence-alerts",
        "--site",
        str(tmp_path / "site"),
        "--inbox",
        str(tmp_path / "inbox"),
    ]

    assert cli.main(stream_args) == 1
    assert (
        cli.main(
            [
                *stream_args,
                "--registry",
                str(tmp_path / "cities"),
                "--out",
                str(tmp_path / "alerts"),
            ]
        )
        == 0
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path / "alerts"))) == [
        ("a", ago(40), ago(4), None)
    ]

    late_df = make_raw_readings(spark, [reading("a", NOW, ingested_at=ago(1))])
    pq.write_table(late_df.toArrow(), tmp_path / "inbox" / "old.parquet")
    backdate(tmp_path / "inbox" / "old.parquet", days=30)
    assert (
        cli.main(
            [
                *stream_args,
                "--registry",
                str(tmp_path / "cities"),
                "--out",
                str(tmp_path / "later"),
            ]
        )
        == 0
    )
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "later")), "resumed_at"
    ) == [(None,), (ago(1),)]

    assert (
        cli.main(
            ["query", "dim_date", "--data", data_dir, "--out", str(tmp_path / "dates")]
        )
        == 0
    )
    assert not spark.read.parquet(str(tmp_path / "dates")).isEmpty()


def test_restarts_do_not_write_duplicate_readings(spark, root, tmp_path, kill):
    responses = make_fetch_responses(1, "a", 7.0)
    for last_file in (".jsonl.0", ".jsonl.gz.0"):
        kill(job(spark, root, responses).run, last_file)
    result = job(spark, root, responses[::-1]).run("extract")
    assert result.landed.dates == ["2025-11-01", "2025-11-10"]
    assert collect_sorted_rows(result.site.raw.log_lines(), "file_name") == [
        ("2025-11-01.jsonl.gz",),
        ("2025-11-10.jsonl",),
    ]
    assert len(list(tmp_path.glob("raw/**/part-*.txt"))) == 2


def test_restart_with_different_responses_lands_full_batch(spark, root, kill):
    kill(job(spark, root, make_fetch_responses(1, "a", 7.5)).run, ".jsonl.gz.0")
    result = job(spark, root, make_fetch_responses(1, "a", 8.5)).run("extract")
    assert result.site.raw.log_lines().where("contains(line_text, '8.5')").count() == 2


def test_restart_rewrites_batch_without_ready_marker(spark, root, tmp_path, kill):
    kill(job(spark, root, make_fetch_responses(1, "a", 7.0)).run, ".jsonl.0")
    (ready_marker,) = tmp_path.glob("raw/_writing-*/plain/_READY")
    ready_marker.unlink()
    result = job(spark, root, make_fetch_responses(1, "a", 7.0)).run("extract")
    assert result.site.raw.day_lines(["2025-11-10"]).count() == 1
    (uncommitted_dir,) = ready_marker.parent.glob("file_name=*")
    with pytest.raises(PermissionError):
        Location(spark, uncommitted_dir).finish_publishing_as(root / "elsewhere")


@pytest.mark.parametrize(
    "value, parses", [(7.0, 0), (9.0, 1)], ids=["same log", "grown log"]
)
def test_restarted_build_reparses_log_only_if_changed(
    spark, root, new_run, value, parses
):
    failing_job = job(spark, root, make_fetch_responses(1, "a", 7.0))
    failing_job.models = {"broken": "SELECT no_such_column FROM fact_hourly"}
    with pytest.raises(AnalysisException):
        failing_job.run()

    new_run(root)
    with patch.object(refresh, "ParsedLog", side_effect=refresh.ParsedLog) as parse_spy:
        result = (
            job(spark, root, make_fetch_responses(1, "a", value))
            .run("extract")
            .run("transform")
        )
    assert parse_spy.call_count == parses
    assert (
        collect_sorted_rows(
            result.site.warehouse.open()["fact_hourly"], "city_id", "pm2_5"
        )
        == [("a", value)] * 2
    )
