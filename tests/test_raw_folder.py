"""Test RawFolder using short synthetic lines, since it never parses their contents."""

import gzip
import re
from datetime import date
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import DataFrameWriter

from airledger.plans.landing import (
    VERSIONS_PER_TASK,
    MalformedLogError,
    ParsedLog,
    import_log,
    read_log,
)
from airledger.session import create_small_dataframe
from airledger.sources.files import Location
from airledger.sources.raw_folder import RawFolder
from airledger.sources.tables import UnpartitionedTable
from tests.building import (
    NOW,
    SETTINGS,
    ago,
    line,
    log_lines,
    make_raw_readings,
    reading,
    collect_sorted_rows,
    make_typed_readings,
)
from tests.comparing import assert_tables_equal

OLD, OPEN = "2025-11-06", "2025-11-07"


def append(folder: RawFolder, day: str, *lines: str) -> None:
    folder.append(
        create_small_dataframe(
            folder.spark,
            [(day, text) for text in lines],
            "obs_date string, line_text string",
        )
    )


def read_folder_lines(folder: RawFolder) -> dict[str, list[str]]:
    lines_by_file = {file_name: [] for file_name in folder.file_sizes()}
    for file_name, _, text in collect_sorted_rows(folder.numbered_lines(lines_by_file)):
        lines_by_file[file_name].append(text)
    return lines_by_file


def test_append_partitions_by_observation_date_and_never_truncates(root):
    folder = RawFolder(root)
    append(folder, OLD, "first")
    append(folder, OLD, "first")
    append(folder, "../a/b:c", "odd day")
    assert read_folder_lines(folder) == {
        f"{OLD}.jsonl": ["first", "first"],
        "../a/b:c.jsonl": ["odd day"],
    }
    assert all(
        Path(segment.location.path).parent == Path(root.path)
        for segment in folder.segments()
    )


def test_typed_log_round_trips_through_json(spark, root):
    rows = [reading("a", ago(1.5), pm2_5=0.1, pm10=float("nan"))] * 2
    rows += [reading("b", ago(30), None), reading("c", None)]
    folder = RawFolder(root / "raw")
    import_log(make_raw_readings(spark, rows), folder, root / "undated")
    assert set(folder.file_sizes()) == {"2025-11-09.jsonl", "2025-11-10.jsonl"}
    assert_tables_equal(
        read_log(folder, UnpartitionedTable(root / "quarantine")),
        make_typed_readings(spark, rows),
    )
    assert collect_sorted_rows(
        spark.read.parquet((root / "undated").path), "city_id"
    ) == [("c",)]


def test_compaction_archives_only_closed_days_and_is_idempotent(spark, root):
    unchanged_files = {
        name: [name]
        for name in (
            f"{OPEN}.jsonl",
            "2025-09-31.jsonl",
            f"{OLD}.jsonl.gz.tmp",
            "2025-11-01.jsonl.gz",
        )
    }
    edge_case_lines = ["", "x", "x", " é\r", "{broken"]
    folder = RawFolder(root).restore(
        log_lines(spark, {f"{OLD}.jsonl": edge_case_lines, **unchanged_files})
    )

    assert [archive[:2] for archive in folder.compact(SETTINGS.first_plain_day)] == [
        (f"{OLD}.jsonl.gz", "archived")
    ]
    assert read_folder_lines(folder) == {
        f"{OLD}.jsonl.gz": edge_case_lines,
        **unchanged_files,
    }
    assert not list(Path(root.path).glob(f"{OLD}.jsonl.0*"))
    assert folder.compact(SETTINGS.first_plain_day) == []


def test_compaction_appends_late_lines_in_order_across_splits_and_part_files(
    spark, root, setting, many_partitions
):
    late_lines, archived_lines = (
        [f"{prefix} {i}" for i in range(300)] for prefix in ("late", "old")
    )
    folder = RawFolder(root).restore(
        log_lines(
            spark, {f"{OLD}.jsonl": late_lines, f"{OLD}.jsonl.gz": archived_lines}
        )
    )
    append(folder, OLD, "last")
    setting("spark.sql.files.maxPartitionBytes", 200)

    assert (
        folder.compact(SETTINGS.first_plain_day, lines_per_piece=50)[0].outcome
        == "merged"
    )
    assert read_folder_lines(folder) == {
        f"{OLD}.jsonl.gz": archived_lines + late_lines + ["last"]
    }


def test_archive_bytes_are_deterministic_regardless_of_compaction_history(spark, root):
    lines = [f"line {i}" for i in range(25)]
    scenarios = {
        "once": {f"{OLD}.jsonl": lines},
        "twice": {f"{OLD}.jsonl.gz": lines[:7], f"{OLD}.jsonl": lines[7:]},
    }
    archive_bytes = []
    for name, files in scenarios.items():
        RawFolder(root / name).restore(log_lines(spark, files)).compact(
            SETTINGS.first_plain_day, lines_per_piece=10
        )
        archive_bytes.append(
            [
                part_file.read_bytes()
                for part_file in sorted(Path(root.path, name).rglob("part-*.gz"))
            ]
        )
    assert archive_bytes[0] == archive_bytes[1]
    assert gzip.decompress(b"".join(archive_bytes[0])).decode().splitlines() == lines


def test_files_from_previous_runs_are_superseded_but_not_deleted(root, new_run):
    folder = RawFolder(root)
    append(folder, OLD, "earlier")
    (previous_segment,) = folder.segments()
    new_run(root)
    append(folder, OLD, "own")

    folder.compact(SETTINGS.first_plain_day)
    assert read_folder_lines(folder) == {f"{OLD}.jsonl.gz": ["earlier", "own"]}
    assert [location.path for location in folder.superseded()] == [
        previous_segment.location.path
    ]
    assert previous_segment.location.exists()


def test_existing_unsegmented_files_support_append_and_compaction(root, tmp_path):
    (tmp_path / f"{OLD}.jsonl.gz").write_bytes(gzip.compress(b"archived\n"))
    (tmp_path / f"{OLD}.jsonl").write_text("plain\n")
    (tmp_path / "by hand+[1].jsonl").write_text("manual")
    folder = RawFolder(root)
    for text in ("appended", "again"):
        append(folder, OLD, text)
        folder.compact(SETTINGS.first_plain_day)
    assert read_folder_lines(folder) == {
        f"{OLD}.jsonl.gz": ["archived", "plain", "appended", "again"],
        "by hand+[1].jsonl": ["manual"],
    }


def test_unsegmented_file_appended_after_archiving_adds_only_new_lines(
    root, tmp_path, new_run
):
    unsegmented_file = tmp_path / f"{OLD}.jsonl"
    folder = RawFolder(root)
    unsegmented_file.write_text("one\ntwo\n")
    (first_result,) = folder.compact(SETTINGS.first_plain_day)
    assert first_result.bytes_retired == unsegmented_file.stat().st_size

    new_run(root)
    unsegmented_file.write_text("one\ntwo\nlate\n")
    assert read_folder_lines(folder) == {
        f"{OLD}.jsonl.gz": ["one", "two"],
        f"{OLD}.jsonl": ["late"],
    }
    (second_result,) = folder.compact(SETTINGS.first_plain_day)
    assert read_folder_lines(folder) == {f"{OLD}.jsonl.gz": ["one", "two", "late"]}
    assert (
        second_result.bytes_retired
        == sum(location.size() for location in folder.superseded())
        > first_result.bytes_retired
    )

    unsegmented_file.write_text("a\nnew\nfile\nof that name\n")
    folder.compact(SETTINGS.first_plain_day)
    assert read_folder_lines(folder) == {
        f"{OLD}.jsonl.gz": ["one", "two", "late", "a", "new", "file", "of that name"]
    }


def test_crash_before_archive_commit_loses_no_data_and_exposes_no_partial_output(
    root, monkeypatch
):
    folder = RawFolder(root)
    append(folder, OLD, "kept")

    def simulate_crash(*_):
        raise InterruptedError

    with monkeypatch.context() as patcher, pytest.raises(InterruptedError):
        patcher.setattr(Location, "publish_as", simulate_crash)
        patcher.setattr(Location, "discard_if_own", simulate_crash)
        folder.compact(SETTINGS.first_plain_day)
    assert list(Path(root.path).glob("_writing-*/**/*.gz"))
    assert read_folder_lines(folder) == {f"{OLD}.jsonl": ["kept"]}

    folder.compact(SETTINGS.first_plain_day)
    assert read_folder_lines(folder) == {f"{OLD}.jsonl.gz": ["kept"]}


def test_compaction_does_not_supersede_concurrent_append(root, monkeypatch):
    folder = RawFolder(root)
    original_numbered = RawFolder._numbered
    append(folder, OLD, "seen")

    def read_then_append(*args):
        lines = original_numbered(*args)
        append(folder, OLD, "unseen")
        return lines

    with monkeypatch.context() as patcher:
        patcher.setattr(RawFolder, "_numbered", read_then_append)
        folder.compact(SETTINGS.first_plain_day)
    assert read_folder_lines(folder) == {
        f"{OLD}.jsonl.gz": ["seen"],
        f"{OLD}.jsonl": ["unseen"],
    }


def test_corrupt_archive_fails_compaction_despite_ignore_corrupt_files(
    root, tmp_path, setting
):
    # Deliberately truncate the archive.
    (tmp_path / f"{OLD}.jsonl.gz").write_bytes(gzip.compress(b"old\n" * 1000)[:-12])
    (tmp_path / f"{OLD}.jsonl").write_text("late\n")
    setting("spark.sql.files.ignoreCorruptFiles", True)
    with pytest.raises(Exception, match="FAILED_READ_FILE"):
        RawFolder(root).compact(SETTINGS.first_plain_day)
    assert RawFolder(root).superseded() == []


def test_day_lookup_reads_only_files_for_requested_day(spark, root):
    files = dict.fromkeys(
        [f"{OLD}.jsonl", f"{OLD}.jsonl.gz", f"{OLD}.jsonl.gz.tmp", f"{OPEN}.jsonl"],
        ["x"],
    )
    folder = RawFolder(root).restore(log_lines(spark, files))
    input_files = folder.day_lines([date.fromisoformat(OLD)]).inputFiles()
    assert len(input_files) == 2 and all(
        OLD in path and ".tmp" not in path for path in input_files
    )
    assert folder.day_lines([NOW.date()]).isEmpty()


def test_folder_without_log_files_raises_file_not_found(root, tmp_path):
    (tmp_path / "notes.txt").write_text("no log")
    with pytest.raises(FileNotFoundError):
        RawFolder(root).log_lines()


def test_parsing_detects_skewed_city_hour_key(root, tmp_path):
    base_lines = [line(f"city {i}", f"{OLD}T01:00") for i in range(30_000)]
    base_lines += [""] * (2 * VERSIONS_PER_TASK)
    for lines, is_skewed in [
        ([], False),
        (base_lines, False),
        (base_lines + base_lines[:1] * VERSIONS_PER_TASK, True),
    ]:
        (tmp_path / f"{OLD}.jsonl").write_text("\n".join(lines))
        assert ParsedLog(RawFolder(root)).is_flooded() == is_skewed


def test_invalid_lines_are_quarantined_and_raise_only_in_strict_mode(root):
    folder = RawFolder(root / "raw")
    quarantine = UnpartitionedTable(root / "quarantine")
    append(folder, OLD, line("a", f"{OLD}T01:00"), line(None, f"{OLD}T01:00"), "")
    assert read_log(folder, quarantine, strict=True).count() == 1

    append(folder, OPEN, "{broken")
    assert read_log(folder, quarantine).count() == 1
    assert collect_sorted_rows(quarantine.read(), "file_name", "reason") == [
        (f"{OLD}.jsonl", "null_key"),
        (f"{OPEN}.jsonl", "not_object"),
    ]
    with pytest.raises(MalformedLogError, match=f"not_object in {OPEN}"):
        read_log(folder, quarantine, strict=True)


def test_imported_log_is_stored_compressed_and_can_be_archived(spark, root):
    folder = RawFolder(root / "raw")
    readings_df = make_raw_readings(
        spark, [reading(f"city {i}", ago(200), pm2_5=1.5) for i in range(300)]
    )
    import_log(readings_df, folder, root / "undated")
    lines = collect_sorted_rows(folder.log_lines(), "line_text")
    assert len(lines) == 300
    assert sum(folder.file_sizes().values()) < sum(len(text) for (text,) in lines) / 5
    assert folder.compact(SETTINGS.first_plain_day)
    assert collect_sorted_rows(folder.log_lines(), "line_text") == lines


def test_restart_reuses_staged_archives_unless_day_has_new_lines(
    spark, root, tmp_path, kill
):
    days = ["2025-11-01", "2025-11-02", "2025-11-03"]
    folder = RawFolder(root).restore(
        log_lines(spark, {f"{day}.jsonl": [day] for day in days})
    )
    kill(lambda: folder.compact(SETTINGS.first_plain_day), ".gz.")
    (staged_file,) = tmp_path.glob(f"_writing-*/gzip/*{days[1]}*/*/part-*")
    append(folder, days[2], "late")

    assert len(folder.compact(SETTINGS.first_plain_day)) == 2
    assert read_folder_lines(folder) == {
        f"{day}.jsonl.gz": [day] + ["late"] * (day == days[2]) for day in days
    }
    (published_file,) = tmp_path.glob(f"{days[1]}.jsonl.gz.*/*/part-*")
    assert (
        published_file.name == staged_file.name
        and not Location(spark, published_file).is_own()
    )


def test_compaction_shuffles_lines_in_blocks_and_preserves_bytes(root, tmp_path):
    lines = [
        b"",
        b"\xff\xfe not UTF-8",
        "é\0".encode(),
        *(b"line %d" % i for i in range(20)),
    ]
    (tmp_path / f"{OLD}.jsonl").write_bytes(b"\n".join(lines) + b"\n")
    with patch.object(
        DataFrameWriter, "text", autospec=True, side_effect=DataFrameWriter.text
    ) as write_spy:
        RawFolder(root).compact(SETTINGS.first_plain_day, lines_per_piece=10)
    parts = [
        gzip.decompress(path.read_bytes())
        for path in sorted(tmp_path.glob(f"{OLD}.jsonl.gz.*/*/part-*"))
    ]
    assert [part.splitlines() for part in parts] == [
        lines[:10],
        lines[10:20],
        lines[20:],
    ]
    plan = (
        write_spy.call_args.args[0]._df._jdf.queryExecution().executedPlan().toString()
    )
    assert re.search(
        r"Exchange hashpartitioning\(file_name#\d+, piece#\d+, 3\).*\n.*MapInArrow.*_block",
        plan,
    )
