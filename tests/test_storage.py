from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest

from airledger.session import create_small_dataframe
from airledger.sources.releases import ReleaseStore
from airledger.sources.scratch import new_scratch_location, get_checkpoint_root
from airledger.sources.tables import (
    RETAINED_RELEASES,
    DatePartitionedTable,
    UnpartitionedTable,
    find_superseded_releases,
)
from tests.building import collect_sorted_rows

MONDAY = date(2025, 11, 3)
TUESDAY = date(2025, 11, 4)


def make_dated_df(spark, *rows):
    return create_small_dataframe(
        spark, rows, "city_id string, date_key date, value int"
    )


def test_only_paths_owned_by_current_run_can_be_moved_or_deleted(root, tmp_path):
    (tmp_path / "theirs").mkdir()
    owned_dir = (root / "ours").create_own_folder()
    for unowned_dir in (root, root / "theirs", owned_dir / "../theirs"):
        unowned_dir.discard_if_own()
        with pytest.raises(PermissionError):
            unowned_dir.publish_as(root / "elsewhere")
    with pytest.raises(FileExistsError):
        (root / "theirs").create_own_folder()
    with pytest.raises(FileExistsError):
        owned_dir.publish_as(root / "theirs")

    owned_dir.discard_if_own()
    assert [entry.name for entry in root.entries()] == ["theirs"]


def test_scratch_location_is_under_checkpoint_dir(spark):
    assert new_scratch_location(spark, "x").path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


def test_missing_checkpoint_dir_raises_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_uncommitted_release_is_never_current(root):
    releases = ReleaseStore(root)
    with releases.draft() as first_release:
        assert releases.current() is None
    with pytest.raises(InterruptedError), releases.draft() as failed_release:
        raise InterruptedError
    assert releases.current().path == first_release.path

    with releases.draft() as third_release:
        assert releases.superseded() == []
    assert releases.current().path == third_release.path
    assert [release.path for release in releases.superseded()] == [
        failed_release.path,
        first_release.path,
    ]


def test_replace_dates_overwrites_only_target_partitions(spark, root):
    table = DatePartitionedTable(root, ["city_id"])
    table.replace_dates(
        make_dated_df(spark, ("a", MONDAY, 1), ("a", TUESDAY, 1), ("a", None, 1)),
        [MONDAY, TUESDAY, None],
    )
    monday_files = table.read([MONDAY]).inputFiles()

    table.replace_dates(make_dated_df(spark, ("b", TUESDAY, 2)), [TUESDAY])
    assert collect_sorted_rows(table.read()) == [
        ("a", None, 1),
        ("a", MONDAY, 1),
        ("b", TUESDAY, 2),
    ]
    assert table.read([MONDAY]).inputFiles() == monday_files
    with pytest.raises(ValueError, match="outside"):
        table.replace_dates(make_dated_df(spark, ("b", MONDAY, 3)), [TUESDAY])
    assert table.read().count() == 3


def test_replace_keys_updates_or_deletes_rows_in_scope(spark, root):
    table = DatePartitionedTable(root, ["city_id"])
    table.replace_dates(
        make_dated_df(spark, ("a", MONDAY, 1), ("b", MONDAY, 1), ("a", TUESDAY, 1)),
        [MONDAY, TUESDAY],
    )
    scope_df = create_small_dataframe(spark, [("a",)], "city_id string")
    table.replace_keys(
        make_dated_df(spark, ("a", MONDAY, 2)), scope_df, [MONDAY, TUESDAY]
    )
    assert collect_sorted_rows(table.read()) == [("a", MONDAY, 2), ("b", MONDAY, 1)]


def test_retention_deletes_only_unreferenced_releases_owned_by_current_run(
    spark, root, new_run
):
    table = DatePartitionedTable(root, ["city_id"])
    table.replace_dates(make_dated_df(spark, ("a", TUESDAY, 0)), [TUESDAY])
    new_run(root)
    table.replace_dates(make_dated_df(spark, ("a", MONDAY, 0)), [MONDAY])
    for value in range(RETAINED_RELEASES + 1):
        table.replace_dates(make_dated_df(spark, ("a", TUESDAY, value)), [TUESDAY])

    assert collect_sorted_rows(table.read(), "value") == [(0,), (RETAINED_RELEASES,)]
    assert table.releases.numbers() == [6, 5, 4, 2, 1]
    assert [Path(release.path).name for release in table.superseded()] == [
        "release=000001"
    ]
    assert [release.name for release in find_superseded_releases(root)] == [
        "release=000001"
    ]


def test_unpartitioned_table_can_be_overwritten_from_itself(spark, root):
    table = UnpartitionedTable(root)
    for value in range(RETAINED_RELEASES + 1):
        table.replace(table.together_with(make_dated_df(spark, ("a", MONDAY, value))))
    assert table.read().count() == RETAINED_RELEASES + 1
    assert len(table.releases.numbers()) == RETAINED_RELEASES
