"""Incrementally updated Parquet tables. Each write is committed atomically as a new release."""

import json
from collections.abc import Collection, Mapping, Sequence
from datetime import date
from itertools import islice, product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.types import StructType

from airledger.scaling.ranking import first_row_per_key
from airledger.sources.files import Location
from airledger.sources.releases import ReleaseStore

# Number of recent releases to retain for in-flight readers.
RETAINED_RELEASES = 3

_MANIFEST_FILE = "_contents.json"
_METADATA_NAME = "_note"
_NULL_DATE_PARTITION = "__HIVE_DEFAULT_PARTITION__"


class TablePartition(NamedTuple):
    """A partition identified by date and city hash bucket."""

    day: date | None
    bucket: int


# A bare date selects all buckets for that date.
PartitionSelection = Collection[TablePartition | date | None]


class UnpartitionedTable:
    """A table with about one row per city, fully rewritten on every update."""

    def __init__(self, root: Location) -> None:
        self.releases = ReleaseStore(root)

    def exists(self) -> bool:
        return self.releases.current() is not None

    def read(self) -> DataFrame:
        release = self.releases.require_current()
        return release.spark.read.parquet(release.path)

    def together_with(self, df: DataFrame) -> DataFrame:
        """Union ``df`` with the existing rows, if any."""
        return self.read().select(df.columns).unionByName(df) if self.exists() else df

    def note(self) -> str | None:
        """Return the metadata note from the last write, such as the source of the rows."""
        release = self.releases.current()
        return (
            (release / _METADATA_NAME).read_text()
            if release and (release / _METADATA_NAME).exists()
            else None
        )

    def replace(self, df: DataFrame, note: str | None = None) -> None:
        with self.releases.draft() as release:
            df.write.mode("append").parquet(release.path)
            if note:
                (release / _METADATA_NAME).write_text(note)
        for release in self.releases.superseded()[RETAINED_RELEASES - 1 :]:
            release.discard_if_own()


class DatePartitionedTable:
    """A table partitioned by ``date_key`` and a hash of its first key. Updates rewrite only the affected partitions.

    Each release contains the partitions it rewrote and a manifest mapping every partition to its release.
    Overwriting in place would lose a partition if the job failed between the delete and the rename.
    ``buckets`` applies only to new tables; an existing table keeps its original bucket count.
    """

    def __init__(self, root: Location, keys: Sequence[str], buckets: int = 1) -> None:
        self.root = root
        self.keys = keys
        self.releases = ReleaseStore(root)
        current = self.releases.current()
        self.buckets = _contents(current).get("buckets", 1) if current else buckets

    def exists(self) -> bool:
        return self.releases.current() is not None

    def note(self) -> str | None:
        """Return the metadata note from the last write, such as its as-of time."""
        return _contents(self.releases.current())["note"]

    def slices_of(self, df: DataFrame) -> set[TablePartition]:
        """Return the partitions that ``df`` has rows in. The result size is bounded by dates times buckets."""
        return set(self.rows_per_slice(df))

    def rows_per_slice(self, df: DataFrame) -> dict[TablePartition, int]:
        counts_df = df.groupBy("date_key", self._bucket()).count()
        return {
            TablePartition(day, bucket): count
            for day, bucket, count in counts_df.collect()
        }

    def read(self, partitions: PartitionSelection | None = None) -> DataFrame:
        """Read the current rows of the given dates or partitions, or of the whole table by default."""
        manifest = _contents(self.releases.require_current())
        schema = StructType.fromJson(manifest["schema"])
        release_by_partition = manifest["partitions"]
        selected = (
            release_by_partition.keys()
            if partitions is None
            else release_by_partition.keys() & self._partitions(partitions)
        )
        paths = [
            (self.root / release_by_partition[partition] / partition).path
            for partition in sorted(selected)
        ]
        reader = self.root.spark.read.schema(schema).option("basePath", self.root.path)
        return reader.parquet(*paths).select(schema.names)

    def together_with(self, df: DataFrame, partitions: PartitionSelection) -> DataFrame:
        """Union ``df`` with the existing rows of the given partitions, if any."""
        return self.read(partitions).unionByName(df) if self.exists() else df

    def replace_dates(
        self,
        df: DataFrame,
        partitions: PartitionSelection,
        note: str | None = None,
        best_first: Sequence[Column | str] = (),
        derived: Mapping[str, Column] | None = None,
        tasks: int | None = None,
    ) -> None:
        """Overwrite the given dates or partitions with ``df``, leaving other partitions untouched.

        With ``best_first``, deduplicate by key, keeping the first row in that sort order. This reuses the range
        shuffle that lays out the output, which yields few files per partition and splits large partitions.
        ``derived`` columns are dropped before that shuffle and computed from the other columns afterwards.
        If ``tasks`` is not set, Spark chooses the task count from the compressed shuffle size.
        """
        partition_columns = ["date_key", "bucket"] if self.buckets > 1 else ["date_key"]
        sort_columns = [*partition_columns, *self.keys]
        bucketed_df = (
            df.withColumn("bucket", self._bucket()) if self.buckets > 1 else df
        )
        pruned_df = bucketed_df.drop(*(derived or ()))
        repartitioned_df = (
            pruned_df.repartitionByRange(tasks, *sort_columns)
            if tasks
            else pruned_df.repartitionByRange(*sort_columns)
        )
        output_df = repartitioned_df.sortWithinPartitions(*sort_columns, *best_first)
        if best_first:
            output_df = first_row_per_key(output_df, sort_columns, best_first)
        if derived:
            output_df = output_df.withColumns(dict(derived)).select(bucketed_df.columns)
        release_by_partition = _contents(self.releases.current())["partitions"]
        replaced = self._partitions(partitions)
        with self.releases.draft() as release:
            output_df.write.mode("append").partitionBy(*partition_columns).parquet(
                release.path
            )
            written = set(_list_subfolders(release, len(partition_columns)))
            if not written <= replaced:
                raise ValueError(
                    f"rows lie outside the dates to replace: {sorted(written - replaced)}"
                )
            release_by_partition = {
                partition: release_name
                for partition, release_name in release_by_partition.items()
                if partition not in replaced
            }
            release_by_partition.update(dict.fromkeys(written, release.name))
            manifest = {
                "schema": df.schema.jsonValue(),
                "buckets": self.buckets,
                "partitions": release_by_partition,
                "note": note,
            }
            (release / _MANIFEST_FILE).write_text(json.dumps(manifest))
        for release in self.superseded():
            release.discard_if_own()

    def replace_keys(
        self,
        df: DataFrame,
        keys_df: DataFrame,
        partitions: PartitionSelection,
        note: str | None = None,
    ) -> None:
        """Within the given partitions, replace all existing rows that match ``keys_df`` with ``df``.

        Keys in ``keys_df`` that have no replacement row are deleted.
        """
        if self.exists():
            existing_df = self.read(partitions)
            join_condition = [
                existing_df[name].eqNullSafe(keys_df[name]) for name in keys_df.columns
            ]
            df = existing_df.join(keys_df, join_condition, "left_anti").unionByName(df)
        self.replace_dates(df, partitions, note)

    def superseded(self) -> list[Location]:
        """Return the releases that no retained version of the table references."""
        recent = list(islice(self.releases.finished(), RETAINED_RELEASES))
        in_use = {release.name for release in recent}.union(
            *(_contents(r)["partitions"].values() for r in recent)
        )
        return [
            release
            for release in self.releases.superseded()
            if release.name not in in_use
        ]

    def _bucket(self) -> Column:
        return pmod(xxhash64(self.keys[0]), self.buckets)

    def _partitions(self, partitions: PartitionSelection) -> set[str]:
        day_buckets = (
            day_bucket
            for selector in partitions
            for day_bucket in (
                [selector]
                if isinstance(selector, TablePartition)
                else product([selector], range(self.buckets))
            )
        )
        return {
            f"date_key={day or _NULL_DATE_PARTITION}"
            + f"/bucket={bucket}" * (self.buckets > 1)
            for day, bucket in day_buckets
        }


def find_superseded_releases(folder: Location) -> list[Location]:
    """Recursively find the releases that are no longer in use for all tables under ``folder``."""
    releases = ReleaseStore(folder)
    if current := releases.current():
        return (
            DatePartitionedTable(folder, keys=()).superseded()
            if (current / _MANIFEST_FILE).exists()
            else releases.superseded()
        )
    return [
        release
        for entry in folder.entries()
        if entry.is_folder
        for release in find_superseded_releases(folder / entry.name)
    ]


def _list_subfolders(folder: Location, depth: int) -> list[str]:
    names = [
        entry.name
        for entry in folder.entries()
        if entry.is_folder and "=" in entry.name
    ]
    if depth == 1:
        return names
    return [
        f"{name}/{subpath}"
        for name in names
        for subpath in _list_subfolders(folder / name, depth - 1)
    ]


def _contents(release: Location | None) -> dict:
    return (
        json.loads((release / _MANIFEST_FILE).read_text())
        if release
        else {"partitions": {}, "note": None}
    )
