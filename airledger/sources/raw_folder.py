"""Append-only raw storage: one JSON Lines file per observation date, compressed once the date is closed.

A day is too large for one writer, so each logical file is stored as numbered segments of ordered parts::

    2025-11-08.jsonl                                      an unsegmented file, as written by a single-machine tool
    2025-11-08.jsonl.000002/piece=00000000/part-….txt     lines appended to it
    2025-11-08.jsonl.gz.000003/piece=00000000/part-….gz   its archive

A segment is staged and then published with a single rename. A day's plain file and archive share one number
sequence, and an archive segment contains all lines of the lower-numbered segments. The same rename therefore
supersedes them, so a crash cannot lose or duplicate lines. Concurrent writers are not supported.

Staged segments are marked as ready before the first is published, so a restart need not rewrite the rest.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial, reduce
from typing import NamedTuple
from urllib.parse import quote, unquote
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count_if,
    expr,
    lit,
    lpad,
    regexp_replace,
    spark_partition_id,
)

from airledger.functions.parsing import parse_date
from airledger.scaling.packing import repartition_packed
from airledger.scaling.ranking import with_file_row_number
from airledger.session import run_concurrently
from airledger.sources.files import READY, Location, create_file_stream_reader
from airledger.sources.scratch import held

PLAIN_SUFFIX = ".jsonl"
ARCHIVE_SUFFIX = ".jsonl.gz"

# Gzip is not splittable, so this caps the archive data read by one task: about 120 MB of typical lines.
LINES_PER_ARCHIVE_PART = 400_000

# Below this many late-arriving lines for closed dates (about 3 MB), a separate compressed write is not worthwhile.
MIN_LINES_TO_COMPRESS = 10_000

_SEGMENT_PATTERN = re.compile(r"(.+)\.(\d{6,})")
_DAILY_FILE_PATTERN = re.compile(r"([0-9]{4}-[0-9]{2}-[0-9]{2})\.jsonl")
_STAGING_PREFIX = "_writing-"
_MANIFEST_FILE = "_notes.json"
_TEXT_OPTIONS = {"lineSep": "\n", "recursiveFileLookup": "true"}


class Segment(NamedTuple):
    """A segment of a raw file. Number 0 is an unsegmented file stored under its own name.

    Another tool may append to such a file after archiving. ``receipt`` is the marker recording what was archived.
    """

    file_name: str
    number: int
    location: Location
    receipt: Location | None = None

    @property
    def is_archive(self) -> bool:
        return self.file_name.endswith(ARCHIVE_SUFFIX)

    @property
    def plain_name(self) -> str:
        return self.file_name.removesuffix(".gz")


class CompactionResult(NamedTuple):
    """The result of compacting one day. ``outcome`` is ``archived`` for its first archive, otherwise ``merged``.

    ``bytes_retired`` is the size of the day's superseded files from earlier runs, which use storage until deleted.
    """

    file_name: str
    outcome: str
    bytes_before: int
    bytes_after: int
    bytes_retired: int


class RawFolder:
    def __init__(self, root: Location) -> None:
        self.root = root
        self.spark = root.spark

    def segments(self) -> list[Segment]:
        """Return all active segments, regardless of file name."""
        return [
            segment for segment, is_superseded in self._listing() if not is_superseded
        ]

    def log_segments(self) -> list[Segment]:
        """Return the active segments of plain and archived log files."""
        return [
            s
            for s in self.segments()
            if s.file_name.endswith((PLAIN_SUFFIX, ARCHIVE_SUFFIX))
        ]

    def superseded(self) -> list[Location]:
        """Return paths from earlier runs that an archive has replaced. They are never read and are safe to delete."""
        return [
            segment.location
            for segment, is_superseded in self._listing()
            if is_superseded
        ]

    def file_sizes(self) -> dict[str, int]:
        """Return the stored size of each logical file in bytes."""
        sizes = defaultdict(int)
        for segment in self.segments():
            sizes[segment.file_name] += segment.location.size()
        return dict(sizes)

    def state(self) -> str:
        """Return a fingerprint of the active segments for change detection."""
        return json.dumps(
            [
                (s.location.name, s.location.size(), s.location.modified_at())
                for s in self.segments()
            ]
        )

    def lines(self, segments: Sequence[Segment]) -> DataFrame:
        """Read ``file_name`` and ``line_text`` from the given segments, including blank and malformed lines."""
        return self._unarchived(segments).select("file_name", "line_text")

    def log_lines(self) -> DataFrame:
        """Read all plain and archived log files. Raise FileNotFoundError if there are none."""
        segments = self.log_segments()
        if not segments:
            raise FileNotFoundError(
                f"{self.root.path} holds no log file; land some responses first"
            )
        return self.lines(segments)

    def day_lines(self, days: Iterable[date | str]) -> DataFrame:
        """Read the files for the given dates without opening any others."""
        names = {f"{day}{PLAIN_SUFFIX}" for day in days}
        return self.lines([s for s in self.segments() if s.plain_name in names])

    def numbered_lines(self, file_names: Iterable[str]) -> DataFrame:
        """Read the given files and add ``line_pos``, the 1-based line number within each file."""
        names = set(file_names)
        return self._numbered(
            [s for s in self.segments() if s.file_name in names], col("file_name")
        )

    def watch(self, files_per_batch: int) -> DataFrame:
        """Stream lines from files as they arrive. Compaction may remove a file before it is processed."""
        reader = create_file_stream_reader(self.spark, files_per_batch).option(
            "ignoreMissingFiles", True
        )
        return _with_source_metadata(
            reader.options(**_TEXT_OPTIONS).text(self.root.path)
        ).select("file_name", "line_text")

    def append(
        self,
        lines: DataFrame,
        codec: str = "none",
        batch: str | None = None,
        first_plain_day: date | None = None,
    ) -> list[str]:
        """Append each ``line_text`` to the plain file for its ``obs_date`` and return the affected dates.

        There is no shuffle: each partition writes one part per date it contains.
        If ``codec`` is set, the new parts are compressed; they are read and archived like any others.
        Large batches for dates before ``first_plain_day`` are also compressed, as they only await the next compaction.
        ``batch`` is a unique, never reused ID that ``resume_append`` uses to recover an interrupted append.
        """
        with self._staging(batch) as staging:
            if first_plain_day is None:
                staged = _write_parts(
                    _assign_daily_parts(lines), staging / "plain", codec
                )
            else:
                staged = _write_daily_parts(
                    lines, staging / "plain", codec, first_plain_day
                )
            with _ready_marker(staging / "plain", dict.fromkeys(staged)):
                self._publish(staged, after=self._listing())
        return [file_name.removesuffix(PLAIN_SUFFIX) for file_name in staged]

    def resume_append(self, batch: str) -> list[str]:
        """Resume an interrupted append and return all its dates, or an empty list if it was not fully staged."""
        staged_dir = self.root / f"{_STAGING_PREFIX}{batch}" / "plain"
        if file_names := _read_staged_manifest(staged_dir):
            self._publish(
                _list_folders_by_file_name(staged_dir),
                self._listing(),
                Location.finish_publishing_as,
            )
        return [file_name.removesuffix(PLAIN_SUFFIX) for file_name in file_names]

    def restore(self, lines: DataFrame) -> RawFolder:
        """Populate an empty folder from a DataFrame of ``file_name``, ``line_no`` and ``line_text``."""
        if self.segments():
            raise FileExistsError(f"{self.root.path} already holds raw files")

        def stage_lines(df: DataFrame, codec: str) -> dict[str, Location]:
            sorted_lines = (
                df.repartitionByRange("file_name", "line_no")
                .withColumn("piece", _format_part_number(spark_partition_id()))
                .sortWithinPartitions("file_name", "piece", "line_no")
            )
            return _write_parts(sorted_lines, staging / codec, codec)

        is_gzip = col("file_name").endswith(".gz")
        with self._staging() as staging:
            archives, plain_files = run_concurrently(
                self.spark,
                [
                    lambda: stage_lines(lines.filter(is_gzip), "gzip"),
                    lambda: stage_lines(lines.filter(~is_gzip), "none"),
                ],
            )
            # Publish archives first so that a plain file for the same day is treated as late-arriving data.
            self._publish({**archives, **plain_files}, after=[])
        return self

    def compact(
        self, first_plain_day: date, lines_per_piece: int = LINES_PER_ARCHIVE_PART
    ) -> list[CompactionResult]:
        """Compact plain files dated before ``first_plain_day`` into archives, without parsing or modifying lines.

        Late-arriving lines follow those of the existing archive. Parts are split at fixed line numbers, so identical
        content produces identical bytes regardless of write history. An archive staged by an interrupted run is reused
        unless its source segments have changed.
        """
        listing = self._listing()
        active = [segment for segment, is_superseded in listing if not is_superseded]
        closed_files = {
            s.file_name
            for s in active
            if (day := _parse_file_date(s.file_name)) and day < first_plain_day
        }
        sources = [s for s in active if s.plain_name in closed_files]
        if not sources:
            return []

        manifest = defaultdict(
            lambda: {"lines_per_piece": lines_per_piece, "sizes": {}}
        )
        for segment in sources:
            manifest[f"{segment.plain_name}.gz"]["sizes"][
                segment.location.name
            ] = segment.location.size()
        reusable = self._ready_archives(manifest)
        archives = self._publish(reusable, listing, Location.finish_publishing_as)
        if pending := [s for s in sources if f"{s.plain_name}.gz" not in reusable]:
            archives += self._archive(pending, listing, manifest, lines_per_piece)

        results = []
        for archive in sorted(archives, key=lambda segment: segment.file_name):
            replaced = [s for s in sources if s.plain_name == archive.plain_name]
            outcome = "merged" if any(s.is_archive for s in replaced) else "archived"
            bytes_before = sum(manifest[archive.file_name]["sizes"].values())
            for segment in replaced:
                segment.location.discard_if_own()
            superseded_paths = (
                s.location for s, _ in listing if s.plain_name == archive.plain_name
            )
            bytes_retired = sum(
                location.size() for location in superseded_paths if location.exists()
            )
            results.append(
                CompactionResult(
                    archive.file_name,
                    outcome,
                    bytes_before,
                    archive.location.size(),
                    bytes_retired,
                )
            )
        return results

    def _ready_archives(self, manifest: dict[str, dict]) -> dict[str, Location]:
        """Find verified but unpublished archives from interrupted runs whose sources exactly match ``manifest``."""
        reusable = {}
        for staged_dir in (
            self.root / name / "gzip"
            for name, _ in self.root.entries()
            if name.startswith(_STAGING_PREFIX)
        ):
            matching = {
                name
                for name, entry in _read_staged_manifest(staged_dir).items()
                if entry == manifest.get(name)
            }
            reusable.update(
                {
                    name: folder
                    for name, folder in _list_folders_by_file_name(staged_dir).items()
                    if name in matching
                }
            )
        return reusable

    def _archive(
        self,
        sources: list[Segment],
        listing: list[tuple[Segment, bool]],
        manifest: dict,
        lines_per_piece: int,
    ) -> list[Segment]:
        """Write, verify and publish one archive per date in ``sources``."""
        closed_files = {s.plain_name for s in sources}
        unsegmented = [
            (s, is_superseded)
            for s, is_superseded in listing
            if s.number == 0 and s.plain_name in closed_files
        ]
        markers = run_concurrently(
            self.spark, [partial(self._receipt, *entry) for entry in unsegmented]
        )
        scan_metrics = Observation()
        lines = self._numbered(
            sources,
            regexp_replace("file_name", r"\.jsonl$", ARCHIVE_SUFFIX),
            scan_metrics,
        )
        with_parts = lines.withColumn(
            "piece", _format_part_number(expr(f"(line_pos - 1) div {lines_per_piece}"))
        )
        max_parts = scan_metrics.get["lines"] // lines_per_piece + len(closed_files)
        repartitioned = repartition_packed(with_parts, max_parts, "file_name", "piece")
        sorted_lines = repartitioned.sortWithinPartitions(
            "file_name", "piece", "line_pos"
        )
        with self._staging() as staging:
            staged = _write_parts(sorted_lines, staging / "gzip", "gzip")
            # The raw folder is the only copy, so verify the archived line count before replacing anything.
            if self._scan(staged.values()).count() != scan_metrics.get["lines"]:
                raise OSError(
                    f"the new archives in {self.root.path} lack lines; nothing was replaced"
                )
            for (segment, _), (name, content) in zip(unsegmented, markers):
                if archive := staged.get(f"{segment.plain_name}.gz"):
                    (archive / name).write_text(content)
            with _ready_marker(
                staging / "gzip",
                {file_name: manifest[file_name] for file_name in staged},
            ):
                return self._publish(staged, after=listing)

    def _listing(self) -> list[tuple[Segment, bool]]:
        """List every segment with a flag indicating whether an archive supersedes it."""
        segments = []
        for name, is_folder in self.root.entries():
            if name.startswith(("_", ".")):
                continue
            if not is_folder:
                segments.append(Segment(name, 0, self.root / name))
            elif match := _SEGMENT_PATTERN.fullmatch(name):
                segments.append(
                    Segment(unquote(match[1]), int(match[2]), self.root / name)
                )
        segments.sort(key=lambda segment: segment[:2])
        archives = {s.plain_name: s for s in segments if s.is_archive}
        return [
            _check_archive_coverage(archives.get(s.plain_name), s) for s in segments
        ]

    def _receipt(
        self, unsegmented_file: Segment, is_superseded: bool
    ) -> tuple[str, str]:
        """Return the name and content of the marker recording how much of an unsegmented file is archived."""
        if is_superseded:
            return unsegmented_file.receipt.name, unsegmented_file.receipt.read_text()
        return _archive_marker_name(unsegmented_file), _line_checksum(
            self._whole_lines(unsegmented_file)
        )

    def _whole_lines(self, unsegmented_file: Segment) -> DataFrame:
        return with_file_row_number(
            self._scan([unsegmented_file.location]), "file_name", ["_start"], "line_pos"
        )

    def _unarchived(self, segments: Sequence[Segment]) -> DataFrame:
        """Scan the segments, skipping a file's already archived prefix if its checksum still matches."""
        scans = [self._scan(s.location for s in segments if not s.receipt)]
        for segment in (s for s in segments if s.receipt):
            lines = self._whole_lines(segment)
            checksum = segment.receipt.read_text()
            in_prefix = col("line_pos") <= int(checksum.partition(" ")[0] or 0)
            new_lines = (
                lines.filter(~in_prefix)
                if _line_checksum(lines.filter(in_prefix)) == checksum
                else lines
            )
            scans.append(
                new_lines.repartition("_start")
                .sortWithinPartitions("line_pos")
                .drop("line_pos")
            )
        return reduce(DataFrame.unionByName, scans)

    def _scan(self, locations: Iterable[Location]) -> DataFrame:
        """Read raw files, failing on corrupt or missing ones regardless of the session config.

        Spark sizes tasks by on-disk bytes. Archives contain ten times as many lines per byte, so they are
        scanned separately to avoid packing them into a few straggler tasks.
        """
        paths = [
            re.sub(r"([*?\[\]{}\\])", r"\\\1", location.path) for location in locations
        ]
        by_codec = defaultdict(list)
        for path in paths:
            by_codec[bool(re.search(r"\.gz(\.\d+)?$", path))].append(path)
        reader = self.spark.read.options(
            ignoreCorruptFiles=False, ignoreMissingFiles=False, **_TEXT_OPTIONS
        )
        return reduce(
            DataFrame.union,
            (
                _with_source_metadata(reader.text(group))
                for group in by_codec.values() or [[]]
            ),
        )

    def _numbered(
        self,
        segments: Sequence[Segment],
        file_name: Column,
        metrics: Observation | None = None,
    ) -> DataFrame:
        """Number the lines within each ``file_name``, ordering archived lines before those from plain files."""
        lines = self._unarchived(segments).withColumns(
            {"_plain": ~col("file_name").endswith(".gz"), "file_name": file_name}
        )
        if metrics:
            lines = lines.observe(metrics, F.count("*").alias("lines"))
        numbered = with_file_row_number(
            lines, "file_name", ["_plain", "_path", "_start"], "line_pos"
        )
        return numbered.select("file_name", "line_pos", "line_text")

    @contextmanager
    def _staging(self, name: str | None = None) -> Iterator[Location]:
        """Yield a temporary staging folder on the same file system, named so that readers ignore it."""
        staging = (
            self.root / f"{_STAGING_PREFIX}{name or uuid4().hex}"
        ).create_own_folder()
        try:
            yield staging
        finally:
            staging.discard_if_own()

    def _publish(
        self,
        staged: dict[str, Location],
        after: list[tuple[Segment, bool]],
        rename: Callable[[Location, Location], None] | None = None,
    ) -> list[Segment]:
        """Publish segments numbered from the ``after`` snapshot, so an archive cannot supersede data it has not read."""
        last_number = defaultdict(int)
        for segment, _ in after:
            last_number[segment.plain_name] = max(
                last_number[segment.plain_name], segment.number
            )

        published = []
        for file_name, folder in staged.items():
            plain_name = file_name.removesuffix(".gz")
            number = last_number[plain_name] = last_number[plain_name] + 1
            escaped_name = re.sub(
                r"^[_.]", lambda m: f"%{ord(m[0]):X}", quote(file_name, safe="")
            )
            target = self.root / f"{escaped_name}.{number:06d}"
            (rename or Location.publish_as)(folder, target)
            published.append(Segment(file_name, number, target))
        return published


def _write_parts(lines: DataFrame, target: Location, codec: str) -> dict[str, Location]:
    """Write lines partitioned by file name and part, and return the output folders keyed by file name."""
    writer = lines.select("file_name", "piece", "line_text").write.partitionBy(
        "file_name", "piece"
    )
    writer.mode("append").text(target.path, compression=codec, lineSep="\n")
    return _list_folders_by_file_name(target)


def _assign_daily_parts(lines: DataFrame) -> DataFrame:
    file_name = concat("obs_date", lit(PLAIN_SUFFIX))
    return lines.withColumns(
        {"file_name": file_name, "piece": _format_part_number(spark_partition_id())}
    )


def _write_daily_parts(
    lines: DataFrame, target: Location, codec: str, first_plain_day: date
) -> dict[str, Location]:
    """Write daily parts, gzipping large batches of late data. Each codec needs its own write, so materialize first."""
    is_late = coalesce(parse_date(col("obs_date")) < first_plain_day, lit(False))
    late_metrics = Observation()
    with held(
        lines.observe(late_metrics, count_if(is_late).alias("lines")), codec="zstd"
    ) as materialized:
        if late_metrics.get["lines"] < MIN_LINES_TO_COMPRESS:
            return _write_parts(_assign_daily_parts(materialized), target, codec)
        _write_parts(_assign_daily_parts(materialized.filter(is_late)), target, "gzip")
        return _write_parts(
            _assign_daily_parts(materialized.filter(~is_late)), target, codec
        )


def _list_folders_by_file_name(written: Location) -> dict[str, Location]:
    folders = (
        entry.name for entry in written.entries() if entry.name.startswith("file_name=")
    )
    return {
        unquote(folder.removeprefix("file_name=")): written / folder
        for folder in folders
    }


@contextmanager
def _ready_marker(written: Location, notes: dict) -> Iterator[None]:
    """Write a manifest and ready marker so a later run can publish after a crash. Remove the marker before cleanup."""
    (written / _MANIFEST_FILE).write_text(json.dumps(notes))
    (written / READY).write_text("")
    try:
        yield
    finally:
        (written / READY).discard_if_own()


def _read_staged_manifest(written: Location) -> dict:
    """Read an interrupted run's manifest of staged files, published or not. Empty if there is no ready marker."""
    return (
        json.loads((written / _MANIFEST_FILE).read_text())
        if (written / READY).exists()
        else {}
    )


def _format_part_number(number: Column) -> Column:
    return lpad(number.cast("string"), 8, "0")


def _with_source_metadata(text_df: DataFrame) -> DataFrame:
    """Add each line's source file and split offset. Paths are URL-encoded, and segment names are double-encoded."""
    with_metadata = text_df.selectExpr(
        "value AS line_text",
        "_metadata.file_path AS _path",
        "_metadata.file_block_start AS _start",
        "substring_index(substring_index(_metadata.file_path, '/piece=', 1), '/', -1) AS entry",
    )
    base_name_expr = (
        "left(entry, length(entry) - length(substring_index(entry, '.', -1)) - 1)"
    )
    file_name_expr = f"""if(endswith(_path, entry),
                       url_decode(replace(entry, '+', '%2B')),
                       url_decode(url_decode({base_name_expr}))) AS file_name"""
    return with_metadata.selectExpr(file_name_expr, "line_text", "_path", "_start")


def _parse_file_date(file_name: str) -> date | None:
    """Parse the date from a plain daily file name. Return None for archives and names that are not valid dates."""
    match = _DAILY_FILE_PATTERN.fullmatch(file_name)
    try:
        return date.fromisoformat(match[1]) if match else None
    except ValueError:
        return None


def _archive_marker_name(unsegmented_file: Segment) -> str:
    return f"_holds-{unsegmented_file.location.size()}-bytes-of-{unsegmented_file.file_name}"


def _line_checksum(numbered_lines: DataFrame) -> str:
    count, checksum = numbered_lines.selectExpr(
        "count(*)", "bit_xor(xxhash64(line_pos, line_text))"
    ).first()
    return f"{count} lines with checksum {checksum}"


def _check_archive_coverage(
    archive: Segment | None, segment: Segment
) -> tuple[Segment, bool]:
    """Return the segment with its archive marker, if any, and whether the archive contains all of its lines.

    An unsegmented file remains superseded only while its size matches the size recorded in the marker.
    """
    if archive is None or segment.number >= archive.number:
        return segment, False
    if segment.number > 0:
        return segment, True
    for name, _ in archive.location.entries():
        if name.endswith(f"-bytes-of-{segment.file_name}"):
            return segment._replace(
                receipt=archive.location / name
            ), name == _archive_marker_name(segment)
    return segment, False
