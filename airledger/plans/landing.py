"""Ingest readings into the raw folder and parse them back into typed readings."""

import json
import logging
from collections.abc import Sequence
from datetime import date
from typing import NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, expr, lit, when, xxhash64

from airledger.operators import ingest, raw_lines
from airledger.session import run_concurrently
from airledger.sources.files import Location
from airledger.sources.raw_folder import CompactionResult, RawFolder, Segment
from airledger.sources.releases import ReleaseStore
from airledger.sources.scratch import materialize
from airledger.sources.tables import UnpartitionedTable

log = logging.getLogger(__name__)

# Skew threshold: a city-hour with more versions than this is a hot key and must be split across tasks.
VERSIONS_PER_TASK = 100_000

_ENTRY = "_entry.json"


class NoReadingsError(Exception):
    """Raised when no fetch returns a reading, which suggests a feed or network outage rather than one bad city."""


class MalformedLogError(Exception):
    """Raised in strict mode when a line is not a JSON object or has an unparseable timestamp."""


class LandingResult(NamedTuple):
    """The dates that were appended to, and the ``obs_date`` and ``city_id`` of each line."""

    dates: list[str]
    lines: DataFrame


class LandingJournal:
    """Track the progress of an unfinished run so that a retry does not append the same responses twice."""

    def __init__(self, folder: RawFolder) -> None:
        self.folder = folder
        self.releases = ReleaseStore(folder.root / "_landing")

    def append_once(
        self, payloads: DataFrame, lines: DataFrame, first_plain_day: date | None = None
    ) -> list[str]:
        """Idempotently append the lines for these responses, resuming any partial write. Return all their dates."""
        checksum = _checksum(payloads)
        entry = self._read()
        dates = []
        if entry.get("responses") == checksum:
            dates = (
                entry["dates"]
                if "dates" in entry
                else self.folder.resume_append(entry["batch"])
            )
        if not dates:
            batch_id = uuid4().hex
            self._write(responses=checksum, batch=batch_id)
            dates = self.folder.append(
                lines, batch=batch_id, first_plain_day=first_plain_day
            )
        self._write(responses=checksum, dates=dates)
        return dates

    def close(self) -> None:
        """Mark the run as complete, so that the next append is treated as a new batch."""
        self._write()

    def _read(self) -> dict:
        current = self.releases.current()
        return json.loads((current / _ENTRY).read_text()) if current else {}

    def _write(self, **entry: object) -> None:
        with self.releases.draft() as release:
            (release / _ENTRY).write_text(json.dumps(entry))
        for release in self.releases.superseded():
            release.discard_if_own()


def report_skipped(payloads: DataFrame, skipped_table: UnpartitionedTable) -> None:
    """Store and log fetches with a failed feed. A failure for one city must not block the others."""
    observation = Observation()
    skipped_table.replace(
        ingest.skipped_fetches(payloads).observe(
            observation, F.count("*").alias("fetches")
        )
    )
    if count := observation.get["fetches"]:
        log.warning(
            "skipped %d fetches with a failed feed; see %s",
            count,
            skipped_table.releases.root.path,
        )


def land(
    payloads: DataFrame,
    folder: RawFolder,
    skipped_table: UnpartitionedTable,
    journal: LandingJournal | None = None,
    first_plain_day: date | None = None,
) -> LandingResult:
    """Merge the responses and append the readings by observation date, resuming from ``journal`` if given.

    Large batches of late-arriving readings (dated before ``first_plain_day``) are compressed on write.
    """
    readings = ingest.merge_feeds(
        ingest.filter_valid_responses(payloads), verbatim=True
    )
    lines = raw_lines.to_json_lines(readings)

    def append_lines() -> list[str]:
        if journal:
            return journal.append_once(payloads, lines, first_plain_day)
        return folder.append(lines, first_plain_day=first_plain_day)

    dates, _ = run_concurrently(
        folder.spark, [append_lines, lambda: report_skipped(payloads, skipped_table)]
    )
    log.info("appended readings to %d days", len(dates))
    return LandingResult(dates, readings.select(ingest.obs_date_column(), "city_id"))


def import_log(raw_readings: DataFrame, folder: RawFolder, undated: Location) -> None:
    """Append a typed log to the raw folder unchanged. Rows with a null ``observed_at`` are written to ``undated``.

    Output is gzipped because JSON is thirty times the size of Parquet. Any input partition may span the full
    history, so lines are rebalanced by date first to avoid writing many small files.
    """
    lines = raw_lines.to_json_lines(
        raw_lines.to_feed_format(raw_readings.filter("observed_at IS NOT NULL"))
    )
    lines = lines.hint("rebalance", "obs_date")
    undated_writer = raw_readings.filter("observed_at IS NULL").write.mode("append")
    run_concurrently(
        folder.spark,
        [
            lambda: folder.append(lines, "gzip"),
            lambda: undated_writer.parquet(undated.path),
        ],
    )


class ParsedLog:
    """The parsed raw folder. Parsing is expensive, so accepted and rejected lines are materialized in one pass."""

    def __init__(self, folder: RawFolder) -> None:
        self._outcomes, self._most_versions = _parse(folder.log_lines())

    def is_flooded(self) -> bool:
        """Return whether any city-hour is a hot key, based on a fixed-size sketch collected during parsing."""
        return self._most_versions > VERSIONS_PER_TASK

    def readings(self, strict: bool = False) -> DataFrame:
        if strict and (
            line := raw_lines.get_rejected_lines(self._outcomes)
            .filter("reason != 'null_key'")
            .first()
        ):
            raise MalformedLogError(
                f"{line.reason} in {line.file_name}; the quarantine has all such lines"
            )
        return raw_lines.get_accepted_readings(self._outcomes)

    def set_aside(
        self, quarantine: UnpartitionedTable, origin: str | None = None
    ) -> None:
        quarantine.replace(raw_lines.get_rejected_lines(self._outcomes), origin)


class TrackedLog(ParsedLog):
    """A parsed log updated incrementally after appends and compactions. Previously returned readings are unaffected."""

    def __init__(self, folder: RawFolder) -> None:
        self._folder = folder
        self._covered = set(_segments_by_signature(folder))
        super().__init__(folder)

    def catch_up(self) -> None:
        """Parse new segments, or reparse the whole folder if a known segment was modified or removed."""
        segments = _segments_by_signature(self._folder)
        if not self._covered <= segments.keys():
            self._outcomes, self._most_versions = _parse(self._folder.log_lines())
        elif new_segments := [
            segment for sig, segment in segments.items() if sig not in self._covered
        ]:
            parsed_df, max_versions = _parse(self._folder.lines(new_segments))
            self._outcomes = self._outcomes.union(parsed_df)
            self._most_versions += max_versions
        self._covered = set(segments)

    def follow_compaction(self, archives: Sequence[CompactionResult]) -> None:
        """Register archives created immediately after ``catch_up``. They hold the same lines under new file names."""
        archive_names = {archive.file_name for archive in archives}
        gzip_name = concat("file_name", lit(".gz"))
        file_name = when(gzip_name.isin(archive_names), gzip_name).otherwise(
            col("file_name")
        )
        self._outcomes = self._outcomes.withColumn("file_name", file_name)
        self._covered = {
            sig for sig in self._covered if sig.archive_name not in archive_names
        }
        self._covered |= {
            sig
            for sig in _segments_by_signature(self._folder)
            if sig.archive_name in archive_names
        }


def read_log(
    folder: RawFolder, quarantine: UnpartitionedTable, strict: bool = False
) -> DataFrame:
    """Return all typed readings in the folder and overwrite ``quarantine`` with the rejected lines."""
    parsed_log = ParsedLog(folder)
    parsed_log.set_aside(quarantine)
    return parsed_log.readings(strict)


def _parse(lines: DataFrame) -> tuple[DataFrame, int]:
    """Return the materialized parse results and the approximate line count of the most frequent city-hour."""
    parsed_df = raw_lines.drop_accepted_text(raw_lines.parse_lines(lines))
    top_keys = expr(
        "approx_top_k(if(reason IS NULL, xxhash64(city_id, observed_at), NULL), 2) AS keys"
    )
    observation = Observation()
    materialized_df = materialize(parsed_df.observe(observation, top_keys))
    return materialized_df, max(
        (count for key, count in observation.get["keys"] if key is not None), default=0
    )


class _SegmentSignature(NamedTuple):
    """File metadata used to detect changes to a parsed segment and identify its target archive."""

    archive_name: str
    segment_name: str
    size: int
    modified_at: int


def _segments_by_signature(folder: RawFolder) -> dict[_SegmentSignature, Segment]:
    return {
        _SegmentSignature(
            f"{s.plain_name}.gz",
            s.location.name,
            s.location.size(),
            s.location.modified_at(),
        ): s
        for s in folder.log_segments()
    }


def _checksum(payloads: DataFrame) -> str:
    """Return an order-independent checksum of the responses."""
    hashes = xxhash64(*ingest.RESPONSE_KEY, "body").cast("decimal(38, 0)")
    count, checksum = payloads.select(F.count("*"), F.sum(hashes)).first()
    return f"{count} responses with checksum {checksum}"
