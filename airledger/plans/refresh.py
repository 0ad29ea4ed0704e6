"""The scheduled job: land, compact, build, check and publish."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from airledger.plans.landing import (
    LandingResult,
    LandingJournal,
    NoReadingsError,
    ParsedLog,
    TrackedLog,
    land,
)
from airledger.plans.publishing import Publication, csv_exports, json_exports
from airledger.plans.warehouse import Warehouse
from airledger.quality.checks import Check, Report, evaluate
from airledger.quality.rules import append_rule_results
from airledger.quality.suites import gate_checks
from airledger.session import run_concurrently
from airledger.settings import Settings
from airledger.sources.files import Location
from airledger.sources.raw_folder import CompactionResult, RawFolder
from airledger.sources.scratch import step_scope
from airledger.sources.tables import UnpartitionedTable, find_superseded_releases

log = logging.getLogger(__name__)

STAGES = {
    "all": ("land", "compact", "build", "check", "publish"),
    "backfill": ("land", "compact", "build", "check", "publish"),
    "extract": ("land", "compact"),
    "compact": ("compact",),
    "transform": ("build",),
    "test": ("build", "check"),
    "build": ("build", "check", "publish"),
    "publish": ("build", "check", "publish"),
}


class Site:
    """The storage layout of one deployment under a single root folder."""

    def __init__(self, root: Location) -> None:
        self.root = root
        self.raw = RawFolder(root / "raw")
        self.journal = LandingJournal(self.raw)
        self.warehouse = Warehouse(root / "warehouse")
        self.publication = Publication(root / "published")
        self.skipped_fetches = UnpartitionedTable(root / "skipped_fetches")
        self.quarantine = UnpartitionedTable(root / "quarantine")
        self.streams = root / "streams"

    def superseded(self) -> list[Location]:
        """Return outputs of earlier runs that are no longer read. Deletion is left to the retention policy."""
        releases = (
            store.releases
            for store in (
                self.warehouse,
                self.skipped_fetches,
                self.quarantine,
                self.journal,
            )
        )
        obsolete = [
            location
            for store in (self.raw, self.publication, *releases)
            for location in store.superseded()
        ]
        return obsolete + find_superseded_releases(self.streams)


class StagingSnapshot(NamedTuple):
    """The staged readings written by a build, and the raw folder state they were derived from."""

    rows: DataFrame
    origin: str


@dataclass
class Refresh:
    """A single pipeline run. Every step is safe to retry, so an interrupted run can simply be restarted.

    Given the same responses, a retry reuses the lines, archives and staged readings that were fully written.

    ``payloads`` is required to land and ``registry`` to build. ``extra_checks`` and the rows of ``rules`` extend
    the quality gate. ``models`` maps names to SQL statements whose results are stored in the warehouse. The run
    fails on a malformed raw line if ``strict`` is set, and on landing no readings if ``require_readings`` is set.
    The last five attributes hold the step outputs and remain available after a failure.

    Staged readings do not depend on the clock, settings or registry. To build several releases in a row, pass one
    job's ``staged`` to the next as ``reuse``; it is read instead of the raw folder while that folder is unchanged.
    If the folder has already been parsed, pass the log as ``parsed`` so that only new lines are parsed.
    """

    site: Site
    settings: Settings
    payloads: DataFrame | None = None
    registry: DataFrame | None = None
    extra_checks: Sequence[Check] = ()
    rules: DataFrame | None = None
    models: Mapping[str, str] | None = None
    strict: bool = False
    require_readings: bool = True
    reuse: StagingSnapshot | None = None
    parsed: TrackedLog | None = None

    landed: LandingResult | None = field(default=None, init=False)
    compacted: list[CompactionResult] | None = field(default=None, init=False)
    staged: StagingSnapshot | None = field(default=None, init=False)
    tables: dict[str, DataFrame] | None = field(default=None, init=False)
    report: Report | None = field(default=None, init=False)

    def run(self, stage: str = "all") -> "Refresh":
        """Run a stage. If any error-level check fails, raise ``QualityGateError`` after all checks have run."""
        if stage not in STAGES:
            raise ValueError(
                f"unknown stage {stage!r}; choose one of {', '.join(STAGES)}"
            )
        steps = STAGES[stage]
        for step, required_input in {"land": "payloads", "build": "registry"}.items():
            if step in steps and getattr(self, required_input) is None:
                raise ValueError(f"stage {stage!r} needs {required_input}")

        actions = {
            "land": lambda: self._land(stage),
            "compact": self._compact,
            "build": self._build,
            "check": self._check,
            "publish": self._publish,
        }
        for step in steps:
            if self.parsed and step in ("compact", "build"):
                # Parse before compaction merges new and old lines, and outside step_scope, which would free the result.
                self.parsed.catch_up()
            with step_scope():
                actions[step]()
        if "land" in steps:
            self.site.journal.close()
        return self

    def _land(self, stage: str) -> None:
        site = self.site
        responses = self._responses_for(stage)
        self.landed = land(
            responses,
            site.raw,
            site.skipped_fetches,
            site.journal,
            self.settings.first_plain_day,
        )
        if self.require_readings and not self.landed.dates:
            raise NoReadingsError(
                f"stage {stage!r} found no usable fetch among the responses"
            )

    def _compact(self) -> None:
        self.compacted = self.site.raw.compact(self.settings.first_plain_day)
        if self.parsed:
            self.parsed.follow_compaction(self.compacted)
        for archive in self.compacted:
            log.info(
                "%s %s: %d to %d bytes in use; %d retired bytes are still on disk",
                *archive,
            )

    def _build(self) -> None:
        warehouse = self.site.warehouse
        origin = self.site.raw.state()
        can_reuse = self.reuse is not None and self.reuse.origin == origin
        staged_df = self.reuse.rows if can_reuse else warehouse.left_staged(origin)
        if staged_df is None or self.strict or self.site.quarantine.note() != origin:
            self.tables = self._build_from_log(origin)
        else:
            self.tables = warehouse.build_from_staged(
                staged_df,
                self.registry,
                self.settings,
                self.models,
                origin,
                is_stored=True,
            )
        self.staged = (
            self.reuse
            if can_reuse
            else StagingSnapshot(self.tables["stg_readings"], origin)
        )
        log.info("built %s", ", ".join(self.tables))

    def _build_from_log(self, origin: str) -> dict[str, DataFrame]:
        parsed = self.parsed or ParsedLog(self.site.raw)

        def build() -> dict[str, DataFrame]:
            readings = parsed.readings(self.strict)
            is_skewed = parsed.is_flooded()
            return self.site.warehouse.build(
                readings, self.registry, self.settings, self.models, is_skewed, origin
            )

        tables, _ = run_concurrently(
            self.site.root.spark,
            [build, lambda: parsed.set_aside(self.site.quarantine, origin)],
        )
        return tables

    def _check(self) -> None:
        self.report = evaluate(
            self.tables, [*gate_checks(self.settings), *self.extra_checks]
        )
        if self.rules is not None:
            self.report = append_rule_results(
                self.report, self.tables["fact_hourly"], self.rules
            )
        self.report.enforce()

    def _publish(self) -> None:
        exports = csv_exports(self.tables) + json_exports(
            self.tables, self.report, self.settings
        )
        self.site.publication.publish(exports, self.settings)
        log.info("published %s", self.site.publication.address.path)

    def _responses_for(self, stage: str) -> DataFrame:
        """Filter the responses for a stage. A backfill is a regular fetch with a longer lookback than scheduled."""
        is_backfill = col("past_days") > self.settings.refetch_days
        return self.payloads.filter(
            {"extract": ~is_backfill, "backfill": is_backfill}.get(stage, lit(True))
        )
