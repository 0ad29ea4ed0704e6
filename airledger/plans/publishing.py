"""Publish the four marts as CSV and the dashboard data as JSON."""

import json
from collections.abc import Mapping
from datetime import timezone
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame

from airledger.operators import dashboard
from airledger.operators.dashboard import ascending
from airledger.quality.checks import Report
from airledger.session import run_concurrently
from airledger.settings import Settings
from airledger.sources.exports import (
    CSV,
    JSON,
    ExportFormat,
    read_export,
    read_export_in_order,
    write_sorted,
)
from airledger.sources.files import Location
from airledger.sources.releases import ReleaseStore

INDEX = "index.json"
CURRENT = "current"


class Export(NamedTuple):
    form: ExportFormat
    name: str
    rows: DataFrame
    order: list[Column]
    unlisted: tuple[str, ...] = ()


def csv_exports(tables: Mapping[str, DataFrame]) -> list[Export]:
    sort_orders = {
        "mart_daily_city": ascending("date_key", "city_id"),
        "mart_latest_city": ascending("city_id"),
        "mart_hourly_profile": dashboard.profile_order(),
        "mart_health": ascending("built_at"),
    }
    return [
        Export(CSV, name, tables[name], order) for name, order in sort_orders.items()
    ]


def json_exports(
    tables: Mapping[str, DataFrame], report: Report, settings: Settings
) -> list[Export]:
    health_df = tables["mart_health"]
    trend_df = dashboard.recent_daily_means(tables["mart_daily_city"], settings)
    return [
        Export(JSON, "latest", tables["mart_latest_city"], dashboard.worst_first()),
        Export(JSON, "daily", trend_df, dashboard.trend_order(), unlisted=("city_id",)),
        Export(
            JSON,
            "profile",
            dashboard.profile_points(tables["mart_hourly_profile"]),
            dashboard.profile_order(),
        ),
        Export(JSON, "health", health_df, ascending("built_at")),
        Export(
            JSON,
            "checks",
            report.to_table(health_df.sparkSession),
            ascending("check_no"),
        ),
    ]


class Publication:
    """The published exports. Publishing replaces them atomically, so a failure leaves the previous release intact.

    A release contains ``csv/<mart>/``, ``json/<section>/`` and an index with the run timestamp, the attribution,
    and each export's schema and files. Consumers need neither Spark nor a release number: ``current.json`` is the
    index of the active release, and ``current/`` links to its folder on file systems that support links.
    """

    def __init__(self, root: Location) -> None:
        self.releases = ReleaseStore(root)
        self.address = root / f"{CURRENT}.json"

    def publish(self, exports: list[Export], settings: Settings) -> None:
        def write_export(path: str, export: Export) -> list[str]:
            write_sorted(
                export.rows, export.order, folder / path, export.form, export.unlisted
            )
            return [f"{path}/{entry.name}" for entry in (folder / path).entries()]

        by_path = {f"{export.form.name}/{export.name}": export for export in exports}
        with self.releases.draft() as folder:
            files = run_concurrently(
                folder.spark, [partial(write_export, *item) for item in by_path.items()]
            )
            index = {
                "generated_at": settings.as_of.replace(tzinfo=timezone.utc).isoformat(
                    timespec="seconds"
                ),
                "attribution": settings.attribution,
                "exports": {
                    path: dict(export.rows.drop(*export.unlisted).dtypes)
                    for path, export in by_path.items()
                },
                "files": dict(zip(by_path, files)),
            }
            (folder / INDEX).write_text(_as_json(index))
        (self.releases.root / CURRENT).link_to(folder)
        self.address.write_text(
            _as_json({"release": folder.name, **index}), update=True
        )

    def served(self) -> dict | None:
        """Return the index in ``current.json``, or None if nothing has been published."""
        return json.loads(self.address.read_text()) if self.address.exists() else None

    def read(
        self, export_format: ExportFormat, name: str, in_order: bool = False
    ) -> DataFrame:
        """Read an export from the active release, with a leading ``sort_pos`` column if ``in_order`` is set."""
        if (index := self.served()) is None:
            raise FileNotFoundError(
                f"nothing has been published at {self.address.path} yet"
            )
        path = f"{export_format.name}/{name}"
        schema = ", ".join(
            f"{column} {dtype}" for column, dtype in index["exports"][path].items()
        )
        reader = read_export_in_order if in_order else read_export
        return reader(
            self.releases.root / index["release"] / path, export_format, schema
        )

    def superseded(self) -> list[Location]:
        """Return older releases, excluding one that ``current.json`` still points to after an interrupted run."""
        active_release = (self.served() or {}).get("release")
        return [
            release
            for release in self.releases.superseded()
            if release.name != active_release
        ]


def _as_json(index: dict) -> str:
    return json.dumps(index, indent=1, ensure_ascii=False)
