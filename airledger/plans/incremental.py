"""Update stored tables incrementally, producing the same result as a full rebuild.

The scope of an update is derived from the batch itself, never from a diff against stored data. Replaying
a batch is therefore idempotent and recovers from a failure at any point. Registry changes are not
propagated and require a rebuild.
"""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr

from airledger.functions.temporal import timestamp_literal
from airledger.operators import guidelines, marts
from airledger.operators.registry import merge_edits
from airledger.operators.staging import (
    latest_versions,
    latest_version_order,
    filter_observed,
)
from airledger.operators.star import fact_attributes, build_hourly_facts
from airledger.plans.landing import VERSIONS_PER_TASK
from airledger.schemas import READING_KEY
from airledger.settings import Settings
from airledger.sources.files import Location
from airledger.sources.scratch import held
from airledger.sources.tables import (
    DatePartitionedTable,
    TablePartition,
    UnpartitionedTable,
)

CITY_DAY = ["city_id", "date_key"]

# Broadcast up to this many changed city-days to filter the facts without a shuffle.
MAX_BROADCAST_DAYS = 100_000

# Sampling fraction for skew detection: a city-hour with VERSIONS_PER_TASK rows yields about 100 sampled rows.
FLOOD_SAMPLE = 0.001

# Readings can compress tenfold in a shuffle, so tasks sized by shuffle bytes would sort millions of rows and spill.
ROWS_PER_MERGE_TASK = 500_000


def merge_staged(
    table: DatePartitionedTable,
    staged: DataFrame,
    derived: Mapping[str, Column] | None = None,
) -> set[TablePartition]:
    """Upsert staged rows (one per city-hour), keeping the latest version. Return the rewritten partitions."""
    with held(staged) as rows:
        return _merge(table, rows, derived)


def merge_versions(
    table: DatePartitionedTable,
    versions: DataFrame,
    derived: Mapping[str, Column] | None = None,
) -> set[TablePartition]:
    """Upsert like ``merge_staged``, allowing any number of rows per city-hour.

    ``versions`` is scanned repeatedly, so it should be materialized. Deduplication reuses the write shuffle, which
    cannot split a city-hour, so skewed input is deduplicated first. Sampling is only used to detect skew; every row
    is merged either way.
    """
    sample_counts = (
        versions.select(*READING_KEY)
        .sample(FLOOD_SAMPLE, seed=0)
        .groupBy(*READING_KEY)
        .count()
    )
    if sample_counts.filter(col("count") > VERSIONS_PER_TASK * FLOOD_SAMPLE).isEmpty():
        return _merge(table, versions, derived)
    return merge_staged(table, latest_versions(versions), derived)


def apply_edits(registry: UnpartitionedTable, edits: DataFrame) -> DataFrame:
    """Merge edits into a stored registry. Return the new registry with each city's ``merge_action``."""
    merged = merge_edits(registry.read(), edits)
    registry.replace(merged.drop("merge_action"))
    return merged


class FactTable:
    """The hourly fact table, which accepts typed readings in any order."""

    def __init__(self, root: Location, buckets: int = 1) -> None:
        self.table = DatePartitionedTable(root, READING_KEY, buckets)

    def merge(
        self, readings: DataFrame, cities: DataFrame, settings: Settings
    ) -> set[TablePartition]:
        return merge_versions(
            self.table,
            build_hourly_facts(readings, cities, settings),
            fact_attributes(readings, settings),
        )


class CityDayTable(ABC):
    """A table derived from observed facts, recomputed for the city-days that may have changed.

    A city-day is affected if it appears in the batch or has hours between the previous and current ``as_of``,
    because a forecast becomes an observation without any new row arriving.
    """

    # Lookahead: the number of subsequent days whose facts contribute to a given day's rows.
    days_ahead = 0

    def __init__(self, root: Location, buckets: int = 1) -> None:
        self.facts = FactTable(root / "facts", buckets)
        self.table = DatePartitionedTable(
            root / "rows", ["city_id"], self.facts.table.buckets
        )

    @abstractmethod
    def derive(
        self, facts: DataFrame, cities: DataFrame, settings: Settings
    ) -> DataFrame:
        """Compute the table's rows from the given facts. Each row must have ``city_id`` and ``date_key``."""

    def refresh(
        self, readings: DataFrame, cities: DataFrame, settings: Settings
    ) -> None:
        changed_partitions = self.facts.merge(readings, cities, settings)
        changed_days = readings.selectExpr(
            "city_id", "cast(observed_at AS date) AS date_key"
        )

        as_of_iso = settings.as_of.isoformat()
        start, end = sorted(
            map(datetime.fromisoformat, (self.table.note() or as_of_iso, as_of_iso))
        )
        if start < end:
            start_partitions = {
                TablePartition(start.date(), bucket)
                for bucket in range(self.table.buckets)
            }
            interval_partitions = _expand_slices(
                start_partitions, 0, (end.date() - start.date()).days
            )
            in_interval = (col("observed_at") > timestamp_literal(start)) & (
                col("observed_at") <= timestamp_literal(end)
            )
            changed_days = changed_days.union(
                self.facts.table.read(interval_partitions)
                .filter(in_interval)
                .select(CITY_DAY)
            )
            changed_partitions |= interval_partitions

        affected_partitions = _expand_slices(changed_partitions, -self.days_ahead, 0)
        affected_days = (
            changed_days.distinct()
            .withColumn("back", expr(f"explode(sequence(0, {self.days_ahead}))"))
            .selectExpr("city_id", "date_sub(date_key, back) AS date_key")
        )
        facts = self.facts.table.read(
            _expand_slices(affected_partitions, 0, self.days_ahead)
        )
        with held(
            affected_days.distinct() if self.days_ahead else affected_days
        ) as days:
            self.table.replace_keys(
                self._derive_days(days, facts, cities, settings),
                days,
                affected_partitions,
                note=as_of_iso,
            )

    def _derive_days(
        self, days: DataFrame, facts: DataFrame, cities: DataFrame, settings: Settings
    ) -> DataFrame:
        """Compute the table's rows for the given city-days.

        Stored facts are clustered by city, so partial aggregation reduces them to a few rows per day before any shuffle.
        If ``days`` is too large to broadcast, filter the derived rows, as joining the facts would shuffle every hourly row.
        """
        if days.count() <= MAX_BROADCAST_DAYS:
            required_days = days.withColumn(
                "ahead", expr(f"explode(sequence(0, {self.days_ahead}))")
            ).selectExpr("city_id", "date_add(date_key, ahead) AS date_key")
            facts = facts.join(broadcast(required_days), CITY_DAY, "left_semi")
            if not self.days_ahead:
                return self.derive(facts, cities, settings)
        rows = self.derive(facts, cities, settings)
        return rows.join(days, CITY_DAY, "left_semi").select(rows.columns)


class DailyMart(CityDayTable):
    def derive(
        self, facts: DataFrame, cities: DataFrame, settings: Settings
    ) -> DataFrame:
        return marts.build_daily_city(facts, cities, settings)


class GuidelineAlerts(CityDayTable):
    """Guideline alerts partitioned by period start date. A corrected reading can retract an alert."""

    days_ahead = 1

    def derive(
        self, facts: DataFrame, cities: DataFrame, settings: Settings
    ) -> DataFrame:
        alerts = guidelines.compute_period_alerts(
            filter_observed(facts, settings.as_of), settings
        )
        return alerts.withColumn("date_key", col("period_start").cast("date"))


def _merge(
    table: DatePartitionedTable, rows: DataFrame, derived: Mapping[str, Column] | None
) -> set[TablePartition]:
    incoming_counts = table.rows_per_slice(rows)
    partitions = set(incoming_counts)
    if partitions or not table.exists():
        row_count = sum(incoming_counts.values()) + (
            table.read(partitions).count() if table.exists() else 0
        )
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        num_tasks = (
            max(-(-row_count // ROWS_PER_MERGE_TASK), parallelism)
            if row_count > ROWS_PER_MERGE_TASK
            else None
        )
        merged = table.together_with(rows, partitions)
        table.replace_dates(
            merged,
            partitions,
            best_first=latest_version_order(rows),
            derived=derived,
            tasks=num_tasks,
        )
    return partitions


def _expand_slices(
    partitions: set[TablePartition], min_offset: int, max_offset: int
) -> set[TablePartition]:
    return {
        TablePartition(day + timedelta(days=offset), bucket)
        for day, bucket in partitions
        for offset in range(min_offset, max_offset + 1)
    }
