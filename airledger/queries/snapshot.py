"""Access to the directory of input tables that the built-in queries read."""

from dataclasses import replace
from datetime import datetime
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession

from airledger.operators.staging import (
    latest_versions,
    latest_versions_by_city,
    filter_observed,
    to_typed_readings,
)
from airledger.operators.star import build_city_dimension, build_hourly_facts
from airledger.plans.refresh import Site
from airledger.plans.warehouse import Materializer, derive_tables, keep_nothing
from airledger.schemas import INPUT_TABLES, MEASURES
from airledger.session import tune_partitions_for_size
from airledger.settings import Settings
from airledger.sources.files import Location
from airledger.sources.scratch import new_scratch_location

# A snapshot does not record when it was taken. These Spark config keys supply its as-of time and the
# time of the first refresh that it covers.
AS_OF = "spark.airledger.asOf"
FIRST_REFRESH = "spark.airledger.firstRefresh"
DEFAULT_TIMES = {AS_OF: "2025-11-10 13:00", FIRST_REFRESH: "2025-09-28 00:00"}

# Spark config key holding the contents of a TOML settings file, to override the default time zone and thresholds.
SETTINGS = "spark.airledger.settings"


class Snapshot:
    """Reads input tables from ``<data_dir>/<table>.parquet``. All query writes go to scratch space.

    ``through`` names the last column that a query needs; see ``to_typed_readings``.
    """

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark = spark
        self.folder = Location(spark, data_dir)
        self.settings = replace(
            Settings.from_toml(spark.conf.get(SETTINGS, "")), as_of=self.time(AS_OF)
        )

    def time(self, config_key: str) -> datetime:
        return datetime.fromisoformat(
            self.spark.conf.get(config_key, DEFAULT_TIMES[config_key])
        )

    def table(self, name: str) -> DataFrame:
        location = self.folder / f"{name}.parquet"
        df = self.spark.read.schema(INPUT_TABLES[name]).parquet(location.path)
        tune_partitions_for_size(self.spark, location.size())
        return df

    @cached_property
    def cities(self) -> DataFrame:
        return build_city_dimension(self.table("city_registry"))

    def readings(self, through: str = MEASURES[-1]) -> DataFrame:
        return to_typed_readings(self.table("raw_readings"), through)

    def facts(self, through: str = MEASURES[-1]) -> DataFrame:
        return build_hourly_facts(
            latest_versions(self.readings(through)), self.cities, self.settings
        )

    def observed_facts(self, through: str = MEASURES[-1]) -> DataFrame:
        return filter_observed(self.facts(through), self.settings.as_of)

    def long_term_facts(self) -> DataFrame:
        """Return the observed facts from the union of ``raw_readings`` and ``earlier_readings``."""
        readings = self.readings().union(
            to_typed_readings(self.table("earlier_readings"))
        )
        return filter_observed(
            build_hourly_facts(latest_versions(readings), self.cities, self.settings),
            self.settings.as_of,
        )

    def facts_by_city(self, *table_names: str) -> DataFrame:
        """Return the observed facts from the given readings tables, partitioned by city."""
        readings = to_typed_readings(
            reduce(DataFrame.union, map(self.table, table_names))
        )
        facts = build_hourly_facts(
            latest_versions_by_city(readings), self.cities, self.settings
        )
        return filter_observed(facts, self.settings.as_of)

    def warehouse(
        self, materializer: Materializer = keep_nothing
    ) -> dict[str, DataFrame]:
        return derive_tables(
            self.readings(), self.table("city_registry"), self.settings, materializer
        )

    def workspace(self, label: str) -> Location:
        return new_scratch_location(self.spark, label)

    def site(self) -> Site:
        """Create a ``Site`` in scratch space and restore its raw folder from ``log_lines``."""
        site = Site(self.workspace("site"))
        site.raw.restore(self.table("log_lines"))
        return site
