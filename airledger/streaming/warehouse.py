"""Streaming jobs that incrementally update the fact table and the marts from raw readings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, when

from airledger.functions.temporal import timestamp_literal
from airledger.operators import marts
from airledger.operators.staging import latest_version_order, to_typed_readings
from airledger.plans.incremental import DailyMart, FactTable
from airledger.scaling.ranking import first_row_per_key
from airledger.settings import Settings
from airledger.sources.tables import UnpartitionedTable
from airledger.streaming.job import CityStreamJob, FactStreamJob


class FactStream(FactStreamJob):
    """Upserts each batch into the fact table, so corrections and backfills replace older versions."""

    def apply(self, batch_df: DataFrame, settings: Settings) -> None:
        FactTable(self.root / "facts", settings.city_buckets).merge(
            batch_df, self.cities, settings
        )

    def result(self) -> DataFrame:
        return FactTable(self.root / "facts").table.read()


class DailyMartStream(FactStreamJob):
    """Recomputes the city-days affected by each batch, so superseded values drop out of the aggregates."""

    def apply(self, batch_df: DataFrame, settings: Settings) -> None:
        DailyMart(self.root, settings.city_buckets).refresh(
            batch_df, self.cities, settings
        )

    def result(self) -> DataFrame:
        return DailyMart(self.root).table.read()


class LatestCityStream(CityStreamJob):
    """Maintains each city's latest reading. Forecasts are stored but excluded from the result until they are current."""

    @property
    def candidates(self) -> UnpartitionedTable:
        return UnpartitionedTable(self.root / "candidates")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return to_typed_readings(stream_df)

    def apply(self, batch_df: DataFrame, settings: Settings) -> None:
        pending_hour = when(
            col("observed_at") > timestamp_literal(settings.as_of), col("observed_at")
        )
        candidates_df = self.candidates.together_with(batch_df).withColumn(
            "pending_hour", pending_hour
        )
        latest_df = first_row_per_key(
            candidates_df,
            ["city_id", "pending_hour"],
            [desc("observed_at"), *latest_version_order(batch_df)],
        )
        self.candidates.replace(latest_df.drop("pending_hour"))

    def result(self) -> DataFrame:
        return marts.build_latest_city(self.candidates.read(), self.cities, self.now())
