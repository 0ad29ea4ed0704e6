"""Streaming jobs that monitor feed health and air quality, and raise alerts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, desc, lead, when

from airledger.functions.temporal import hours, timestamp_literal, slot_number
from airledger.operators.staging import to_typed_readings
from airledger.operators.star import join_city_dimension
from airledger.plans.incremental import GuidelineAlerts
from airledger.quality.log_faults import compute_slot_quality
from airledger.scaling.ranking import first_row_per_key
from airledger.settings import Settings
from airledger.sources.tables import UnpartitionedTable
from airledger.streaming.job import CityStreamJob, FactStreamJob


class RunQualityStream(CityStreamJob):
    """Counts rows and data quality faults per schedule slot.

    Incrementing counts is not idempotent, so the totals are kept in Spark's state store, which holds four rows per
    day. Each batch contains the updated totals of the slots that changed.
    """

    output_mode = "update"

    @property
    def slots(self) -> UnpartitionedTable:
        return UnpartitionedTable(self.root / "slots")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return compute_slot_quality(stream_df, self.cities, self.settings)

    def apply(self, batch_df: DataFrame, settings: Settings) -> None:
        self.slots.replace(
            first_row_per_key(
                self.slots.together_with(batch_df), ["slot_start"], [desc("row_count")]
            )
        )

    def result(self) -> DataFrame:
        return self.slots.read()


class SilenceAlertStream(CityStreamJob):
    """Opens an alert when a city sends no data for ``fresh_hours``, and closes it when data resumes.

    The stored table holds each city's activity periods: one row per alert, plus one. A late-arriving row
    extends, merges or adds periods, which shifts, retracts or splits the alerts between them. Rows with
    future timestamps stay pending in the same table until the clock reaches them.
    """

    @property
    def spells(self) -> UnpartitionedTable:
        return UnpartitionedTable(self.root / "spells")

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.selectExpr(
            "city_id", "ingested_at AS first_seen", "ingested_at AS last_seen"
        ).dropna()

    def apply(self, batch_df: DataFrame, settings: Settings) -> None:
        self.spells.replace(
            _merge_activity_periods(
                self.spells.together_with(
                    join_city_dimension(batch_df.distinct(), self.cities)
                ),
                settings,
            )
        )

    def result(self) -> DataFrame:
        """Recompute the alerts as of now, because no batch arrives to open them if every city stops sending data."""
        alerts_df = _merge_activity_periods(self.spells.read(), self.now()).filter(
            "alert_at IS NOT NULL"
        )
        return alerts_df.select("city_id", "last_seen", "alert_at", "resumed_at")


class GuidelineAlertStream(FactStreamJob):
    """Alerts on sliding 24-hour PM2.5 means above the guideline, and retracts alerts invalidated by corrections."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return to_typed_readings(stream_df, through="pm2_5")

    def apply(self, batch_df: DataFrame, settings: Settings) -> None:
        GuidelineAlerts(self.root, settings.city_buckets).refresh(
            batch_df, self.cities, settings
        )

    def result(self) -> DataFrame:
        return GuidelineAlerts(self.root).table.read().drop("date_key")


def _merge_activity_periods(periods_df: DataFrame, settings: Settings) -> DataFrame:
    """Merge activity periods less than ``fresh_hours`` apart and compute their alerts. Future periods stay unmerged."""
    gap_threshold = hours(settings.fresh_hours)
    now = timestamp_literal(settings.as_of)
    period_bounds = F.min("first_seen").alias("first_seen"), F.max("last_seen").alias(
        "last_seen"
    )
    city_window = Window.partitionBy("city_id").orderBy("first_seen", "last_seen")
    previous_last_seen = F.max("last_seen").over(
        city_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    deadline = col("last_seen") + gap_threshold
    merged_df = (
        periods_df.filter(col("first_seen") <= now)
        # A gap of fresh_hours cannot fit inside a slot of that length, so only each slot's min and max are needed.
        .groupBy("city_id", slot_number("first_seen", settings.fresh_hours))
        .agg(*period_bounds)
        .withColumn(
            "after_silence", col("first_seen") >= previous_last_seen + gap_threshold
        )
        .withColumn("spell", count_if("after_silence").over(city_window))
        .groupBy("city_id", "spell")
        .agg(*period_bounds)
        .withColumn("resumed_at", lead("first_seen").over(city_window))
        .withColumn("alert_at", when(deadline <= coalesce("resumed_at", now), deadline))
    )
    pending_df = periods_df.filter(col("first_seen") > now).distinct()
    return merged_df.drop("spell").unionByName(pending_df, allowMissingColumns=True)
