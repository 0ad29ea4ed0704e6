"""Landing-layer streaming jobs that ingest feed responses and raw files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, regexp_replace

from airledger.functions.parsing import parse_date
from airledger.operators import ingest, raw_lines
from airledger.operators.staging import latest_versions
from airledger.plans.incremental import merge_staged
from airledger.scaling.ranking import first_row_per_key
from airledger.schemas import READING_KEY
from airledger.session import run_concurrently
from airledger.settings import Settings
from airledger.sources.scratch import held
from airledger.sources.tables import DatePartitionedTable
from airledger.streaming.job import StreamJob


class IngestStream(StreamJob):
    """Joins air and weather responses, however far apart they arrive, and stores their readings partitioned by date.

    The valid response with the lowest ``response_id`` is kept for each fetch and feed. If an earlier attempt
    arrives late, it replaces the stored response, whose readings are retracted.
    """

    @property
    def responses(self) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.root / "responses", ingest.FETCH_KEY, self.settings.city_buckets
        )

    @property
    def readings(self) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.root / "readings", READING_KEY, self.settings.city_buckets
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return ingest.filter_valid_responses(stream_df).select(
            "*", _extract_date_key("ingested_at")
        )

    def apply(self, batch_df: DataFrame, settings: Settings) -> None:
        responses = self.responses
        readings = self.readings
        response_partitions = responses.slices_of(batch_df)
        combined_df = responses.together_with(batch_df, response_partitions)
        deduplicated_df = first_row_per_key(
            combined_df, [*ingest.FETCH_KEY, "feed"], ["response_id"]
        )
        fetch_keys_df = batch_df.select(*ingest.FETCH_KEY).distinct()
        affected_df = combined_df.join(
            fetch_keys_df, list(ingest.FETCH_KEY), "left_semi"
        )
        superseded_df = affected_df.filter("feed = 'air'").join(
            deduplicated_df.select("response_id"), "response_id", "left_anti"
        )
        retracted_df = ingest.response_hours(superseded_df).select(
            "city_id", _extract_date_key("observed_at")
        )

        # Write readings first: the superseded response must still be stored if this batch is retried.
        with held(
            ingest.merge_feeds(affected_df).select(
                "*", _extract_date_key("observed_at")
            )
        ) as merged_df:
            readings.replace_keys(
                merged_df,
                fetch_keys_df,
                readings.slices_of(retracted_df.union(merged_df[retracted_df.columns])),
            )
        responses.replace_dates(deduplicated_df, response_partitions)

    def result(self) -> DataFrame:
        return (
            self.readings.read().drop("date_key").select(ingest.obs_date_column(), "*")
        )


class RawFolderStream(StreamJob):
    """Upserts staged readings from ``RawFolder.watch`` and quarantines rejected lines by arrival date."""

    @property
    def staged(self) -> DatePartitionedTable:
        return DatePartitionedTable(
            self.root / "staged", READING_KEY, self.settings.city_buckets
        )

    @property
    def quarantine(self) -> DatePartitionedTable:
        return DatePartitionedTable(self.root / "quarantine", ["line_text"])

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return raw_lines.drop_accepted_text(
            raw_lines.parse_lines(raw_lines.filter_log_files(stream_df))
        )

    def apply(self, batch_df: DataFrame, settings: Settings) -> None:
        readings_df = latest_versions(
            raw_lines.get_accepted_readings(batch_df)
        ).withColumn("date_key", col("observed_at").cast("date"))
        # Strip ".gz" so that a rejected line that reappears in its daily archive counts as a duplicate.
        rejected_df = raw_lines.get_rejected_lines(batch_df).withColumns(
            {
                "file_name": regexp_replace("file_name", r"\.gz$", ""),
                "date_key": lit(settings.today),
            }
        )

        def quarantine_rejected_lines() -> None:
            partitions = [settings.today]
            self.quarantine.replace_dates(
                self.quarantine.together_with(rejected_df, partitions).distinct(),
                partitions,
            )

        run_concurrently(
            self.root.spark,
            [lambda: merge_staged(self.staged, readings_df), quarantine_rejected_lines],
        )

    def result(self) -> DataFrame:
        return self.staged.read().drop("date_key")


def _extract_date_key(timestamp_column: str) -> Column:
    return parse_date(expr(f"left({timestamp_column}, 10)")).alias("date_key")
