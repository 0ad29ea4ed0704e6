"""Landing-layer queries on feed responses and the raw folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit

from airledger.functions.temporal import timestamp_literal
from airledger.operators import ingest, raw_lines
from airledger.operators.staging import latest_versions
from airledger.plans.landing import import_log, read_log, report_skipped
from airledger.queries.snapshot import Snapshot
from airledger.session import create_small_dataframe
from airledger.sources.raw_folder import RawFolder
from airledger.sources.tables import UnpartitionedTable


def payload_to_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each response's parallel arrays into one row per hour."""
    return ingest.explode_responses(Snapshot(spark, data_dir).table("feed_payloads"))


def ingest_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each fetch's air and weather responses into readings. Skipped fetches are stored and logged."""
    snapshot = Snapshot(spark, data_dir)
    payloads = snapshot.table("feed_payloads")
    report_skipped(payloads, UnpartitionedTable(snapshot.workspace("skipped")))
    return ingest.merge_feeds(ingest.filter_valid_responses(payloads))


def ingest_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities skipped in each run, with the status of each feed."""
    return ingest.skipped_fetches(Snapshot(spark, data_dir).table("feed_payloads"))


def partitioned_append(
    spark: SparkSession, data_dir: str, recent_days: int = 6
) -> DataFrame:
    """Write the log as JSON Lines in two appends, older fetches first, and return daily line counts after each."""
    snapshot = Snapshot(spark, data_dir)
    folder = RawFolder(snapshot.workspace("raw"))
    undated_location = snapshot.workspace("undated")
    readings = snapshot.table("raw_readings")
    is_older = coalesce(
        col("ingested_at") < timestamp_literal(snapshot.settings.midnight(recent_days)),
        lit(False),
    )

    import_log(readings.filter(is_older), folder, undated_location)
    first_append_counts = (
        folder.lines(folder.segments()).groupBy("file_name").count().collect()
    )
    import_log(readings.filter(~is_older), folder, undated_location)

    return (
        folder.lines(folder.segments())
        .groupBy("file_name")
        .agg(
            expr("count(*) AS rows_total"),
            expr("count(get_json_object(line_text, '$.pm2_5')) AS pm2_5_values"),
        )
        .join(
            create_small_dataframe(
                spark, first_append_counts, "file_name string, rows_first bigint"
            ),
            "file_name",
            "left",
        )
        .select(
            raw_lines.file_stem().cast("date").alias("obs_date"),
            "rows_first",
            "rows_total",
            "pm2_5_values",
        )
        .fillna({"rows_first": 0})
    )


def raw_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the plain and compressed JSON Lines files into one typed DataFrame, quarantining invalid lines."""
    site = Snapshot(spark, data_dir).site()
    return read_log(site.raw, site.quarantine)


def raw_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write invalid raw lines and their rejection reasons to the quarantine table, then read it back."""
    snapshot = Snapshot(spark, data_dir)
    quarantine = UnpartitionedTable(snapshot.workspace("quarantine"))
    quarantine.replace(
        raw_lines.get_rejected_lines(
            raw_lines.parse_lines(
                raw_lines.filter_log_files(snapshot.table("log_lines"))
            )
        )
    )
    return quarantine.read()


def compact_late_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact backfilled lines into their daily archives and return the merged archives' lines in stored order."""
    snapshot = Snapshot(spark, data_dir)
    raw_folder = snapshot.site().raw
    archives = raw_folder.compact(snapshot.settings.first_plain_day)
    return raw_folder.numbered_lines(
        archive.file_name for archive in archives if archive.outcome == "merged"
    )


def raw_day_lookup(spark: SparkSession, data_dir: str, days_ago: int = 8) -> DataFrame:
    """Return the latest version of each reading for one past day, scanning only that day's files."""
    snapshot = Snapshot(spark, data_dir)
    day = snapshot.settings.days_ago(days_ago)
    readings = raw_lines.get_accepted_readings(
        raw_lines.parse_lines(snapshot.site().raw.day_lines([day]))
    )
    return latest_versions(readings.filter(col("observed_at").cast("date") == day))


def raw_partition_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each raw file for duplicate city-hours and readings that do not match the date in its name."""
    return raw_lines.audit_files(Snapshot(spark, data_dir).table("log_lines"))


def raw_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the field names and JSON types found in the raw files."""
    return raw_lines.detect_schema_drift(Snapshot(spark, data_dir).table("log_lines"))
