"""Queries that run the scheduled job and its stages on a site restored from the snapshot's raw directory."""

from contextlib import suppress
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from airledger.operators import compare, raw_lines
from airledger.operators.staging import latest_versions
from airledger.operators.star import build_hourly_facts
from airledger.plans.incremental import apply_edits
from airledger.plans.landing import TrackedLog, read_log
from airledger.plans.publishing import csv_exports, json_exports
from airledger.plans.refresh import Refresh
from airledger.plans.warehouse import Warehouse
from airledger.quality.checks import QualityGateError
from airledger.queries.snapshot import Snapshot
from airledger.session import create_small_dataframe
from airledger.sources.exports import CSV
from airledger.sources.raw_folder import PLAIN_SUFFIX, CompactionResult
from airledger.sources.scratch import materialize
from airledger.sources.tables import UnpartitionedTable


def prepare_job(data: Snapshot) -> Refresh:
    """Create a refresh job on a restored site. New readings are optional; only ``extract_run`` requires them."""
    payloads = data.table("feed_payloads")
    registry = data.table("city_registry")
    return Refresh(
        data.site(), data.settings, payloads, registry, require_readings=False
    )


def full_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all responses, compact, rebuild, validate and publish; return the daily mart with a ``published`` flag."""
    job = run_allowing_gate_failure(prepare_job(Snapshot(spark, data_dir)), "all")
    daily_mart = (
        job.site.publication.read(CSV, "mart_daily_city")
        if job.report.ok
        else job.tables["mart_daily_city"]
    )
    return daily_mart.withColumn("published", lit(job.report.ok))


def extract_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest scheduled responses and archive closed partitions; return written and total row counts per date."""
    snapshot = Snapshot(spark, data_dir)
    job = Refresh(
        snapshot.site(), snapshot.settings, snapshot.table("feed_payloads")
    ).run("extract")
    write_stats = job.landed.lines.groupBy("obs_date").agg(
        expr("count(*) AS rows_written"), expr("count(DISTINCT city_id) AS cities")
    )
    partition_stats = (
        job.site.raw.day_lines(job.landed.dates)
        .groupBy("file_name")
        .count()
        .groupBy(raw_lines.file_stem().alias("obs_date"))
        .agg(
            expr("sum(count) AS lines_after"),
            expr(f"NOT any(endswith(file_name, '{PLAIN_SUFFIX}')) AS archived"),
        )
    )
    return write_stats.join(partition_stats, "obs_date")


def backfill_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a full refresh with the backfill responses; return the number of hours added or changed per date."""
    snapshot = Snapshot(spark, data_dir)
    job = prepare_job(snapshot)
    job.parsed = TrackedLog(job.site.raw)
    before = materialize(
        build_hourly_facts(
            latest_versions(job.parsed.readings()), snapshot.cities, snapshot.settings
        )
    )
    run_allowing_gate_failure(job, "backfill")
    return compare.backfill_effect(job.tables["fact_hourly"], before).withColumn(
        "published", lit(job.report.ok)
    )


def compact_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact closed daily partitions; return each resulting file's line count and size before and after."""
    snapshot = Snapshot(spark, data_dir)
    job = Refresh(snapshot.site(), snapshot.settings).run("compact")
    raw = job.site.raw
    results = {
        name: CompactionResult(name, "untouched", size, size, 0)
        for name, size in raw.file_sizes().items()
    }
    results.update({result.file_name: result for result in job.compacted})
    schema = "file_name string, outcome string, bytes_before bigint, bytes_after bigint, bytes_retired bigint"
    compaction_stats = create_small_dataframe(spark, results.values(), schema)
    line_stats = (
        raw.lines(raw.segments())
        .groupBy("file_name")
        .agg(
            expr("count(*) AS line_count"),
            expr("sum(octet_length(line_text)) AS text_bytes"),
        )
    )
    return line_stats.join(compaction_stats, "file_name").select(
        "file_name",
        "outcome",
        "line_count",
        "text_bytes",
        "bytes_before",
        "bytes_after",
    )


def warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the eight warehouse tables from the raw files and return their row counts."""
    tables = prepare_job(Snapshot(spark, data_dir)).run("transform").tables
    counts = (
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name, df in tables.items()
    )
    return reduce(DataFrame.union, counts)


def warehouse_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and run the twelve quality checks without publishing; return each result and the gate status."""
    report = run_allowing_gate_failure(
        prepare_job(Snapshot(spark, data_dir)), "test"
    ).report
    results = report.to_table(spark).select(
        "check_no", "name", "value", "passed", "severity"
    )
    return results.withColumn("run_ok", lit(report.ok))


def build_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild, validate and publish unless an error-level check fails; return the row count per export."""
    job = run_allowing_gate_failure(prepare_job(Snapshot(spark, data_dir)), "build")
    counts = (
        (
            job.site.publication.read(export.form, export.name)
            if job.report.ok
            else export.rows.limit(0)
        ).selectExpr(
            f"'{export.form.name}' AS export_format",
            f"'{export.name}' AS export_name",
            "count(*) AS row_count",
        )
        for export in csv_exports(job.tables)
        + json_exports(job.tables, job.report, job.settings)
    )
    return reduce(DataFrame.union, counts).withColumn("published", lit(job.report.ok))


def rebuild_equality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build separate warehouses before and after compaction and compare the rows of each table."""
    snapshot = Snapshot(spark, data_dir)
    site = snapshot.site()

    def build_warehouse() -> dict[str, DataFrame]:
        readings = read_log(site.raw, site.quarantine)
        return Warehouse(snapshot.workspace("warehouse")).build(
            readings, snapshot.table("city_registry"), snapshot.settings
        )

    before = build_warehouse()
    site.raw.compact(snapshot.settings.first_plain_day)
    after = build_warehouse()
    differences = (
        compare.row_differences(before[name], after[name]).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name in before
    )
    return reduce(DataFrame.union, differences)


def registry_merge_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge pending edits into the registry and rebuild; return each city with its merge action and fact row count."""
    snapshot = Snapshot(spark, data_dir)
    registry = UnpartitionedTable(snapshot.workspace("registry"))
    registry.replace(snapshot.table("city_registry"))
    merge_actions = apply_edits(registry, snapshot.table("registry_edits")).select(
        "city_id", "merge_action"
    )

    tables = Warehouse(snapshot.workspace("warehouse")).build(
        snapshot.readings(), registry.read(), snapshot.settings
    )
    fact_counts = (
        tables["fact_hourly"].groupBy("city_id").agg(expr("count(*) AS fact_rows"))
    )
    return (
        tables["dim_city"]
        .join(merge_actions, "city_id")
        .join(fact_counts, "city_id", "left")
        .fillna({"fact_rows": 0})
    )


def run_allowing_gate_failure(job: Refresh, stage: str) -> Refresh:
    """Run a stage, suppressing ``QualityGateError`` so that the caller can report the gate result."""
    with suppress(QualityGateError):
        job.run(stage)
    return job
