"""Queries that replay the snapshot through a streaming job in micro-batches and return its final output table."""

from pyspark.sql import DataFrame, SparkSession

from airledger.queries.snapshot import Snapshot
from airledger.streaming.job import CityStreamJob
from airledger.streaming.landing import IngestStream, RawFolderStream
from airledger.streaming.monitors import (
    GuidelineAlertStream,
    RunQualityStream,
    SilenceAlertStream,
)
from airledger.streaming.replay import REPLAY_BATCHES, replay
from airledger.streaming.warehouse import DailyMartStream, FactStream, LatestCityStream


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build readings from air and weather responses that arrive in different micro-batches."""
    snapshot = Snapshot(spark, data_dir)
    return replay(
        snapshot.table("feed_payloads"),
        IngestStream(snapshot.workspace("stream"), snapshot.settings),
    )


def stream_raw_folder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the staged readings as plain and compressed raw files arrive."""
    snapshot = Snapshot(spark, data_dir)
    raw_folder = snapshot.site().raw
    job = RawFolderStream(snapshot.workspace("stream"), snapshot.settings)
    file_count = len(raw_folder.lines(raw_folder.segments()).inputFiles())
    job.catch_up(raw_folder.watch(files_per_batch=file_count // REPLAY_BATCHES + 1))
    return job.result()


def stream_fact_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert a stream of readings into the fact table."""
    return _replay_readings(spark, data_dir, FactStream)


def stream_daily_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update the daily mart from a stream of readings."""
    return _replay_readings(spark, data_dir, DailyMartStream)


def stream_latest_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally update each city's latest reading from a stream of readings."""
    return _replay_readings(spark, data_dir, LatestCityStream)


def stream_run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming readings and their data quality issues per six-hour window."""
    return _replay_readings(spark, data_dir, RunQualityStream)


def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open and closed alerts for cities with no data ingested for 36 hours."""
    return _replay_readings(spark, data_dir, SilenceAlertStream)


def stream_guideline_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return alerts for sliding 24-hour PM2.5 means above the guideline, after all corrections are applied."""
    return _replay_readings(spark, data_dir, GuidelineAlertStream)


def _replay_readings(
    spark: SparkSession, data_dir: str, job: type[CityStreamJob]
) -> DataFrame:
    snapshot = Snapshot(spark, data_dir)
    return replay(
        snapshot.table("raw_readings"),
        job(snapshot.workspace("stream"), snapshot.cities, snapshot.settings),
    )
