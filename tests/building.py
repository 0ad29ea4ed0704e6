"""Builders for small test inputs. All cities, readings and responses are synthetic."""

import json
import os
import time
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from airledger import schemas
from airledger.operators.staging import latest_versions, to_typed_readings
from airledger.operators.star import build_city_dimension, build_hourly_facts
from airledger.session import create_small_dataframe
from airledger.settings import Settings

NOW = datetime(2025, 11, 10, 13)
SETTINGS = Settings(as_of=NOW)
RESPONSE_TIMESTAMP = "2025-11-10T12:00:00+00:00"


def ago(hours: float) -> datetime:
    return NOW - timedelta(hours=hours)


def reading(
    city_id: str | None,
    observed_at: datetime | None,
    ingested_at: datetime | None = NOW,
    **measures,
) -> tuple:
    """Build a raw reading row. Measures are passed by their feed field names."""
    assert set(measures) <= set(schemas.FEED_MEASURES)
    return (
        city_id,
        observed_at,
        ingested_at,
        *(measures.get(name) for name in schemas.FEED_MEASURES),
    )


def series(
    city_id: str, start: datetime, values: list[float | None], **reading_kwargs
) -> list[tuple]:
    """Build consecutive hourly readings with the given PM2.5 values."""
    return [
        reading(city_id, start + timedelta(hours=i), pm2_5=value, **reading_kwargs)
        for i, value in enumerate(values)
    ]


def city(city_id: str, **overrides) -> tuple:
    defaults = dict(
        name=city_id.title(),
        governorate="North",
        lat=None,
        lon=None,
        population=1000,
        aqi_grid=None,
    )
    assert set(overrides) <= set(defaults)
    return (city_id, *{**defaults, **overrides}.values())


def make_response(
    response_id: int,
    city_id: str,
    feed: str,
    body: dict | str | None,
    stamp: str = RESPONSE_TIMESTAMP,
    past_days: int = 2,
) -> tuple:
    """Build a feed response row. A dict ``body`` is serialized as the payload's ``hourly`` object."""
    payload = json.dumps({"hourly": body}) if isinstance(body, dict) else body
    return (response_id, city_id, feed, stamp, past_days, payload)


def line(
    city_id: str | None,
    observed_at: str | None,
    ingested_at: str | None = RESPONSE_TIMESTAMP,
    **fields,
) -> str:
    return json.dumps(
        {
            "city_id": city_id,
            "observed_at": observed_at,
            "ingested_at": ingested_at,
            **fields,
        }
    )


def make_raw_readings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, schemas.RAW_READINGS)


def make_typed_readings(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return to_typed_readings(make_raw_readings(spark, rows))


def registry(spark: SparkSession, *entries: tuple | str) -> DataFrame:
    return create_small_dataframe(
        spark,
        [city(e) if isinstance(e, str) else e for e in entries],
        schemas.CITY_REGISTRY,
    )


def cities(spark: SparkSession, *entries: tuple | str) -> DataFrame:
    return build_city_dimension(registry(spark, *entries))


def facts(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Build hourly facts from raw readings, treating every city as registered."""
    return build_hourly_facts(
        latest_versions(make_typed_readings(spark, rows)),
        cities(spark, *{row[0] for row in rows}),
        SETTINGS,
    )


def payloads(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, schemas.FEED_PAYLOADS)


def log_lines(spark: SparkSession, lines_by_file: dict[str, list[str]]) -> DataFrame:
    rows = [
        (file_name, text)
        for file_name, texts in lines_by_file.items()
        for text in texts
    ]
    return create_small_dataframe(
        spark, [(line_id, *row) for line_id, row in enumerate(rows)], schemas.LOG_LINES
    )


def write_snapshot(
    spark: SparkSession, output_dir: Path, tables: dict[str, list[tuple]]
) -> str:
    """Write all input tables as Parquet and return the directory path. Tables not provided are written empty."""
    for name, schema in schemas.INPUT_TABLES.items():
        pq.write_table(
            create_small_dataframe(spark, tables.get(name, []), schema).toArrow(),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def backdate(path: Path, days: int) -> None:
    """Set the file's modification time to ``days`` ago, as if it had been moved in from an archive."""
    os.utime(path, 2 * (time.time() - days * 86_400,))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
