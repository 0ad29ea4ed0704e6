"""Convert readings to and from raw JSON lines, and audit the raw log files."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, regexp_replace, struct, to_json

from airledger.functions.numeric import finite_or_null
from airledger.functions.parsing import (
    json_field_kinds,
    parse_date,
    parse_measure,
    parse_time,
    with_json_object,
)
from airledger.operators.ingest import obs_date_column
from airledger.schemas import FEED_MEASURES, RAW_FIELDS, READING_COLUMNS, WAREHOUSE_NAME

_LINE_FIELDS = ", ".join(f"{name}: string" for name in RAW_FIELDS)


def to_json_lines(readings: DataFrame) -> DataFrame:
    """Serialize readings with string timestamps to ``obs_date`` and JSON ``line_text``, keeping null fields."""
    json_line = to_json(struct(*RAW_FIELDS), {"ignoreNullFields": "false"})
    return readings.select(obs_date_column(), json_line.alias("line_text"))


def to_feed_format(raw_readings: DataFrame) -> DataFrame:
    """Prepare a typed log for ``to_json_lines``: format timestamps as ISO strings and nullify non-finite values."""
    iso_timestamps = {
        name: expr(f"replace(cast({name} AS string), ' ', 'T')")
        for name in ("observed_at", "ingested_at")
    }
    return raw_readings.withColumns(
        {**iso_timestamps, **{name: finite_or_null(name) for name in FEED_MEASURES}}
    )


def filter_log_files(lines: DataFrame) -> DataFrame:
    """Keep lines from JSONL log files, excluding notes, temporary files from interrupted writes and other files."""
    return lines.filter(
        "endswith(file_name, '.jsonl') OR endswith(file_name, '.jsonl.gz')"
    )


def file_stem() -> Column:
    """Return the log file name without its extension, which should be the date of its readings."""
    return regexp_replace("file_name", r"\.jsonl(\.gz)?\z", "")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each line, adding the typed reading columns and a rejection ``reason``.

    The reason is null for a valid reading, otherwise the first match among blank, not_object, null_key and
    bad_time. An invalid measure is set to null and does not cause the line to be rejected.
    """
    parsed = with_json_object(lines, "line_text", _LINE_FIELDS, "_line").withColumns(
        {name: parse_time(f"_line.{name}") for name in ("observed_at", "ingested_at")}
    )
    reason_sql = """CASE WHEN _line IS NULL THEN if(trim(line_text) = '', 'blank', 'not_object')
                     WHEN _line.city_id IS NULL OR _line.observed_at IS NULL THEN 'null_key'
                     WHEN observed_at IS NULL THEN 'bad_time'
                     WHEN ingested_at IS NULL AND _line.ingested_at IS NOT NULL THEN 'bad_time' END"""
    return parsed.select(
        *lines.columns,
        expr(f"{reason_sql} AS reason"),
        "_line.city_id",
        "observed_at",
        "ingested_at",
        *(
            parse_measure(f"_line.{feed_name}").alias(name)
            for feed_name, name in WAREHOUSE_NAME.items()
        ),
    )


def drop_accepted_text(parsed: DataFrame) -> DataFrame:
    """Nullify the text and file name of accepted lines to reduce storage."""
    return parsed.withColumns(
        {
            name: expr(f"nvl2(reason, {name}, null)")
            for name in ("file_name", "line_text")
        }
    )


def get_accepted_readings(parsed: DataFrame) -> DataFrame:
    """Return the valid readings from parsed lines, without deduplicating them."""
    return parsed.filter("reason IS NULL").select(*READING_COLUMNS)


def get_rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the invalid, non-blank lines to quarantine."""
    return parsed.filter("reason != 'blank'").drop(*READING_COLUMNS)


def audit_files(lines: DataFrame) -> DataFrame:
    """Count lines, readings, distinct city-hours and readings filed under the wrong date, per log file."""
    city_hour_counts = (
        parse_lines(filter_log_files(lines))
        .groupBy(
            "file_name", expr("reason IS NULL AS is_reading"), "city_id", "observed_at"
        )
        .count()
        .withColumn("file_date", parse_date(file_stem()))
    )
    return city_hour_counts.groupBy("file_name", "file_date").agg(
        expr("sum(count) AS line_count"),
        expr("sum(if(is_reading, count, 0)) AS readings"),
        expr("count_if(is_reading) AS city_hours"),
        expr(
            """sum(CASE WHEN file_date IS NULL THEN null
                        WHEN is_reading AND cast(observed_at AS date) != file_date THEN count ELSE 0 END) AS misfiled"""
        ),
    )


def detect_schema_drift(lines: DataFrame) -> DataFrame:
    """Report each field's JSON types and the files they span, exposing schema drift that lenient parsing hides."""
    parsed = with_json_object(
        filter_log_files(lines), "line_text", "city_id: string", "_line"
    )
    return (
        json_field_kinds(
            parsed.filter("_line IS NOT NULL").select("file_name", "line_text"),
            "line_text",
        )
        .groupBy("field_name", "json_kind", "file_name")
        .count()
        .groupBy("field_name", "json_kind")
        .agg(
            F.sum("count").alias("line_count"),
            F.min("file_name").alias("first_file"),
            F.max("file_name").alias("last_file"),
        )
        .withColumn("expected", col("field_name").isin(*RAW_FIELDS))
    )
