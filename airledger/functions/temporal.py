"""Expressions on UTC timestamps stored as ``TIMESTAMP_NTZ``.

``date_trunc``, ``date_format``, ``timestampdiff`` and datetime literals all depend on the session
or system time zone. These helpers avoid them, so results are the same wherever a job runs.
"""

from datetime import datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    col,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    pmod,
    timestamp_micros,
    unix_seconds,
)

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def timestamp_literal_sql(value: datetime) -> str:
    return f"TIMESTAMP_NTZ '{value}'"


def timestamp_literal(value: datetime) -> Column:
    return expr(timestamp_literal_sql(value))


def hours(count: int) -> Column:
    return expr(f"INTERVAL {int(count)} HOURS")


def epoch_micros(name: str) -> Column:
    return expr(f"({name} - {_EPOCH}) div INTERVAL '0.000001' SECOND")


def local_hour(name: str, zone: str) -> Column:
    """Return the local hour of day in an IANA time zone, accounting for daylight saving time."""
    return pmod(_local_hours_since_epoch(name, zone), 24)


def local_date(name: str, zone: str) -> Column:
    return date_from_unix_date(
        floor(_local_hours_since_epoch(name, zone) / 24).cast("int")
    )


def slot_number(name: str, width_hours: int) -> Column:
    """Return the index of the fixed-width time slot containing the timestamp, counted from the Unix epoch."""
    return expr(
        f"floor((unix_date(cast({name} AS date)) * 24L + hour({name})) / {int(width_hours)})"
    )


def slot_start(name: str, width_hours: int) -> Column:
    return expr(_EPOCH) + slot_number(name, width_hours) * hours(width_hours)


def is_on_the_hour(name: str) -> Column:
    return col(name) == slot_start(name, 1)


def hours_between(start: Column, end: Column) -> Column:
    """Return the number of hours from ``start`` to ``end``, rounded up."""
    return ceil((end - start).cast("decimal(20,6)") / 3600).cast("long")


def year_month(name: str) -> Column:
    """Format a date or timestamp as ``YYYY-MM``."""
    return expr(f"substring(cast({name} AS string), 1, 7)")


def _local_hours_since_epoch(name: str, zone: str) -> Column:
    # convert_timezone would be shorter, but it looks up both time zones for every row.
    local_timestamp = from_utc_timestamp(timestamp_micros(epoch_micros(name)), zone)
    return floor(unix_seconds(local_timestamp) / 3600)
