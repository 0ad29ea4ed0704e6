"""Parsing of landed feed responses into hourly readings.

A response body holds parallel arrays under ``hourly``. A *fetch* is one city in one run, and requires a
response from each feed. Only bodies are shuffled; hourly rows stay in the task that explodes them.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    explode,
    expr,
    posexplode,
)

from airledger.functions.parsing import parse_measure, with_json_object
from airledger.scaling.ranking import first_row_per_key
from airledger.schemas import FEED_MEASURES, FEEDS, RAW_FIELDS

FETCH_KEY = ("city_id", "ingested_at")
RESPONSE_KEY = ("response_id", "city_id", "feed", "ingested_at")


def response_hours(responses: DataFrame, verbatim: bool = False) -> DataFrame:
    """Return one row per distinct string in ``hourly.time``, with its last ``index`` and the feed's measures at that index.

    Measures are parsed as doubles: quoted numbers are accepted, and malformed or non-finite values become null. With
    ``verbatim`` they remain JSON values, so that the raw layer stores the source values rather than parsed ones.
    """
    measure_exprs = (
        f"if(feed = '{feed}', hourly.{name}, null) AS {name}"
        for feed in FEEDS
        for name in FEEDS[feed]
    )
    keys = [name for name in responses.columns if name in RESPONSE_KEY]
    parsed = _with_hourly_arrays(
        responses.selectExpr(*keys, "body AS hourly"), "hourly", FEED_MEASURES, verbatim
    )
    return _explode_hours(
        parsed.selectExpr(*keys, "hourly_times AS times", *measure_exprs),
        keys,
        verbatim,
    )


def explode_responses(payloads: DataFrame) -> DataFrame:
    """Deduplicate redelivered responses and explode each to one row per hour. A repeated hour uses its last index."""
    responses = first_row_per_key(
        _filter_known_feeds(payloads), ["response_id"], ["feed"]
    )
    return response_hours(responses).select(
        *RESPONSE_KEY, "observed_at", *FEED_MEASURES
    )


def filter_valid_responses(payloads: DataFrame) -> DataFrame:
    """Keep responses from known feeds whose body is a JSON object; the others are failed attempts."""
    return _with_usable_flag(payloads).filter("usable").select(*RESPONSE_KEY, "body")


def merge_feeds(valid_responses: DataFrame, verbatim: bool = False) -> DataFrame:
    """Return one reading per fetch and air feed hour, with that hour's weather where available.

    Uses the earliest valid response from each feed. Fetches missing either feed are dropped;
    ``skipped_fetches`` lists those.
    """
    earliest_bodies = (
        expr(f"min_by(body, response_id) FILTER (WHERE feed = '{feed}') AS {feed}")
        for feed in FEEDS
    )
    fetches = (
        valid_responses.groupBy(*FETCH_KEY)
        .agg(*earliest_bodies)
        .dropna(subset=list(FEEDS))
    )
    for feed, measures in FEEDS.items():
        fetches = _with_hourly_arrays(fetches, feed, measures, verbatim)
    weather_indices_sql = """transform(air_times, (hour, i) ->
                    if(get(weather_times, i) = hour, i, int(array_position(weather_times, hour)) - 1))"""
    aligned = fetches.withColumn("places", expr(weather_indices_sql)).selectExpr(
        *FETCH_KEY,
        "air_times AS times",
        *(f"air.{name}" for name in FEEDS["air"]),
        *(
            f"transform(places, place -> get(weather.{name}, place)) AS {name}"
            for name in FEEDS["weather"]
        ),
    )
    return _explode_hours(aligned, FETCH_KEY, verbatim).select(*RAW_FIELDS)


def skipped_fetches(payloads: DataFrame) -> DataFrame:
    """Return fetches missing a valid response, with each feed's state (ok, failed or absent) and the attempt count."""
    attempts = _with_usable_flag(payloads).select(*RESPONSE_KEY, "usable").distinct()
    states = (
        expr(
            f"""CASE bool_or(usable) FILTER (WHERE feed = '{feed}')
                    WHEN true THEN 'ok' WHEN false THEN 'failed' ELSE 'absent' END AS {feed}_state"""
        )
        for feed in FEEDS
    )
    fetches = attempts.groupBy(*FETCH_KEY).agg(*states, count("*").alias("attempts"))
    return fetches.filter(" OR ".join(f"{feed}_state != 'ok'" for feed in FEEDS))


def obs_date_column() -> Column:
    """Return a reading's partition date: the first ten characters of ``observed_at``, without validation."""
    return expr("left(observed_at, 10) AS obs_date")


def _filter_known_feeds(payloads: DataFrame) -> DataFrame:
    return payloads.filter(col("feed").isin(*FEEDS))


def _with_usable_flag(payloads: DataFrame) -> DataFrame:
    parsed = with_json_object(
        _filter_known_feeds(payloads), "body", "timezone: string", "parsed"
    )
    return parsed.selectExpr("*", "parsed IS NOT NULL AS usable")


def _with_hourly_arrays(
    df: DataFrame, body_col: str, measures: Sequence[str], verbatim: bool
) -> DataFrame:
    """Replace ``body_col`` with its parsed hourly arrays, and add their timestamps as ``<body_col>_times``.

    A timestamp is set to null if it is not a string or is repeated later in the array. Deduplicating within each
    response means that no task has to buffer the hourly rows of all its responses to group them.
    """
    element_type = "variant" if verbatim else "string"
    hourly_schema = ", ".join(
        [
            "time: array<variant>",
            *(f"{name}: array<{element_type}>" for name in measures),
        ]
    )
    time_strings_sql = "transform(_parsed.hourly.time, t -> if(schema_of_variant(t) = 'STRING', cast(t AS string), null))"
    deduplicated_times_sql = """if(size(array_distinct(_texts)) = size(_texts), _texts,
        transform(_texts, (t, i) -> if(array_contains(slice(_texts, i + 2, size(_texts)), t), null, t)))"""
    return (
        with_json_object(df, body_col, f"hourly: struct<{hourly_schema}>", "_parsed")
        .withColumn("_texts", expr(time_strings_sql))
        .withColumn(f"{body_col}_times", explode(array(expr(deduplicated_times_sql))))
        .withColumn(body_col, col("_parsed.hourly"))
        .drop("_parsed", "_texts")
    )


def _explode_hours(series: DataFrame, keys: Sequence[str], verbatim: bool) -> DataFrame:
    """Explode to one row per non-null element of ``times``, with the measure values at the same index."""
    read_measure = col if verbatim else parse_measure
    arrays = (coalesce(name, array()).alias(name) for name in FEED_MEASURES)
    exploded = series.select(
        *keys, posexplode(arrays_zip("times", *arrays)).alias("index", "hour")
    )
    measures = (read_measure(f"hour.{name}").alias(name) for name in FEED_MEASURES)
    return exploded.filter("hour.times IS NOT NULL").select(
        *keys, "index", expr("hour.times AS observed_at"), *measures
    )
