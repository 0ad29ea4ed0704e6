"""Maintain the city registry and find readings from unregistered cities."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, struct, translate, trim

from airledger.scaling.ranking import first_row_per_key


def merge_edits(registry: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply each city's latest edit to the registry and add ``merge_action``: inserted, updated or kept.

    The merge is idempotent: an upsert replaces the whole entry, and removing a missing entry is a no-op.
    """
    latest_edits = first_row_per_key(
        edits.filter("edit_kind IN ('upsert', 'remove')"),
        ["city_id"],
        [desc("edited_at"), desc("edit_id")],
    )
    entry = struct(*(name for name in registry.columns if name != "city_id"))
    return (
        registry.select("city_id", entry.alias("old"))
        .join(
            latest_edits.select("city_id", "edit_kind", entry.alias("new")),
            "city_id",
            "full",
        )
        .filter("edit_kind IS DISTINCT FROM 'remove'")
        .selectExpr(
            "city_id",
            "coalesce(new, old) AS entry",
            "CASE WHEN new IS NULL THEN 'kept' WHEN old IS NULL THEN 'inserted' ELSE 'updated' END AS merge_action",
        )
        .select("city_id", "entry.*", "merge_action")
    )


def find_unknown_cities(readings: DataFrame, cities: DataFrame) -> DataFrame:
    """Find unregistered city IDs, whose readings the fact table drops, and suggest a match by normalized ID."""
    normalized_id = translate(trim("city_id"), ascii_uppercase, ascii_lowercase).alias(
        "_spelling"
    )
    suggested_ids = cities.groupBy(normalized_id).agg(
        F.min("city_id").alias("likely_city")
    )
    city_stats = readings.groupBy("city_id").agg(
        expr("count(*) AS raw_rows"),
        expr("count(DISTINCT observed_at) AS lost_hours"),
        expr("min(observed_at) AS first_hour"),
        expr("max(observed_at) AS last_hour"),
    )
    unknown_cities = city_stats.join(cities, "city_id", "left_anti")
    return (
        unknown_cities.select("*", normalized_id)
        .join(suggested_ids, "_spelling", "left")
        .drop("_spelling")
    )
