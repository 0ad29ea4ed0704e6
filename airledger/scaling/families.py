"""Detect families: large groups of series with no conflicting values, such as cities with no air quality data.

Every member matches the family's consensus series, so members also match each other. Any two members that overlap
by an hour are therefore duplicates. Overlap is guaranteed when both contain the same *hub* hour, one of the few
hours with the highest coverage in the family.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr

from airledger.functions.temporal import epoch_micros
from airledger.scaling import skew
from airledger.scaling.components import with_connected_component
from airledger.scaling.ranking import first_row_per_key
from airledger.sources.scratch import materialize

HUB_HOURS = 8


def find_families(entries: DataFrame, hourly: DataFrame) -> DataFrame:
    """Return family memberships as ``series``, ``family`` and ``hubs``, a bitmask of the series' hub hours.

    ``entries`` maps each join ``key`` to its series and must contain at least one skewed key. ``hourly`` holds the
    ``value`` per series and hour (``at``). Series that conflict with their group's consensus are regrouped and retried.
    """
    families: list[DataFrame] = []
    unassigned = entries.select("key", "series")
    while (
        skewed_keys := skew.find_skewed_keys(unassigned, ["key"], skew.ROWS_PER_SLICE)
    ) is not None:
        skewed = skew.with_group_aggregates(
            unassigned.join(skewed_keys, "key"), ["key"], F.min("series").alias("first")
        )
        edges = materialize(skewed.select("series", "first").distinct())
        components = with_connected_component(
            edges.select("series").distinct(), "series", edges
        )
        candidates = components.selectExpr(
            "series", f"xxhash64('family', {len(families)}, component) AS family"
        )
        families.append(
            materialize(
                _filter_consistent_members(
                    materialize(hourly.join(candidates, "series"))
                )
            )
        )
        if not skew.is_skewed(families[-1], ["family"]):
            break
        unassigned = materialize(unassigned.join(families[-1], "series", "left_anti"))
    return reduce(DataFrame.union, families)


def _filter_consistent_members(hourly: DataFrame) -> DataFrame:
    hour_key = ["family", "at"]
    value_counts = hourly.groupBy(*hour_key, "value").count()
    consensus = materialize(
        value_counts.groupBy(hour_key).agg(expr("max(struct(`count`, value)) AS usual"))
    )

    with_time = consensus.withColumn("time", epoch_micros("at"))
    spans = skew.with_group_aggregates(
        with_time, ["family"], F.min("time").alias("start"), F.max("time").alias("end")
    )
    bucketed = spans.withColumn(
        "stretch", expr(f"int((time - start) * {HUB_HOURS} div (end - start + 1))")
    )
    hubs = first_row_per_key(
        bucketed, ["family", "stretch"], [desc("usual.count"), "at"]
    )

    joined = hourly.join(consensus, hour_key).join(
        materialize(hubs.select(*hour_key, "stretch")), hour_key, "left"
    )
    aggregates = expr("bool_and(value = usual.value) AS fits"), expr(
        "bit_or(shiftleft(1, stretch)) AS hubs"
    )
    return (
        joined.groupBy("series", "family")
        .agg(*aggregates)
        .filter("fits AND hubs IS NOT NULL")
        .drop("fits")
    )
