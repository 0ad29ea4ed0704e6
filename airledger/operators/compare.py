"""Change detection between two snapshots of a table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct, when

from airledger.schemas import MEASURES, READING_KEY


def with_change_type(
    after: DataFrame, before: DataFrame, keys: Sequence[str], output_col: str, same: str
) -> DataFrame:
    """Label each row of ``after`` as inserted, updated or ``same`` (unchanged), using null-safe comparison."""
    values = struct(*(column for column in after.columns if column not in keys))
    change_type = (
        when(col("_before").isNull(), "inserted")
        .when(col("_before") == values, same)
        .otherwise("updated")
    )
    previous_values = before.select(*keys, values.alias("_before"))
    return after.join(previous_values, list(keys), "left").select(
        *after.columns, change_type.alias(output_col)
    )


def row_differences(first: DataFrame, second: DataFrame) -> DataFrame:
    """Return a one-row summary of the multiset difference between two tables in both directions, using one shuffle."""
    tagged = first.selectExpr("*", "true AS _first").unionByName(
        second.selectExpr("*", "false AS _first")
    )
    row_counts = tagged.groupBy(first.columns).agg(
        expr("count_if(_first) AS _a"), expr("count_if(NOT _first) AS _b")
    )
    return row_counts.selectExpr(
        "coalesce(sum(_a), 0) AS rows_first",
        "coalesce(sum(_b), 0) AS rows_second",
        "coalesce(sum(greatest(_a - _b, 0)), 0) AS only_first",
        "coalesce(sum(greatest(_b - _a, 0)), 0) AS only_second",
        "count_if(_a != _b) = 0 AS same",
    )


def backfill_effect(facts_after: DataFrame, facts_before: DataFrame) -> DataFrame:
    """Count city-hours per date before and after a backfill, and how many were filled, re-ingested or corrected."""
    state_sql = f"struct(ingested_at, struct({', '.join(MEASURES)}) AS measures)"
    return (
        facts_after.selectExpr(*READING_KEY, "date_key", f"{state_sql} AS new")
        .join(
            facts_before.selectExpr(*READING_KEY, f"{state_sql} AS old"),
            list(READING_KEY),
            "left",
        )
        .groupBy("date_key")
        .agg(
            expr("count(old) AS hours_before"),
            expr("count(*) AS hours_after"),
            expr("count_if(old IS NULL) AS hours_filled"),
            expr(
                "count_if(old IS NOT NULL AND old.ingested_at IS DISTINCT FROM new.ingested_at) AS hours_refreshed"
            ),
            expr("count_if(old.measures != new.measures) AS hours_corrected"),
        )
    )
