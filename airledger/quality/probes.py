"""Reusable probes for data quality checks. Each returns a violation count, or 1 if its condition is not met."""

from collections.abc import Collection, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame

from airledger.functions.temporal import timestamp_literal_sql
from airledger.quality.checks import Probe, Tables, AggregateProbe


def count_violations(table: str, predicate: str) -> Probe:
    return AggregateProbe(table, f"count_if({predicate})")


def require_condition(table: str, aggregate_condition: str) -> Probe:
    """Build a probe that returns 1 if the condition is false or null (for example, on an empty table)."""
    return AggregateProbe(table, f"if({aggregate_condition}, 0, 1)")


def is_empty(table: str) -> Probe:
    return require_condition(table, "count(*) > 0")


def null_keys(table: str, keys: Sequence[str]) -> Probe:
    return count_violations(table, " OR ".join(f"{key} IS NULL" for key in keys))


def outside_range(table: str, column: str, bounds: tuple[float, float]) -> Probe:
    return count_violations(
        table, f"{column} NOT BETWEEN double('{bounds[0]}') AND double('{bounds[1]}')"
    )


def unaccepted_values(table: str, column: str, accepted: Collection[str]) -> Probe:
    escaped = (text.replace("\\", "\\\\").replace("'", "\\'") for text in accepted)
    return count_violations(
        table, f"""{column} NOT IN ({", ".join(f"'{text}'" for text in escaped)})"""
    )


def is_stale(table: str, column: str, cutoff: datetime) -> Probe:
    return require_condition(table, f"max({column}) > {timestamp_literal_sql(cutoff)}")


def too_few_reporting(table: str, since: datetime, min_cities: int) -> Probe:
    """Build a probe that returns 1 if fewer than ``min_cities`` cities have readings after ``since``.

    It runs as a separate query because a distinct count would make every aggregate in the shared scan group by city.
    """

    def query(tables: Tables) -> DataFrame:
        recent_df = tables[table].filter(
            f"observed_at > {timestamp_literal_sql(since)} AND date_key >= DATE '{since.date()}'"
        )
        return recent_df.selectExpr(
            f"if(count(DISTINCT city_id) >= {min_cities}, 0, 1)"
        )

    return query


def too_many_nulls(table: str, column: str, max_null_rate: float) -> Probe:
    return require_condition(
        table, f"try_divide(count_if({column} IS NULL), count(*)) < {max_null_rate}D"
    )


def repeated_keys(table: str, keys: Sequence[str]) -> Probe:
    """Count duplicate keys. Each key counts once, regardless of how many rows share it."""
    return (
        lambda tables: tables[table]
        .groupBy(*keys)
        .count()
        .selectExpr("count_if(count > 1)")
    )


def orphan_rows(table: str, dimension: str, key: str) -> Probe:
    """Count rows whose key is missing from the dimension. Rows are aggregated by key before the join."""

    def query(tables: Tables) -> DataFrame:
        return (
            tables[table]
            .groupBy(key)
            .count()
            .join(tables[dimension], key, "left_anti")
            .selectExpr("sum(count)")
        )

    return query


def unused_keys(dimension: str, table: str, key: str) -> Probe:
    """Count dimension rows that are not referenced by any row in the table."""

    def query(tables: Tables) -> DataFrame:
        return (
            tables[dimension]
            .join(tables[table].select(key).distinct(), key, "left_anti")
            .selectExpr("count(*)")
        )

    return query


def range_not_covered(table: str, column: str, lower: int, upper: int) -> Probe:
    """Count integers in the inclusive range that are missing from the column, plus distinct values outside it."""

    def query(tables: Tables) -> DataFrame:
        values_df = (
            tables[table]
            .select(column)
            .distinct()
            .selectExpr(f"{column} BETWEEN {lower} AND {upper} AS inside")
        )
        return values_df.selectExpr(
            f"{upper - lower + 1} - count_if(inside) + count_if(NOT inside)"
        )

    return query


def empty_tables(*names: str) -> Probe:
    def query(tables: Tables) -> DataFrame:
        non_empty_df = reduce(
            DataFrame.union, (tables[name].limit(1).selectExpr("1") for name in names)
        )
        return non_empty_df.selectExpr(f"{len(names)} - count(*)")

    return query


def sql(statement: str) -> Probe:
    """Build a probe from a SQL query that returns one number. It can use the views registered by a warehouse build."""
    return lambda tables: next(iter(tables.values())).sparkSession.sql(statement)
