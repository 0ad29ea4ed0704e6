"""Skewed key detection and salted joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from airledger.sources.scratch import materialize

# Limits the per-task row fan-out of a many-to-many join.
ROWS_PER_SLICE = 200

# Lookup tables up to this size are broadcast; larger ones are replicated once per salt value.
MAX_BROADCAST_BYTES = 64 * 2**20
LOOKUP_COPIES = 32


def is_skewed(rows: DataFrame, keys: Sequence[str]) -> bool:
    return not _find_oversized_groups(rows, keys, ROWS_PER_SLICE).isEmpty()


def find_skewed_keys(
    rows: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame | None:
    """Return the keys with more than ``limit`` rows and their ``count``, or None if there are none."""
    skewed_keys = _find_oversized_groups(rows, keys, limit)
    return None if skewed_keys.isEmpty() else materialize(skewed_keys)


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], *agg_exprs: Column
) -> DataFrame:
    """Add group aggregates to each row, avoiding a window that would shuffle a large group into one task.

    The aggregates are materialized first: Spark splits a skewed join only if neither side ends in an aggregation.
    """
    return rows.join(materialize(rows.groupBy(*keys).agg(*agg_exprs)), list(keys))


def with_membership(
    rows: DataFrame, lookup_df: DataFrame, key: str, name: str
) -> DataFrame:
    """Add a boolean column indicating whether the string ``key`` exists in ``lookup_df``, where it must be unique.

    Intended for stateful streams, which run without adaptive query execution and so cannot split a skewed join.
    """
    flags = lookup_df.select(key, lit(True).alias(name))
    estimated_bytes = flags.selectExpr(
        f"coalesce(sum(octet_length({key}) + 64), 0)"
    ).first()[0]
    if estimated_bytes <= MAX_BROADCAST_BYTES:
        joined = rows.join(broadcast(flags), key, "left")
    else:
        replicated = flags.withColumn(
            "_copy", expr(f"explode(sequence(0L, {LOOKUP_COPIES - 1}))")
        ).hint("merge")
        salted = rows.withColumn("_copy", pmod(xxhash64(*rows.columns), LOOKUP_COPIES))
        joined = salted.join(replicated, [key, "_copy"], "left").drop("_copy")
    return joined.fillna({name: False})


def salted_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Run a many-to-many inner join, salting skewed keys to distribute their matches across tasks.

    Adaptive query execution splits large input partitions, but not small ones with a high fan-out.
    For each skewed key, right rows are hashed into salt buckets and left rows are replicated to every bucket.
    ``right`` is read more than once, so it should be materialized or cheap to recompute.
    """
    keys = list(keys)
    skewed_keys = find_skewed_keys(right, keys, ROWS_PER_SLICE)
    if skewed_keys is None:
        return left.join(right, keys)

    salt_counts = skewed_keys.select(
        *keys, ceil(col("count") / ROWS_PER_SLICE).alias("_slices")
    )
    num_salts = coalesce("_slices", lit(1))
    replicated = left.join(salt_counts, keys, "left").withColumn(
        "_slice", explode(sequence(lit(0), num_salts - 1))
    )
    salted = right.join(salt_counts, keys, "left").withColumn(
        "_slice", pmod(xxhash64(*right.columns), num_salts)
    )
    # An explicit partition count stops Spark from coalescing the small salt buckets back into one task.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    repartitioned = replicated.drop("_slices").repartition(
        num_partitions, *keys, "_slice"
    )
    return repartitioned.join(salted.drop("_slices"), [*keys, "_slice"]).drop("_slice")


def join_across_groups(
    left: DataFrame, right: DataFrame, key: str, group_col: str, groups_differ: Column
) -> DataFrame:
    """Join on ``key`` where ``groups_differ`` holds for the right's ``group_col``, avoiding large same-group fan-out."""
    if not is_skewed(right, [key]):
        return left.join(right, key).filter(groups_differ)
    right_groups = materialize(right.select(key, group_col).distinct())
    return salted_join(
        salted_join(left, right_groups, [key]).filter(groups_differ),
        right,
        [key, group_col],
    )


def _find_oversized_groups(
    rows: DataFrame, keys: Sequence[str], limit: int
) -> DataFrame:
    return rows.groupBy(*keys).count().filter(col("count") > limit)
