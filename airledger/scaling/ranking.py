"""Ordered deduplication and distributed row numbering."""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import accumulate

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    monotonically_increasing_id,
    row_number,
    shiftright,
)

from airledger.sources.scratch import materialize

# monotonically_increasing_id() stores the row index in this many low bits and the partition ID in the upper bits.
_INDEX_BITS = 33


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``.

    Spark plans this pattern with a window group limit before the shuffle, so each task emits one row per key
    regardless of the number of duplicates.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")


def prune_duplicates_locally(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Partially deduplicate without a shuffle, preserving the result of ``first_row_per_key``.

    Sorts each partition, then drops rows with the same non-null key as the previous row in their Arrow batch.
    """

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            is_duplicate = reduce(
                pc.and_, (pc.equal(batch[key][1:], batch[key][:-1]) for key in keys)
            ).fill_null(False)
            yield batch.filter(
                pa.concat_arrays([pa.array([True]), pc.invert(is_duplicate)])
            )

    return df.sortWithinPartitions(*keys, *order_by).mapInArrow(
        deduplicate_batches, df.schema
    )


def with_global_row_number(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str = "sort_pos"
) -> DataFrame:
    """Add a 1-based global row number, ordered by ``order_by``, as the first column.

    An unpartitioned window would sort everything in one task. Instead, each range partition of a distributed sort
    numbers its own rows, and only the partition sizes are collected to compute offsets.
    """
    with_ids = materialize(
        df.orderBy(*order_by).withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", _INDEX_BITS).cast("int")
    sizes = dict(with_ids.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=1
    )
    partition_offset = get(
        expr(f"array({', '.join(f'{offset}L' for offset in offsets)})"), partition_id
    )
    return with_ids.select(
        (partition_offset + col("_id") % 2**_INDEX_BITS).alias(output_col), *df.columns
    )


def with_file_row_number(
    df: DataFrame, group_col: str, file_order: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number per ``group_col`` to a file scan, following the stored row order.

    The ``file_order`` columns must uniquely identify and order the file splits in a group. Rows within a split
    are already ordered, so only the split sizes are shuffled. The scan is materialized first, because a
    second scan could split the files differently.
    """
    with_ids = materialize(
        df.withColumn("_id", monotonically_increasing_id()), codec="zstd"
    )
    split_key = [group_col, *file_order]
    rows_before = F.sum("_size").over(
        Window.partitionBy(group_col).orderBy(*file_order)
    ) - col("_size")
    offsets = materialize(
        with_ids.groupBy(*split_key)
        .agg(count("*").alias("_size"), F.min("_id").alias("_first"))
        .select(*split_key, (rows_before - col("_first") + 1).alias("_shift"))
    )
    return with_ids.join(offsets, split_key).select(
        expr("_id + _shift").alias(output_col), *df.columns
    )
