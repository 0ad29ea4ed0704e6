"""Helpers for running vectorized code in Spark tasks, and document utilities shared by all operators."""

import ctypes
import inspect
import io
import sys
import zipfile
from collections.abc import Callable, Iterator, Sequence
from functools import wraps
from pathlib import Path
from weakref import WeakSet

import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, make_valid_utf8, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

import airledger
from airledger.llm.arrays import to_contiguous
from airledger.llm.text import BLOCK_BYTES, block_slices
from airledger.sources.scratch import materialize_result, new_scratch_location

# Return type of a vectorized function: one NumPy array, Arrow array or list per column of its output schema.
Columns = Sequence

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_shipped_contexts: WeakSet[SparkContext] = WeakSet()
_malloc_trim = (
    getattr(ctypes.CDLL(None), "malloc_trim", None) if sys.platform == "linux" else None
)


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on all executors, including those that start later."""
    if spark.sparkContext in _shipped_contexts:
        return
    package_dir = Path(airledger.__file__).parent
    if package_dir.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package_dir.rglob("*.py"):
                archive.writestr(
                    module.relative_to(package_dir.parent).as_posix(),
                    module.read_bytes(),
                )
        scratch_dir = new_scratch_location(spark, "library")
        target = scratch_dir / f"{scratch_dir.name}.zip"
        target.write_bytes(buffer.getvalue())
        spark.sparkContext.addPyFile(target.uri)
    _shipped_contexts.add(spark.sparkContext)


def sanitize_utf8(column: str = "text") -> Column:
    """Cast the column to a string, replacing invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(col(column).cast("string")).alias(column)


def select_id_and_text(documents: DataFrame, *extra_cols: Column) -> DataFrame:
    return documents.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_utf8(), *extra_cols
    )


def text_key() -> Column:
    """Return a hash of the text that distinguishes different texts with the same ``doc_id``."""
    return xxhash64(col("text").cast("string")).alias("text_key")


def with_findings(documents: DataFrame, findings: DataFrame) -> DataFrame:
    """Left join ``findings``, which has at most one row per ``doc_id`` and ``text_key``. Unmatched rows get nulls."""
    new_cols = [name for name in findings.columns if name not in ("doc_id", "text_key")]
    keyed_df = documents.drop(*new_cols).select(
        struct("*").alias("row"), col("doc_id").cast("long"), text_key()
    )
    condition = expr(
        "document.doc_id <=> found.doc_id AND document.text_key = found.text_key"
    )
    return (
        keyed_df.alias("document")
        .join(findings.alias("found"), condition, "left")
        .select("row.*", *new_cols)
    )


def make_batch_builder(schema: str) -> Callable[[Columns], pa.RecordBatch]:
    fields = to_arrow_schema(StructType.fromDDL(schema))

    def to_array(values, data_type: pa.DataType) -> pa.Array:
        is_arrow = isinstance(values, pa.Array | pa.ChunkedArray)
        return (
            to_contiguous(values).cast(data_type)
            if is_arrow
            else pa.array(values, data_type)
        )

    return lambda columns: pa.RecordBatch.from_arrays(
        list(map(to_array, columns, fields.types)), schema=fields
    )


def iter_text_blocks(
    batches: Iterator[pa.RecordBatch], block_bytes: int = BLOCK_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in block_slices(batch["text"], block_bytes):
            yield batch[row_slice]


def release_memory() -> None:
    """Release unused memory held by the Arrow and C allocators to the operating system.

    Spark keeps idle Python workers alive, and each would otherwise retain the memory used for its largest block.
    """
    pa.default_memory_pool().release_unused()
    if _malloc_trim:
        _malloc_trim(0)


def with_memory_release(func: Callable) -> Callable:
    """Wrap a per-group or per-batch function to release memory after every call, since it cannot tell which is last."""

    @wraps(func)
    def wrapper(*args):
        result = func(*args)
        release_memory()
        return result

    wrapper.__signature__ = inspect.signature(func)
    return wrapper


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    ship_library(df.sparkSession)
    build_batch = make_batch_builder(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield from map(build_batch, func(batches))
        release_memory()

    return df.mapInArrow(process_partition, schema)


def map_blocks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Apply ``func`` to blocks of rows with a bounded total ``text`` size, without a shuffle."""
    return map_partitions(
        df, lambda batches: map(func, iter_text_blocks(batches, block_bytes)), schema
    )


def map_groups(
    df: DataFrame, keys: Sequence[str], func: Callable[[pa.Table], Columns], schema: str
) -> DataFrame:
    """Apply ``func`` to each group. The caller must bound the group size.

    Groups are far more expensive to process than their byte size suggests, so an explicit repartition prevents Spark
    from coalescing them into a few tasks.
    """
    ship_library(df.sparkSession)
    build_batch = make_batch_builder(schema)
    groups = df.repartition(shuffle_partitions(df.sparkSession), *keys).groupBy(*keys)
    return groups.applyInArrow(
        lambda group: pa.Table.from_batches([build_batch(func(group))]), schema
    )


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def run_materialized_steps(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Run a job with several materialized steps and keep only the final result.

    Each step's shuffle files are deleted once it is materialized, since they are no longer needed.
    """
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize_result(spark, compute)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
