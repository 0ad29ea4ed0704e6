"""Scratch space on shared storage, so that intermediate results survive executor loss."""

import tempfile
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from airledger.sources.files import Location

_run_folders: dict[str, str] = {}
_lock = threading.Lock()
_scoped_intermediates: ContextVar[list[Location] | None] = ContextVar(
    "scoped_steps", default=None
)


def get_checkpoint_root(spark: SparkSession) -> str:
    """Return the session's checkpoint directory. Only local sessions fall back to the temp directory."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root
    if spark.sparkContext.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"


def new_scratch_location(spark: SparkSession, prefix: str) -> Location:
    """Return a unique path in this run's scratch directory, which is deleted when the application exits."""
    root = get_checkpoint_root(spark)
    with _lock:
        if root not in _run_folders:
            run_dir = Location(spark, root) / f"airledger-{uuid4().hex}"
            _run_folders[root] = run_dir.create_own_folder(until_exit=True).path
    return Location(spark, _run_folders[root]) / f"{prefix}-{uuid4().hex[:12]}"


def store(
    rows: DataFrame, target: Location, *partition_columns: str, codec: str | None = None
) -> DataFrame:
    """Write the rows as Parquet and return a DataFrame that reads them back. ``target`` must not exist yet."""
    rows.write.partitionBy(*partition_columns).parquet(target.path, compression=codec)
    stored_df = target.spark.read.schema(rows.schema).parquet(target.path)
    return stored_df.select(rows.columns) if partition_columns else stored_df


def materialize(rows: DataFrame, codec: str | None = None) -> DataFrame:
    """Materialize the rows to scratch storage and truncate their lineage.

    Downstream steps get column pruning on the written table, and Spark plans their joins from its actual size.
    The table is retained until the enclosing ``step_scope`` exits or, without one, until the application exits.
    """
    return store(rows, _new_intermediate_location(rows.sparkSession), codec=codec)


@contextmanager
def step_scope() -> Iterator[None]:
    """On exit, delete the intermediate tables materialized within the block."""
    locations: list[Location] = []
    token = _scoped_intermediates.set(locations)
    try:
        yield
    finally:
        _scoped_intermediates.reset(token)
        for location in locations:
            location.discard_if_own()


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``compute`` and delete its intermediate tables."""
    target = _new_intermediate_location(spark)
    with step_scope():
        return store(compute(), target)


@contextmanager
def held(
    rows: DataFrame, spark: SparkSession | None = None, codec: str | None = None
) -> Iterator[DataFrame]:
    """Like ``materialize``, but delete the table when the block exits. Intended for long-running jobs."""
    target = new_scratch_location(spark or rows.sparkSession, "held")
    try:
        yield store(rows, target, codec=codec)
    finally:
        target.discard_if_own()


def _new_intermediate_location(spark: SparkSession) -> Location:
    target = new_scratch_location(spark, "step")
    if (locations := _scoped_intermediates.get()) is not None:
        locations.append(target)
    return target
