"""SparkSession creation and session utilities."""

import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

T = TypeVar("T")

# A reading takes about 10 bytes in Parquet and 160 in a sort, so Spark's default 128 MB split uses 2 GB of memory.
MAX_SPLIT_BYTES = 16 * 2**20
STORED_BYTES_PER_PARTITION = 8 * 2**20

_SPLIT_BYTES = "spark.sql.files.maxPartitionBytes"
_PARTITIONS = "spark.sql.shuffle.partitions"

# These settings only reduce startup and run time; they never affect results.
SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Optimize skewed joins even at the cost of an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Recording the Python call site of every column makes building a plan several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh or micro-batch generates more classes than the default 100-entry cache can hold for reuse.
    "spark.sql.codegen.cache.maxEntries": "4000",
    # No classes are shipped to executors, so they can skip remote lookups for generated classes.
    "spark.sql.artifact.isolation.enabled": "false",
}


def local_config(cores: int) -> dict[str, str]:
    """Return the Spark config for local mode, where inputs are a few small files and listing is cheap."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:MetaspaceSize=512m -Xms2g",
        "spark.buffer.pageSize": "4m",
        "spark.sql.shuffle.partitions": str(cores),
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.sources.parallelPartitionDiscovery.threshold": "1024",
        # The default local file system writes a checksum sidecar for every file.
        "spark.hadoop.fs.file.impl": "org.apache.hadoop.fs.RawLocalFileSystem",
    }


def get_session(config: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session. Master, memory and ``spark.checkpoint.dir`` normally come from spark-submit."""
    return (
        SparkSession.builder.appName("airledger")
        .config(map={**SESSION_DEFAULTS, **(config or {})})
        .getOrCreate()
    )


def tune_partitions_for_size(spark: SparkSession, stored_bytes: int) -> None:
    """Tune input splits and shuffle partitions so that a larger Parquet table yields more tasks, not larger ones.

    Deduplicating versions sorts each task's entire input. Spark cannot set either option per read, so both stay
    set for the session. More granular settings are preserved, and this is a no-op for small tables.
    """
    split_size, unit = re.match(
        r"\s*(\d+)([kmgtp]?)", spark.conf.get(_SPLIT_BYTES).lower()
    ).groups()
    if (
        min(stored_bytes, int(split_size) * 1024 ** "bkmgtp".index(unit or "b"))
        > MAX_SPLIT_BYTES
    ):
        spark.conf.set(_SPLIT_BYTES, MAX_SPLIT_BYTES)
    num_partitions = -(-stored_bytes // STORED_BYTES_PER_PARTITION)
    if num_partitions > int(spark.conf.get(_PARTITIONS)):
        spark.conf.set(_PARTITIONS, num_partitions)


def run_concurrently(spark: SparkSession, jobs: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently. Wait for all of them before raising the first failure."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job))
            for job in jobs
        ]
    return [future.result() for future in futures]


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from a few report rows via Arrow, so it has size statistics and needs no Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )
