"""Sorted CSV and JSON Lines exports with deterministic file names and byte-identical output for the same rows."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from airledger.scaling.ranking import with_file_row_number, with_global_row_number
from airledger.sources.files import Location

ROWS_PER_FILE = 500_000


@dataclass(frozen=True)
class ExportFormat:
    name: str
    ending: str
    write_options: dict[str, str]
    read_options: dict[str, str]


_CSV_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss",
}
_ISO_TIMESTAMP_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss"}

CSV = ExportFormat(
    "csv",
    ".csv",
    write_options={
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    # With a null sentinel that never occurs in the data, an empty field is read as null and "" as the empty string.
    read_options={**_CSV_DIALECT, "multiLine": "true", "nullValue": "\uffff"},
)
JSON = ExportFormat(
    "json",
    ".jsonl",
    {**_ISO_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
    _ISO_TIMESTAMP_OPTIONS,
)


def write_sorted(
    df: DataFrame,
    sort_cols: Sequence[Column],
    target: Location,
    form: ExportFormat,
    unlisted: Sequence[str] = (),
    rows_per_file: int = ROWS_PER_FILE,
) -> None:
    """Write ``part-000000``, ``part-000001`` and so on, sorted by ``sort_cols``, which must define a total order.

    Files are split at fixed row numbers rather than at sampled range partition boundaries. The
    ``unlisted`` columns are used only for sorting and are not written.
    """
    if df.count() <= rows_per_file:
        writer = (
            df.repartition(1).sortWithinPartitions(*sort_cols).drop(*unlisted).write
        )
    else:
        writer = (
            with_global_row_number(df, sort_cols, "_place")
            .withColumn("piece", expr(f"(_place - 1) div {rows_per_file}"))
            .repartition("piece")
            .sortWithinPartitions("piece", "_place")
            .drop("_place", *unlisted)
            .write.partitionBy("piece")
        )

    staging = (target / "_writing").create_own_folder()
    writer.mode("append").format(form.name).options(
        maxRecordsPerFile=0, **form.write_options
    ).save(staging.path)
    part_dirs = {
        int(e.name.removeprefix("piece=")): staging / e.name
        for e in staging.entries()
        if e.is_folder
    }
    for part_number, folder in (part_dirs or {0: staging}).items():
        (part_file,) = (
            entry.name for entry in folder.entries() if entry.name.startswith("part-")
        )
        (folder / part_file).publish_as(target / f"part-{part_number:06d}{form.ending}")
    staging.discard_if_own()


def read_export(
    source: Location, form: ExportFormat, schema: StructType | str
) -> DataFrame:
    reader = source.spark.read.format(form.name).schema(schema)
    return reader.options(mode="FAILFAST", **form.read_options).load(source.path)


def read_export_in_order(
    source: Location, form: ExportFormat, schema: StructType | str
) -> DataFrame:
    """Read an export and add ``sort_pos``, the 1-based row number across its files."""
    df = read_export(source, form, schema)
    with_metadata = df.selectExpr(
        "*",
        "0 AS _export",
        "_metadata.file_name AS _file",
        "_metadata.file_block_start AS _start",
    )
    return with_file_row_number(
        with_metadata, "_export", ["_file", "_start"], "sort_pos"
    ).select("sort_pos", *df.columns)
