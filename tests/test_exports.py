import csv
import io
import json
from datetime import date
from pathlib import Path

import pytest

from airledger.operators.dashboard import ascending
from airledger.session import create_small_dataframe
from airledger.sources.exports import (
    CSV,
    JSON,
    read_export,
    read_export_in_order,
    write_sorted,
)
from tests.building import NOW, collect_sorted_rows

NULL_LIKE_VALUES = ["", "null", '""', None]
TEXTS = [
    *NULL_LIKE_VALUES,
    " outer ",
    'a "quote", a comma',
    "back\\slash",
    "two\nlines",
    "cr\rand\r\nlf",
    "#hash",
    "é𝔘",
]


def read_files(directory) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(Path(directory.path).iterdir())
    }


@pytest.mark.parametrize("form", [CSV, JSON], ids=lambda form: form.name)
def test_export_round_trip_preserves_text(spark, root, form):
    df = create_small_dataframe(
        spark,
        [(text, number) for number, text in enumerate(TEXTS)],
        "text string, number int",
    )
    write_sorted(df, ascending("number"), root / "out", form)
    assert [
        text
        for _, text in collect_sorted_rows(
            read_export(root / "out", form, df.schema), "number", "text"
        )
    ] == TEXTS


def test_csv_is_compatible_with_standard_reader(spark, root):
    schema = "number int, text string, day date, time timestamp_ntz, value double, nothing double"
    df = create_small_dataframe(
        spark,
        [(n, text, date(2025, 1, 2), NOW, 11.8, None) for n, text in enumerate(TEXTS)],
        schema,
    )
    write_sorted(df, ascending("number"), root / "out", CSV, unlisted=["number"])
    header, *records = csv.reader(
        io.StringIO(read_files(root / "out")["part-000000.csv"].decode(), newline="")
    )
    assert header == ["text", "day", "time", "value", "nothing"]
    assert records == [
        [text or "", "2025-01-02", "2025-11-10 13:00:00", "11.8", ""] for text in TEXTS
    ]


def test_json_has_explicit_nulls_and_iso_timestamps(spark, root):
    df = create_small_dataframe(
        spark, [(NOW, None)], "time timestamp_ntz, value double"
    )
    write_sorted(df, ascending("time"), root / "out", JSON)
    assert json.loads(read_files(root / "out")["part-000000.jsonl"]) == {
        "time": "2025-11-10T13:00:00",
        "value": None,
    }


def test_empty_csv_export_includes_header(spark, root):
    write_sorted(
        create_small_dataframe(spark, [], "a int, b int"),
        ascending("a"),
        root / "out",
        CSV,
    )
    assert read_files(root / "out") == {"part-000000.csv": b"a,b\n"}


@pytest.mark.parametrize("form", [CSV, JSON], ids=lambda form: form.name)
def test_large_export_splits_deterministically_into_sorted_files(
    spark, root, form, setting, many_partitions
):
    for name, num_partitions in (("first", 2), ("second", 5)):
        setting("spark.sql.shuffle.partitions", num_partitions)
        write_sorted(
            spark.range(1, 231).repartition(num_partitions),
            ascending("id"),
            root / name,
            form,
            rows_per_file=20,
        )
    assert len(read_files(root / "first")) == 12
    assert read_files(root / "first") == read_files(root / "second")
    assert collect_sorted_rows(
        read_export_in_order(root / "first", form, "id bigint")
    ) == [(n, n) for n in range(1, 231)]
