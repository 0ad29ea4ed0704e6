"""Small test corpora and helpers. All texts are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from airledger.session import create_small_dataframe

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "labels": "doc_id long, toxic int",
    "benchmark": "item_id long, text string",
}

# Column names that the operators use internally, plus names that need quoting.
CLASHING_NAMES = (
    *(
        "row",
        "found",
        "document",
        "text_key",
        "partition",
        "address",
        "count",
        "digest",
        "component_id",
        "node",
    ),
    *(
        "score",
        "toxic",
        "family",
        "turn",
        "ids",
        "spans",
        "removed_lines",
        "lines",
        "line",
        "item_id",
        "x",
        "a.b",
    ),
)


def generate_text(
    rng: random.Random,
    n_words: int,
    syllables: str = "ba ce di fo gu ha je ki lo mu na pe",
) -> str:
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(n_words)
    )


def make_edge_case_texts() -> list[str | None]:
    """Return null, empty, whitespace-only, single-word, mixed-script and very long texts."""
    mixed_script_text = (
        "Ünï çödé İß ΟΔΟΣ 漢字かな 🙂 e\u0301 \u0301a \u00a0x\u2003y \x00 ▁a▁ b"
    )
    long_texts = ["z" * 20_000, generate_text(random.Random(0), 30_000)]
    return [
        None,
        "",
        " ",
        "\n\n",
        " \t\r\n\v\f",
        "a",
        "  a  b ",
        mixed_script_text,
        *long_texts,
    ]


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    """Build a DataFrame of ``doc_id`` and ``text``, plus columns that clash with the operators' internal names."""
    rows = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return with_clashing_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string")
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit(name).alias(name) for name in CLASHING_NAMES))


def write_tables(spark, output_dir, **tables: list[tuple]) -> str:
    for name, schema in SCHEMAS.items():
        df = create_small_dataframe(spark, tables.get(name, []), schema)
        (with_clashing_columns(df) if name == "documents" else df).write.parquet(
            str(output_dir / f"{name}.parquet")
        )
    return str(output_dir)


def collect_by_id(df: DataFrame) -> dict:
    return {row[0]: row for row in df.collect()}


def find_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(members) for node, members in components.items()}
