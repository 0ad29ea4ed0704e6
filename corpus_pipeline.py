"""Training corpus pipeline: toxicity filtering, deduplication, benchmark decontamination and tokenization.

Each stage takes the session, the previous stage's output and the input table directory. All but the last preserve
their input columns. Null or empty text passes every stage and yields no token ids, long texts are never truncated,
identical rows are kept or dropped together, and empty input produces empty output.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, length, size, struct, when

from airledger.llm import decontamination, jaccard, line_dedup, pieces, toxicity
from airledger.llm.queries import (
    PASSAGE_WORDS,
    PIECE_MODEL,
    read_table,
    resolve_tokenizer_path,
    read_training_labels,
)
from airledger.llm.tasks import run_materialized_steps

NEAR_DUPLICATE_PERCENT = 80
SHINGLE_WORDS = 5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labeled documents and drop all documents it flags."""
    return toxicity.drop_toxic(
        docs, toxicity.fit(docs, read_training_labels(spark, sf_dir))
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate line sequences and long passages, keeping the first occurrence, and update ``n_chars``.

    A document is dropped if all its words are removed, or if words are removed within its lines and the original text
    is a near-duplicate by the next stage's rule, which could no longer detect it. All others are kept, however short.
    """
    components_df = jaccard.find_similar_documents(
        docs, shingle_words=SHINGLE_WORDS, percent=NEAR_DUPLICATE_PERCENT
    )
    near_duplicates_df = (
        components_df.groupBy("doc_id")
        .agg(expr("every(doc_id != component_id) AS is_copy"))
        .filter("is_copy")
    )
    input_df = docs.select("doc_id", "text", struct("*").alias("row"))
    cleaned_df = line_dedup.remove_repeated_runs(input_df, passage_words=PASSAGE_WORDS)
    is_unchanged = size("removed_lines") + col("n_cut_words") == 0
    filtered_df = cleaned_df.filter(is_unchanged | col("text").rlike(r"\S"))
    updated_row = col("row").withField("text", col("text"))
    if "n_chars" in docs.columns:
        updated_row = updated_row.withField(
            "n_chars", when(is_unchanged, col("row.n_chars")).otherwise(length("text"))
        )
    flagged_df = filtered_df.select(
        "doc_id", "n_cut_words", updated_row.alias("row")
    ).join(near_duplicates_df, "doc_id", "left")
    return flagged_df.filter("n_cut_words = 0 OR is_copy IS NULL").select("row.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each group whose 5-word shingles have a Jaccard similarity of 0.8 or more."""
    return jaccard.drop_near_duplicates(
        docs, shingle_words=SHINGLE_WORDS, percent=NEAR_DUPLICATE_PERCENT
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, even if its numbers, names and units differ."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize with SentencePiece, returning ``doc_id``, ``n_tokens``, ``ids`` and decoded ``text`` per document."""
    encoded_df = pieces.encode(
        docs, resolve_tokenizer_path(PIECE_MODEL), with_decoded=True
    )
    return encoded_df.selectExpr(
        "doc_id", "bigint(size(ids)) AS n_tokens", "ids", "decoded AS text"
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_contaminated),
    ("sentencepiece", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage's output as Parquet for the next."""

    def run_stages() -> DataFrame:
        docs = read_table(spark, sf_dir, "documents")
        for _, stage in STAGES[:-1]:
            docs = run_materialized_steps(spark, partial(stage, spark, docs, sf_dir))
        return STAGES[-1][1](spark, docs, sf_dir)

    return run_materialized_steps(spark, run_stages)
