"""Queries that run the corpus operators with production settings on a directory of ``<table>.parquet`` inputs.

Texts, spans and ids are reported as counts and digests, which makes two runs or two corpora easy to compare.
"""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from airledger.llm import language, pieces, pii, pii_patterns, token_files, toxicity
from airledger.llm.decontamination import find_contamination
from airledger.llm.embedding_dedup import find_near_duplicate_vectors
from airledger.llm.jaccard import find_similar_documents
from airledger.llm.line_dedup import remove_repeated_runs
from airledger.llm.pii_starter import generate_starter_examples
from airledger.llm.urls import Rule, classify_urls
from airledger.llm.word_encoder import WordEncoder
from airledger.sources.scratch import new_scratch_location

PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 1
PASSAGE_WORDS = 50
URL_RULES = (
    Rule("allow", "com", "/"),
    Rule("block", "example.com", "/en/"),
    Rule("allow", "www.example.com", "/en/"),
    Rule("block", "net", "/es/"),
    Rule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a file in ``tokenizer_dir``, which defaults to the TOKENIZER_DIR environment variable."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], name)


def held_out() -> Column:
    """Return a predicate for the 20% of documents held out from all model training."""
    return crc32(col("doc_id").cast("string")) % 5 == 0


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~held_out())


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's 3-word shingle count and its connected component at Jaccard similarity >= 0.9."""
    return find_similar_documents(
        read_table(spark, data_dir, "documents"), shingle_words=3, percent=90
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the PII in each document: counts and a digest of the pattern matches, plus all spans as a string."""
    pii_df = pii.find_personal_data(
        read_table(spark, data_dir, "documents"),
        pii.fit(generate_starter_examples(spark)),
    )
    pattern_spans = "filter(spans, span -> span.by_pattern)"
    format_spans = "array_join(transform({}, span -> concat_ws(':', span.kind, span.start, span.end)), ',')".format
    count_expr = f"bigint(size(filter({pattern_spans}, span -> span.kind = '{{0}}'))) AS n_{{0}}".format
    span_exprs = (
        f"sha2({format_spans(pattern_spans)}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )
    return pii_df.selectExpr(
        "doc_id", *map(count_expr, pii_patterns.KINDS), *span_exprs
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, either verbatim or with different numbers, names and units."""
    return find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def token_file_index(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write the corpus as Arrow token files, read them back, and return each document's offset, length and checksum."""
    output_dir = new_scratch_location(spark, "tokens").path
    encoder = WordEncoder(resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    layout = token_files.TokenFileLayout(end_id=END_OF_DOCUMENT)
    token_files.write_documents(
        read_table(spark, data_dir, "documents"), output_dir, encoder, layout
    )
    tokens_df = token_files.read_documents(spark, output_dir, as_bytes=True)
    return tokens_df.selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) div 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on the documents that are not held out."""
    documents = read_table(spark, data_dir, "documents")
    predictions_df = language.identify_languages(
        documents, language.fit(documents.filter(~held_out()))
    )
    return predictions_df.select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's near-duplicate links and cluster within its label, at cosine similarity >= 0.93."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.93
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, and report the matching rule or terms."""
    classified_df = classify_urls(
        read_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES
    )
    terms_expr = "array_join(concat(hits.strict_terms, hits.soft_terms), ',') AS terms"
    return classified_df.selectExpr(
        "page_id", "host", "path", "rule", "verdict", terms_expr, "hits.soft_weight"
    )


def piece_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's SentencePiece token count, with digests of the token ids and the decoded text."""
    model_path = resolve_tokenizer_path(PIECE_MODEL, tokenizer_dir)
    return pieces.encode(
        read_table(spark, data_dir, "documents"), model_path, with_decoded=True
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(CAST(ids AS array<string>), ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen line runs and long passages, and return each document's text with removal counts."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    deduped_df = remove_repeated_runs(documents, passage_words=PASSAGE_WORDS)
    return deduped_df.selectExpr(
        "doc_id",
        "bigint(size(removed_lines)) AS n_removed_lines",
        "text",
        "n_cut_words",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score and prediction, from a model trained without the held-out labels."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored_df = toxicity.score(
        documents, toxicity.fit(documents, read_training_labels(spark, data_dir))
    )
    predicted = (col("score") >= toxicity.THRESHOLD).cast("int")
    return scored_df.select(
        "doc_id", held_out().alias("held_out"), "score", predicted.alias("predicted")
    )
