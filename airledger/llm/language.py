"""Language identification with a string kernel.

The kernel is the blended-spectrum presence kernel: the number of distinct byte n-grams of all lengths up to
``MAX_GRAM`` that two texts share, divided by the geometric mean of their n-gram counts (Ionescu, Popescu and Cahill,
"String kernels for native language identification", 2016). A one-vs-rest ridge regression is solved for each language
in the span of a few landmark texts (the Nystroem approximation). N-grams are hashed into a fixed number of presence
bits, so the kernel for a whole batch is a single matrix product.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, count, row_number, xxhash64

from airledger.llm.arrays import from_binary, to_binary
from airledger.llm.tasks import Columns, select_id_and_text, map_blocks
from airledger.llm.text import to_utf8_bytes
from airledger.scaling.skew import with_group_aggregates
from airledger.sources.scratch import step_scope

UNDETERMINED = "und"
MAX_GRAM = 3
GRAM_BITS = 15

_GRAM_BUCKETS = 2**GRAM_BITS
_TEXTS_PER_PRODUCT = 128
_FIBONACCI_HASH = np.uint32(2654435769)


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. Languages are sampled round-robin, up to ``per_language`` each and ``max_examples`` total."""

    per_language: int = 1_000
    max_examples: int = 20_000
    landmarks: int = 512
    ridge: float = 0.01


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier whose ``weights`` are the landmarks' normalized presence times their dual coefficients.

    Precomputing this product gives the same decision values as evaluating the kernel against every landmark, at a cost
    independent of the number of landmarks.
    """

    languages: tuple[str, ...]
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's predicted language and that language's share of the positive decision values."""
        label_ids = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        valid_indices = np.flatnonzero(_has_letter(texts))
        if self.languages and len(valid_indices):
            decision_values = np.concatenate(
                [
                    _multiply_presence(bits, self.weights)
                    for bits in ngram_presence_matrices(texts.take(valid_indices))
                ]
            )
            clipped = np.maximum(decision_values, 1e-9, dtype=float)
            label_ids[valid_indices], scores[valid_indices] = decision_values.argmax(
                axis=1
            ), clipped.max(axis=1) / clipped.sum(axis=1)
        return pa.array([*self.languages, UNDETERMINED]).take(label_ids), scores


def fit(
    examples: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a model on rows of ``doc_id``, ``text`` and ``lang``, sampled by id hash.

    Rows with a null id, a null language or no letters are ignored. If no rows remain, the model has no languages.
    """
    labeled = select_id_and_text(
        examples, col("lang").cast("string").alias("lang")
    ).dropna(subset=["doc_id", "lang"])
    with step_scope():
        sampled_rows = labeled.join(
            broadcast(_sample_ids(labeled, config)), ["doc_id", "lang"]
        )
        encoded = map_blocks(
            sampled_rows, _encode, "turn int, lang string, bits binary"
        )
        sample = encoded.orderBy(*encoded.columns).limit(config.max_examples).toArrow()
    if not len(sample):
        return LanguageModel((), np.zeros((_GRAM_BUCKETS, 0), np.float32))

    languages, label_ids = np.unique(sample["lang"].to_numpy(), return_inverse=True)
    packed = from_binary(sample["bits"], np.uint8)[0].reshape(len(sample), -1)
    return LanguageModel(
        tuple(languages), _solve(packed, np.eye(len(languages))[label_ids], config)
    )


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred`` and a ``score`` from 0 to 1 for each input row, based only on its full text.

    The prediction is ``und`` with score 0 if the text is null or has no letters, or if the model has no languages. Ties
    go to the language that sorts first. Ids may be duplicated or null, and empty input returns no rows. Other columns
    are ignored, regardless of name.
    """
    broadcast_model = documents.sparkSession.sparkContext.broadcast(model)

    def predict_block(block: pa.RecordBatch) -> Columns:
        return block["doc_id"], *broadcast_model.value.predict(block["text"])

    return map_blocks(
        select_id_and_text(documents),
        predict_block,
        "doc_id long, lang_pred string, score double",
    )


def ngram_presence_matrices(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield a boolean matrix per batch, with one row per lowercased text marking its hashed byte n-grams."""
    for batch_start in range(0, len(texts), _TEXTS_PER_PRODUCT):
        data, offsets = to_utf8_bytes(
            pc.utf8_lower(texts.slice(batch_start, _TEXTS_PER_PRODUCT))
        )
        bits = np.zeros((len(offsets) - 1, _GRAM_BUCKETS), bool)
        ngrams = np.ones(len(data), np.uint32)
        for lookahead in range(MAX_GRAM):
            ngrams = ngrams[: len(data[lookahead:])] << np.uint32(8) | data[lookahead:]
            columns = (ngrams * _FIBONACCI_HASH >> np.uint32(32 - GRAM_BITS)).astype(
                np.intp
            )
            for row, start, end in zip(
                bits, offsets[:-1].tolist(), offsets[1:].tolist()
            ):
                row[columns[start : max(start, end - lookahead)]] = True
        yield bits


def _sample_ids(labeled: DataFrame, config: TrainingConfig) -> DataFrame:
    """Return the ids with the lowest hashes in each language, with their rank as ``turn``.

    Only a hash range holding about twice the required rows is ranked, so no task receives all of a large language.
    """
    with_counts = with_group_aggregates(
        labeled.select("doc_id", "lang"), ["lang"], count("*").alias("rows")
    )
    hash_fraction = xxhash64("doc_id") / 2.0**64 + 0.5
    rank = (
        row_number()
        .over(Window.partitionBy("lang").orderBy(hash_fraction, "doc_id"))
        .alias("turn")
    )
    ranked = with_counts.filter(
        hash_fraction * col("rows") <= 2 * max(config.per_language, 50)
    ).select("doc_id", "lang", rank)
    return (
        ranked.filter(col("turn") <= config.per_language)
        .orderBy("turn", "lang")
        .limit(config.max_examples)
    )


def _has_letter(texts: pa.Array) -> np.ndarray:
    return (
        pc.match_substring_regex(texts, r"\p{L}")
        .fill_null(False)
        .to_numpy(zero_copy_only=False)
    )


def _encode(block: pa.RecordBatch) -> Columns:
    block = block.filter(_has_letter(block["text"]))
    packed = np.concatenate(
        [
            np.zeros(0, np.uint8),
            *map(np.packbits, ngram_presence_matrices(block["text"])),
        ]
    )
    return (
        block["turn"],
        block["lang"],
        to_binary(packed, np.arange(len(block) + 1) * _GRAM_BUCKETS // 8),
    )


def _multiply_presence(bits: np.ndarray, matrix: np.ndarray) -> np.ndarray:
    """Multiply L2-normalized presence rows by a matrix, using only the n-grams that occur in the batch."""
    active_columns = np.flatnonzero(bits.any(axis=0))
    dense = bits.take(active_columns, axis=1).astype(np.float32)
    return dense @ matrix[active_columns] / np.sqrt(dense.sum(axis=1, keepdims=True))


def _solve(
    packed: np.ndarray, targets: np.ndarray, config: TrainingConfig
) -> np.ndarray:
    """Solve (K'K + ridge * L) a = K'Y, where K is the example-landmark kernel and L the landmark-landmark kernel."""
    landmarks = np.unpackbits(packed[: config.landmarks], axis=1).T.astype(
        np.float32, order="C"
    )
    landmarks /= np.sqrt(landmarks.sum(axis=0))
    batches = np.split(
        packed, range(_TEXTS_PER_PRODUCT, len(packed), _TEXTS_PER_PRODUCT)
    )
    kernel = np.concatenate(
        [
            _multiply_presence(np.unpackbits(batch, axis=1), landmarks)
            for batch in batches
        ],
        dtype=float,
    )

    # Whiten with the landmark kernel's eigenvectors, dropping the degenerate directions caused by duplicate landmarks.
    eigenvalues, eigenvectors = np.linalg.eigh(kernel[: config.landmarks])
    is_significant = eigenvalues > 1e-6 * eigenvalues[-1]
    whitening = eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    features = kernel @ whitening
    primal_weights = np.linalg.solve(
        features.T @ features + config.ridge * np.eye(is_significant.sum()),
        features.T @ targets,
    )
    return landmarks @ (whitening @ primal_weights).astype(np.float32)
