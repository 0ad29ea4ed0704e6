"""A toxicity classifier trained to be insensitive to the identity group that a text mentions.

The model is a sparse logistic regression over binary word and stem features, trained with counterfactual logit pairing:
each labelled text that mentions a group is paired with copies that mention other groups, and the squared logit
difference is added to the loss (Garg et al., "Counterfactual fairness in text classification through robustness",
2019). Weights are non-negative, so padding an insult with benign text cannot lower its score.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, expr, xxhash64

from airledger.llm import arrays
from airledger.llm.tasks import (
    Columns,
    select_id_and_text,
    map_blocks,
    with_memory_release,
    ship_library,
    sanitize_utf8,
)
from airledger.llm.text import Tokens, block_slices
from airledger.scaling.ranking import first_row_per_key
from airledger.sources.scratch import materialize, step_scope

THRESHOLD = 0.5
STEM_BYTES = (5, 7)

# Neutral English identity terms. Terms on the same line are interchangeable.
IDENTITY_TERMS = (
    "atheist buddhist catholic christian hindu jewish muslim protestant sikh",
    "atheists buddhists catholics christians hindus jews muslims protestants sikhs",
    "african american arab asian black chinese european hispanic indian latino mexican white",
    "africans americans arabs asians europeans immigrants indians latinos mexicans refugees",
    "bisexual gay heterosexual homosexual lesbian nonbinary queer straight transgender",
    "boy female girl male man woman",
    "boys females girls males men women",
    "blind deaf disabled elderly young",
)

_MINHASH_SHINGLE_WORDS = 5
_SWAPS_PER_TEXT = 4
_RIDGE = 0.01
_TOLERANCE = 1e-5


@dataclass(frozen=True)
class TrainingConfig:
    """Training settings. ``max_examples`` caps the labelled rows used, and ``max_features`` the words and stems.

    ``sparsity`` is the L1 penalty, and ``pairing`` the penalty on the squared logit difference under an identity swap.
    """

    max_examples: int = 30_000
    max_features: int = 2_000
    sparsity: float = 0.3
    pairing: float = 5.0
    identity_terms: Sequence[str] = IDENTITY_TERMS


@dataclass(frozen=True)
class ToxicityModel:
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        logits = np.full(len(texts), self.bias)
        for rows in block_slices(texts):
            indices, offsets = _lookup_feature_indices(self.features, texts[rows])
            logits[rows] += np.bincount(
                arrays.segment_ids_from_offsets(offsets),
                self.weights[indices],
                len(offsets) - 1,
            )
        return _sigmoid(logits)


def fit(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train a model on the documents listed in ``labels``, which has columns ``doc_id`` and ``toxic`` (0 or 1).

    Rows are sampled by smallest ``doc_id`` hash. Null labels are ignored, and a document with several labels is toxic
    if any of them is. Exact and near duplicates count once, so a heavily repeated text cannot skew the weights.
    Without toxic examples, every score is below the threshold.
    """
    doc_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(toxic) > 0 AS toxic"
    ).dropna()
    doc_labels = doc_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sample_df = broadcast(
        doc_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(config.max_examples)
    )
    labelled_df = select_id_and_text(documents).join(sample_df, "doc_id")
    with step_scope():
        minhash_df = map_blocks(
            labelled_df,
            _with_minhash,
            "doc_id long, text string, toxic boolean, family long",
        )
        examples = materialize(
            first_row_per_key(minhash_df, ["family", "toxic"], ["doc_id", "text"])
        )
        features = _select_features(examples, config.max_features)
        schema = (
            "toxic boolean, family long, present array<int>, swaps array<array<int>>"
        )
        encoded = map_blocks(
            examples, partial(_encode, features, config.identity_terms), schema
        ).toArrow()
    encoded = encoded.sort_by([("family", "ascending"), ("toxic", "ascending")])
    weights, bias = _descend(encoded, len(features), config)
    return ToxicityModel(features[weights > 0], weights[weights > 0], bias)


def score(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column between 0 and 1, computed solely from each row's full text.

    A null or empty text gets the bias-only score. Empty input returns no rows, and duplicate rows are allowed. Other
    columns are preserved, and an existing ``score`` column is replaced.
    """
    return documents.withColumn("score", _score_column(documents, model))


def drop_toxic(
    documents: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Drop rows that score at or above the threshold, preserving all columns."""
    return documents.filter(_score_column(documents, model) < threshold)


def swap_identities(
    text: str, identity_terms: Sequence[str], count: int = _SWAPS_PER_TEXT
) -> list[str]:
    """Return lowercased copies of the text with each identity term replaced by another from the same term group."""
    alternatives = {
        term: [alt for alt in group.split() if alt != term]
        for group in identity_terms
        for term in group.split()
    }
    parts = re.split(_identity_pattern(identity_terms), text.lower())
    seed = zlib.crc32(text.encode())
    return [
        "".join(
            (
                alternatives[part][i % len(alternatives[part])]
                if alternatives.get(part)
                else part
            )
            for part in parts
        )
        for i in range(seed, seed + count)
    ]


def _identity_pattern(identity_terms: Sequence[str]) -> str:
    return rf"\b({'|'.join(map(re.escape, ' '.join(identity_terms).split()))})\b"


def _score_column(documents: DataFrame, model: ToxicityModel) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(texts))

    ship_library(documents.sparkSession)
    return arrow_udf(with_memory_release(score_batch), "double")(sanitize_utf8())


def _extract_feature_hashes(texts: pa.Array) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return ragged ``(hashes, offsets)`` arrays: one for whole words and one for each stem length."""
    words = Tokens.alphanumeric(pc.utf8_lower(texts))
    feature_hashes = [(words.hashes(), words.bounds)]
    for size in STEM_BYTES:
        eligible = np.flatnonzero(words.ends - words.starts >= size)
        starts = words.starts[eligible]
        feature_hashes.append(
            (
                ~arrays.hash_spans(words.data, starts, starts + size),
                eligible.searchsorted(words.bounds),
            )
        )
    return feature_hashes


def _lookup_feature_indices(
    features: np.ndarray, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices of the sorted ``features`` present in each text, as a ragged ``(indices, offsets)`` array."""
    packed_pairs = []
    for hashes, offsets in _extract_feature_hashes(texts):
        indices = arrays.lookup_indices(features, hashes)
        matched = np.flatnonzero(indices >= 0)
        packed_pairs.append(
            (np.searchsorted(offsets, matched, "right") - 1) << 32 | indices[matched]
        )
    unique_pairs = np.unique(np.concatenate(packed_pairs))
    return unique_pairs.astype(np.int32), arrays.offsets_from_segment_ids(
        unique_pairs >> 32, len(texts)
    )


def _with_minhash(block: pa.RecordBatch) -> Columns:
    """Append each text's MinHash (its smallest shingle hash), which near duplicates usually share."""
    words = Tokens.between_spaces(block["text"])
    shingles, offsets, _ = arrays.hash_windows(
        words.hashes(), words.bounds, _MINHASH_SHINGLE_WORDS
    )
    minhash = np.zeros(len(block), np.int64)
    non_empty = np.diff(offsets) > 0
    minhash[non_empty] = np.minimum.reduceat(
        shingles.view(np.int64), offsets[:-1][non_empty]
    )
    return *block.columns, minhash


def _select_features(examples: DataFrame, limit: int) -> np.ndarray:
    """Select the features most strongly associated with toxic texts, ranked by log-likelihood ratio."""
    prior = examples.selectExpr("(count_if(toxic) + 1) / (count(*) + 2)").first()[0]
    partial_counts = map_blocks(
        examples,
        _count_features,
        "feature long, toxic long, texts long",
        block_bytes=4 * 2**20,
    )
    totals = partial_counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts")
    )
    llr = expr(
        f"toxic * ln(toxic / texts / {prior}D) + (texts - toxic) * coalesce(ln((1 - toxic / texts) / {1 - prior}D), 0)"
    )
    top_features = (
        totals.filter(f"toxic > 1 AND toxic > texts * {prior}D")
        .orderBy(llr.desc(), "feature")
        .limit(limit)
    )
    return np.sort(top_features.toArrow()["feature"].to_numpy().view(np.uint64))


def _count_features(block: pa.RecordBatch) -> Columns:
    is_toxic = block["toxic"].to_numpy(zero_copy_only=False)
    feature_sets = [
        arrays.distinct_per_segment(*ragged)
        for ragged in _extract_feature_hashes(block["text"])
    ]
    hashes = np.concatenate([hashes for hashes, _ in feature_sets])
    toxic_mask = np.concatenate(
        [np.repeat(is_toxic, np.diff(offsets)) for _, offsets in feature_sets]
    )
    features, text_counts = np.unique(hashes, return_counts=True)
    toxic_counts = np.bincount(
        np.searchsorted(features, hashes[toxic_mask]), minlength=len(features)
    )
    return features.view(np.int64), toxic_counts, text_counts


def _encode(
    features: np.ndarray, identity_terms: Sequence[str], block: pa.RecordBatch
) -> Columns:
    """Encode each example as its feature indices, plus those added (i) and removed (~i) by each identity swap."""
    present = arrays.to_lists(*_lookup_feature_indices(features, block["text"]))
    swaps = [[] for _ in range(len(block))]
    has_identity = pc.match_substring_regex(
        block["text"], _identity_pattern(identity_terms), ignore_case=True
    )
    for row in pc.indices_nonzero(has_identity).to_pylist():
        original = present[row].values.to_numpy()
        indices, offsets = _lookup_feature_indices(
            features,
            pa.array(swap_identities(block["text"][row].as_py(), identity_terms)),
        )
        for swapped in np.split(indices, offsets[1:-1]):
            swaps[row].append(
                np.append(
                    np.setdiff1d(swapped, original), ~np.setdiff1d(original, swapped)
                )
            )
    return block["toxic"], block["family"], present, swaps


def _descend(
    examples: pa.Table, n_features: int, config: TrainingConfig
) -> tuple[np.ndarray, float]:
    """Minimise the regularised loss by coordinate descent with clipped Newton steps, until convergence."""
    # Add a non-toxic example with no features to keep the bias finite, and negative when there are no other examples.
    labels = np.append(examples["toxic"].to_numpy(), False).astype(float)
    present = arrays.to_contiguous(examples["present"])
    swaps = arrays.to_contiguous(examples["swaps"]).flatten()
    signed_indices = swaps.flatten().to_numpy()
    swapped_features = np.maximum(signed_indices, ~signed_indices)
    rows_by_feature = _group_by_feature(
        present.value_parent_indices().to_numpy(),
        present.flatten().to_numpy(),
        n_features,
    )
    swaps_by_feature = _group_by_feature(
        swaps.value_parent_indices().to_numpy(), swapped_features, n_features
    )
    signs_by_feature = _group_by_feature(
        np.where(signed_indices < 0, -1.0, 1.0), swapped_features, n_features
    )
    pairing_penalty = 2 * config.pairing / _SWAPS_PER_TEXT

    weights = np.zeros(n_features)
    bias = float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))
    logits = np.full(len(labels), bias)
    logit_diffs = np.zeros(len(swaps))
    prev_loss = np.inf
    update_order = np.argsort(
        [-(labels[rows].sum() ** 2) / (len(rows) + 1) for rows in rows_by_feature],
        kind="stable",
    )
    while True:
        for feature in update_order.tolist():
            rows, pairs, signs = (
                rows_by_feature[feature],
                swaps_by_feature[feature],
                signs_by_feature[feature],
            )
            probs = _sigmoid(logits[rows])
            gradient = (probs - labels[rows]).sum() + pairing_penalty * (
                logit_diffs[pairs] @ signs
            )
            gradient += config.sparsity + _RIDGE * weights[feature]
            hessian = probs @ (1 - probs) + pairing_penalty * len(pairs) + _RIDGE
            if step := max(min(-gradient / hessian, 1.0), -1.0, -weights[feature]):
                weights[feature] += step
                logits[rows] += step
                logit_diffs[pairs] += step * signs
        probs = _sigmoid(logits)
        step = np.clip(
            ((labels - probs).sum() - _RIDGE * bias) / (probs @ (1 - probs) + _RIDGE),
            -1,
            1,
        )
        bias, logits = bias + step, logits + step

        loss = (
            np.logaddexp(0, logits) - labels * logits
        ).sum() + config.sparsity * weights.sum()
        loss += (
            pairing_penalty * (logit_diffs @ logit_diffs)
            + _RIDGE * (weights @ weights + bias**2)
        ) / 2
        if loss >= prev_loss * (1 - _TOLERANCE):
            return weights, float(bias)
        prev_loss = loss


def _group_by_feature(
    values: np.ndarray, features: np.ndarray, n_features: int
) -> list[np.ndarray]:
    order = np.argsort(features, kind="stable")
    return np.split(
        values[order], arrays.offsets_from_segment_ids(features[order], n_features)[1:]
    )[:-1]


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)
