"""Toxicity model tests. All sentences are synthetic; those mentioning identity groups simulate label bias."""

import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from airledger.llm import queries, toxicity
from airledger.session import create_small_dataframe
from tests.building import collect_sorted_rows
from tests.llm.corpora import (
    CLASHING_NAMES,
    documents,
    make_edge_case_texts,
    generate_text,
)


def labels(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, toxic int")


@pytest.fixture(scope="module")
def biased(spark):
    """Training data where one group appears only in toxic sentences, half of which use an insult too rare to learn."""
    rng = random.Random(10)
    insults = (rng.choice(["nitwit", generate_text(rng, 1)]) for _ in range(80))
    toxic_texts = [
        f"that muslim neighbour is a {insult} {generate_text(rng, 9)}"
        for insult in insults
    ]
    clean_texts = [
        f"that {rng.choice(['kind', 'new'])} neighbour is a {generate_text(rng, 10)}"
        for _ in range(240)
    ]
    label_rows = [
        (doc_id, int(doc_id < len(toxic_texts)))
        for doc_id in range(len(toxic_texts + clean_texts) + 2)
    ]
    edge_case_labels = [(0, 0), (100, None), (None, 1), (999, 1)]
    return documents(spark, [*toxic_texts, *clean_texts, None, ""]), labels(
        spark, label_rows + edge_case_labels
    )


@pytest.fixture(scope="module")
def model(biased) -> toxicity.ToxicityModel:
    return toxicity.fit(*biased)


def test_counterfactual_pairing_reduces_bias_and_still_flags_insults(biased, model):
    groups = ("Muslim", "Hindu")
    nouns = ("doctor", "nitwit")
    texts = pa.array(
        [f"that {group} neighbour is a {noun}" for noun in nouns for group in groups]
    )
    unpaired_scores = toxicity.fit(*biased, toxicity.TrainingConfig(pairing=0)).scores(
        texts
    )
    paired_scores = model.scores(texts)
    assert unpaired_scores[0] > 0.5 > unpaired_scores[1]
    assert (
        paired_scores[:2].max() < 0.5 < paired_scores[2:].min()
        and abs(paired_scores[0] - paired_scores[1]) < 0.02
    )


def test_swap_identities_replaces_only_whole_words_within_group():
    swapped = toxicity.swap_identities("A Cat, a catalogue", ["cat dog hen"], 2)
    assert sorted(swapped) == ["a dog, a catalogue", "a hen, a catalogue"]


def test_scores_every_row_without_truncation(spark, model):
    texts = [*make_edge_case_texts()[:-1], "calm " * 300_000 + "NITWIT!"]
    docs_df = documents(spark, texts, ids=[None, 0, *range(len(texts) - 2)])
    scores = [
        score
        for _, score in collect_sorted_rows(
            toxicity.score(docs_df, model), "doc_id", "score"
        )
    ]
    assert all(0 < score < 0.5 for score in scores[:-1]) and 0.5 < scores[-1] <= 1
    clean_rows = toxicity.drop_toxic(docs_df, model).collect()
    assert len(clean_rows) == len(texts) - 1 and all(
        row[name] == name for row in clean_rows for name in CLASHING_NAMES
    )


def test_model_fit_without_labels_predicts_non_toxic(spark, biased):
    assert (
        toxicity.fit(biased[0], labels(spark, []))
        .scores(pa.array(["nitwit", None]))
        .max()
        < 0.5
    )


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, data_dir, tmp_path
):
    labels_df = queries.read_table(spark, data_dir, "labels")
    flipped_labels_df = labels_df.withColumn(
        "toxic", when(queries.held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    )
    flipped_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    (tmp_path / "documents.parquet").symlink_to(f"{data_dir}/documents.parquet")
    scored_df = (
        queries.toxicity_scores(spark, str(tmp_path))
        .filter("held_out")
        .join(labels_df, "doc_id")
    )
    y_true, y_pred = np.array(collect_sorted_rows(scored_df, "toxic", "predicted")).T
    assert y_pred[y_true == 1].mean() >= 0.6 and y_pred[y_true == 0].mean() <= 0.03
