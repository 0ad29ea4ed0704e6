import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from airledger.llm import language, queries
from airledger.session import create_small_dataframe
from tests.building import collect_sorted_rows
from tests.llm.corpora import documents, generate_text, with_clashing_columns

# Syllables for each synthetic language.
SYLLABLES = {"aa": "ba ce di fo gu", "bb": "ber ung sch keit ß", "cc": "да не ко ли жу"}


@pytest.fixture(scope="module")
def lessons() -> list[tuple]:
    rng = random.Random(7)
    return [
        (doc_id, generate_text(rng, 30, SYLLABLES[lang]), lang)
        for doc_id, lang in enumerate(8 * [*SYLLABLES])
    ]


def fit_model(spark, rows: list[tuple], **config_overrides) -> language.LanguageModel:
    training_df = with_clashing_columns(
        create_small_dataframe(spark, rows, "doc_id long, text string, lang string")
    )
    return language.fit(training_df, language.TrainingConfig(**config_overrides))


def test_matches_kernel_ridge_regression_when_all_examples_are_landmarks(
    spark, lessons
):
    def extract_normalised_features(texts: list[str]) -> np.ndarray:
        presence = np.concatenate(
            list(language.ngram_presence_matrices(pa.array(texts)))
        )
        return presence / np.sqrt(presence.sum(axis=1, keepdims=True))

    x_train = extract_normalised_features([text for _, text, _ in lessons])
    x_test = extract_normalised_features(["bace berung", "кода fo"])
    targets = np.array(
        [[lang == name for name in SYLLABLES] for *_, lang in lessons], float
    )
    expected = (
        x_test
        @ x_train.T
        @ np.linalg.solve(x_train @ x_train.T + 0.1 * np.eye(len(x_train)), targets)
    )
    assert x_test @ fit_model(spark, lessons, ridge=0.1).weights == pytest.approx(
        expected, abs=1e-3
    )


def test_presence_counts_each_ngram_once_and_respects_text_boundaries():
    (presence,) = language.ngram_presence_matrices(
        pa.array(["AAAAaaaa", "", "ab", None, "abc"])
    )
    assert (
        presence.sum(axis=1).tolist() == [3, 0, 3, 0, 6]
        and (presence[2] & presence[4]).sum() == 3
    )


def test_prediction_uses_full_text_and_texts_without_letters_are_undetermined(
    spark, lessons
):
    rng = random.Random(8)
    edge_case_examples = [
        *lessons[:3],
        (90, None, "aa"),
        (91, "123", "dd"),
        (92, "bace", None),
        (None, "bace", "bb"),
    ]
    model = fit_model(spark, lessons + edge_case_examples, landmarks=12)
    long_text = f"{generate_text(rng, 300, 'ba')} {generate_text(rng, 200_000, SYLLABLES['cc'])}"
    texts = [long_text, "SCHUNG KEITBER", "SCHUNG KEITBER", None, "", "12 + 3 🙂"]
    actual = collect_sorted_rows(
        language.identify_languages(
            documents(spark, texts, ids=[None, 1, 1, 2, 3, 4]), model
        )
    )
    assert [lang for _, lang, _ in actual] == ["cc", "bb", "bb", "und", "und", "und"]
    assert all(0.5 < score <= 1 for *_, score in actual[:3]) and {
        score for *_, score in actual[3:]
    } == {0}


def test_empty_tables(spark):
    model = fit_model(spark, [])
    assert collect_sorted_rows(
        language.identify_languages(documents(spark, ["bace"]), model)
    ) == [(0, "und", 0)]
    assert language.identify_languages(documents(spark, []), model).collect() == []


def test_classifies_held_out_documents_without_label_leakage(spark, data_dir, tmp_path):
    docs_df = queries.read_table(spark, data_dir, "documents")
    mislabelled_df = docs_df.withColumn(
        "lang", when(queries.held_out(), "wrong").otherwise(col("lang"))
    )
    mislabelled_df.write.parquet(str(tmp_path / "documents.parquet"))
    predictions_df = queries.document_languages(spark, str(tmp_path))
    held_out_rows = collect_sorted_rows(
        predictions_df.filter("held_out").join(docs_df, "doc_id"), "lang", "lang_pred"
    )
    assert (
        len(held_out_rows) > 100
        and np.mean([label == prediction for label, prediction in held_out_rows]) > 0.98
    )
