"""Tests for PII detection and masking. All names, addresses, numbers and keys are fictional."""

import hashlib
import random
import re
from itertools import pairwise, product

import numpy as np
import pytest

from airledger.llm import crf, pii, pii_patterns, pii_starter, queries
from airledger.session import create_small_dataframe
from tests.building import collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_texts

# Input text -> expected masked text, or None if the text should be unchanged.
MASKING_CASES = {
    "Dear Ada Quill, your parcel goes to 22 Alder Street today.": "Dear <NAME>, your parcel goes to <ADDRESS> today.",
    "Please call (415) 555-0171 or write to ada [at] example [dot] com.": "Please call <PHONE> or write to <EMAIL>.",
    "🙂\nDr. Émile was born on 12 March 1985 in Paris.": "🙂\nDr. <NAME> was born on <BIRTH_DATE> in Paris.",
    'SSN: 000-12-3456 and api_key = "x9f8a7s6d5f4g3h2j1k"': 'SSN: <ID_NUMBER> and api_key = "<SECRET>"',
    "é a@example.org 192.0.2.1 +1 (415) 555-0171, 4111111111111111": "é <EMAIL> <IP> <PHONE>, <CARD>",
    "Version 2.0 of the Open Widget License came out in 2004, order 4111111111111112, at 192.0.2.256.": None,
}


@pytest.fixture(scope="module")
def tagger(spark) -> crf.Crf:
    return pii.fit(pii_starter.generate_starter_examples(spark))


def find_reference_matches(text: str) -> list[tuple]:
    def extract_digits(candidate: str) -> list[int]:
        return list(map(int, re.findall("[0-9]", candidate)))

    def passes_luhn(candidate: str) -> bool:
        return (
            sum(
                map(
                    int,
                    "".join(
                        str(d * (1 + position % 2))
                        for position, d in enumerate(extract_digits(candidate)[::-1])
                    ),
                )
            )
            % 10
            == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda candidate: 14 <= len(extract_digits(candidate)) <= 19
            and passes_luhn(candidate),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 10 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    return [
        (kind, *m.span())
        for kind, (pattern, is_valid) in rules.items()
        for m in re.finditer(pattern, text)
        if is_valid(m[0])
    ]


def test_guarded_patterns_match_reference_patterns():
    rng, seen_kinds = random.Random(11), set()
    parts = [
        "a",
        "_",
        "@b.c",
        "@",
        ".",
        "1.",
        "0255.",
        "256",
        "7",
        "4111",
        "111",
        " ",
        "-",
        "+",
        "(",
        "٣",
    ]
    for text in ("".join(rng.choices(parts, k=30)) for _ in range(10_000)):
        assert (matches := pii_patterns.find_matches(text)) == find_reference_matches(
            text
        )
        seen_kinds.update(kind for kind, *_ in matches)
    assert seen_kinds == set(pii_patterns.KINDS)
    assert (
        pii_patterns.find_matches("a" * 300_000 + " @ " + "1" * 300_000 + ".1.1") == []
    )


def test_viterbi_and_likelihood_match_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 1, 6, 9])
    tags = rng.integers(3, size=9)
    lattice = crf.Lattice(
        rng.integers(4, size=9), offsets, rng.integers(6, size=(5, 2))
    )
    normal = rng.normal
    model, perturbation = (
        crf.Crf(normal(size=(7, 6, 3)), 3 * normal(size=(3, 3))) for _ in range(2)
    )
    emissions = lattice.emissions(model.weights)[:, np.argsort(lattice.order)]

    expected_tags, expected_loss = [], 0.0
    for start, end in zip(offsets, offsets[1:]):
        scores = {
            path: emissions[path, range(start, end)].sum()
            + sum(model.transitions[transition] for transition in pairwise(path))
            for path in product(range(3), repeat=end - start)
        }
        expected_tags += max(scores, key=scores.get)
        expected_loss += (
            np.logaddexp.reduce(list(scores.values())) - scores[tuple(tags[start:end])]
        )
    actual_loss, gradients = model.loss(lattice, tags)
    assert model.decode(
        lattice
    ).tolist() == expected_tags and actual_loss == pytest.approx(expected_loss)

    perturbed_model = crf.Crf(
        model.weights + 1e-7 * perturbation.weights,
        model.transitions + 1e-7 * perturbation.transitions,
    )
    perturbed_loss, _ = perturbed_model.loss(lattice, tags)
    directional_derivative = (gradients.weights * perturbation.weights).sum() + (
        gradients.transitions * perturbation.transitions
    ).sum()
    assert (perturbed_loss - expected_loss) / 1e-7 == pytest.approx(
        directional_derivative, rel=1e-3
    )


def test_tagger_has_high_precision_and_recall_on_held_out_examples(spark, tagger):
    held_out_rows = pii_starter.generate_starter_examples(
        spark, count=500, seed=1
    ).collect()
    tagged_rows = pii.find_personal_data(
        documents(spark, [row.text for row in held_out_rows]), tagger
    ).collect()
    expected_spans = {
        (doc_id, *span)
        for doc_id, row in enumerate(held_out_rows)
        for span in row.spans
    }
    predicted_spans = {
        (row.doc_id, *span[:3])
        for row in tagged_rows
        for span in row.spans
        if span.kind in pii.TAGS
    }
    assert len(expected_spans & predicted_spans) > 0.9 * max(
        len(expected_spans), len(predicted_spans)
    )


def test_masks_pii_and_preserves_other_text(spark, tagger):
    texts = [*MASKING_CASES, *make_edge_case_texts()]
    ids = [None, *range(1, len(texts)), len(texts) - 1]
    masked_df = pii.mask_personal_data(
        documents(spark, [*texts, texts[-1]], ids), tagger
    )
    assert [text for _, text in collect_sorted_rows(masked_df)] == [
        MASKING_CASES.get(text) or text for text in [*texts, texts[-1]]
    ]


def test_untrained_tagger_masks_only_regex_matches(spark):
    for examples in (
        [],
        [
            (None, None),
            ("", []),
            ("plain words", [{"kind": "unknown", "start": 0, "end": 5}, None]),
        ],
    ):
        untrained_tagger = pii.fit(
            create_small_dataframe(spark, examples, pii_starter.SCHEMA)
        )
        masked_df = pii.mask_personal_data(
            documents(spark, ["Dr. Quill a@b.c"]), untrained_tagger
        )
        assert collect_sorted_rows(masked_df) == [(0, "Dr. Quill <EMAIL>")]
    assert (
        pii.find_personal_data(documents(spark, []), untrained_tagger).collect() == []
    )


def test_query_lists_overlapping_spans_in_order(spark, tmp_path, tagger, monkeypatch):
    monkeypatch.setattr(pii, "fit", lambda _: tagger)
    documents(spark, ["🙂 192.0.2.1@example.org, Dr. Quill", None]).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    regex_spans = "email:2:23,ip:2:11"
    assert collect_sorted_rows(queries.personal_data(spark, str(tmp_path))) == [
        (
            0,
            1,
            1,
            0,
            0,
            hashlib.sha256(regex_spans.encode()).hexdigest(),
            f"{regex_spans},name:29:34",
        ),
        (1, 0, 0, 0, 0, hashlib.sha256().hexdigest(), ""),
    ]
