"""Tests for benchmark contamination detection. All questions and people are fictional."""

import random
import re

import pytest

from airledger.llm import queries
from airledger.llm.decontamination import find_contamination
from airledger.session import create_small_dataframe
from airledger.sources.scratch import materialize
from tests.building import collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_texts, generate_text

FORMAT_QUESTION = (
    "{} buys {} of flour at the market and bakes {} loaves with it. Then {} sells {} loaves to a neighbour, and {} "
    "keeps the rest at home. How many of the {} loaves are left for {} to eat?"
).format
ORIGINAL_QUESTION = FORMAT_QUESTION("Tom", "3 kg", "12", "Tom", "5", "Tom", "12", "Tom")
SHORT_QUESTION = "which river runs through the capital?"
NUMERIC_TEXT = "1, 2, 3, 4, 5, 6, 7, 8, 9, 10, 11, 12, 13, 14, 15"
BENCHMARK_ITEMS = [
    (7, ORIGINAL_QUESTION),
    (4, ORIGINAL_QUESTION),
    (2, SHORT_QUESTION),
    (3, NUMERIC_TEXT),
    (5, "the rest"),
    (6, None),
    (None, ""),
]

# Case name -> (text, expected match). A match is (item_id, reparameterised), or None for a clean text.
CASES = {
    "verbatim": (ORIGINAL_QUESTION, (4, False)),
    "shouted": ("!! ".join(ORIGINAL_QUESTION.upper().split()), (4, False)),
    "other values": (
        FORMAT_QUESTION(
            "Mary Ann",
            "2.5 pounds",
            "twenty-four",
            "Mary Ann",
            "1,200",
            "Mary Ann",
            "twenty-four",
            "Mary Ann",
        ),
        (4, True),
    ),
    "inconsistent values": (
        FORMAT_QUESTION("Ann", "8 cups", "7", "Bob", "2", "Cyd", "90", "Élodie"),
        None,
    ),
    "a long part": (" ".join(ORIGINAL_QUESTION.split()[4:17]), (4, False)),
    "one word less": (" ".join(ORIGINAL_QUESTION.split()[4:16]), None),
    "a short item": (SHORT_QUESTION, (2, False)),
    "part of a short item": (SHORT_QUESTION.removeprefix("which"), None),
    "the same figures": (NUMERIC_TEXT, (3, False)),
    "other figures": (NUMERIC_TEXT.replace("1", "9"), None),
}


@pytest.fixture(scope="module")
def benchmark_items(spark):
    return create_small_dataframe(spark, BENCHMARK_ITEMS, "item_id long, text string")


@pytest.fixture(scope="module")
def verdicts(spark, benchmark_items) -> list[tuple]:
    rng = random.Random(3)
    texts = [
        f"{generate_text(rng, 3000)}\n{text} {generate_text(rng, 20)}"
        for text, _ in CASES.values()
    ] + make_edge_case_texts()
    return collect_sorted_rows(
        find_contamination(documents(spark, texts), benchmark_items)
    )


@pytest.mark.parametrize("case", CASES)
def test_detects_item_variants_without_false_positives(verdicts, case):
    _, contaminated, n_items, item_id, _, reparameterised = verdicts[
        list(CASES).index(case)
    ]
    expected = CASES[case][1]
    assert (contaminated, n_items) == (bool(expected), int(bool(expected)))
    assert (item_id, reparameterised) == (expected or (None, None))


def test_coverage_is_matched_fraction_of_item_and_edge_cases_are_clean(verdicts):
    coverage = {case: row[4] for case, row in zip(CASES, verdicts)}
    assert coverage["verbatim"] == coverage["other values"] == 1
    assert coverage["a long part"] == 13 / len(ORIGINAL_QUESTION.split())
    assert [row[1] for row in verdicts[len(CASES) :]] == [False] * len(
        make_edge_case_texts()
    )


def test_detects_reparameterised_short_and_number_dense_questions(spark):
    def join_numbers(numbers) -> str:
        return ", ".join(map(str, numbers))

    format_speed = "{} runs {} in {} minutes. How fast does {} run?".format
    format_mean = "What is the mean of {}?".format
    format_shares = "{} has {}, {} gets {}, {} takes {}, {} gives {}.".format
    format_dice = "If {0} throws a die again and again, which face does {0} see most often in {1}?".format
    items = [
        format_speed("Tom", "5 km", 20, "Tom"),
        format_mean(join_numbers(range(20))),
        format_dice("Tom", join_numbers([1, 2, 3] * 6)),
    ]
    items.append(
        format_shares("Tom", "1 kg", "Ann", "2 kg", "Bob", "3 kg", "Cyd", "4 kg")
    )
    cases = {
        format_speed("Ann", "8 miles", 50, "Ann"): (0, 1.0, True),
        format_mean(join_numbers(range(50, 70))): (1, 1.0, True),
        format_dice("Ann", join_numbers([1, 2, 3, 1, 5, 6] * 3)): (2, 20 / 34, True),
        format_shares("Dan", "5 lb", "Eve", "6 lb", "Fay", "7 lb", "Gus", "8 lb"): (
            3,
            1.0,
            True,
        ),
        "Ann swims 8 miles in 50 minutes. How fast does Ann run?": (None, None, None),
        f"a table of {join_numbers(range(50, 90))}": (None, None, None),
    }
    benchmark_df = create_small_dataframe(
        spark, list(enumerate(items)), "item_id long, text string"
    )
    result_df = find_contamination(
        documents(spark, [f"we ask: {text} and so on" for text in cases]), benchmark_df
    )
    assert [row[3:] for row in collect_sorted_rows(result_df)] == list(cases.values())


def test_rows_with_duplicate_or_null_ids_are_checked_independently(
    spark, benchmark_items
):
    docs_df = documents(
        spark,
        [
            SHORT_QUESTION,
            SHORT_QUESTION,
            "clean",
            f"{SHORT_QUESTION} {ORIGINAL_QUESTION}",
            "clean",
        ],
        ids=[1, 1, 1, None, None],
    )
    actual = collect_sorted_rows(
        find_contamination(docs_df, benchmark_items), "doc_id", "n_items", "item_id"
    )
    assert actual == [(None, 0, None), (None, 2, 2), (1, 0, None), (1, 1, 2), (1, 1, 2)]


def test_empty_benchmark_flags_nothing_and_text_is_not_shuffled(
    spark, benchmark_items, setting
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    result_df = find_contamination(
        materialize(documents(spark, [ORIGINAL_QUESTION])), benchmark_items.limit(0)
    )
    plan = spark._jvm.PythonSQLUtils.explainString(
        result_df._jdf.queryExecution(), "formatted"
    )
    shuffle_inputs = re.findall(r"\) Exchange\nInput (.*)", plan)
    assert len(shuffle_inputs) == 2 and not re.search(
        r"\b(text|row)#", "".join(shuffle_inputs)
    )
    assert collect_sorted_rows(result_df, "contaminated") == [(False,)]


def test_query_flags_exactly_the_documents_containing_an_item(spark, data_dir):
    def normalise_text(text: str) -> str:
        return " ".join(
            "".join(
                character if character.isalnum() else " " for character in text.lower()
            ).split()
        )

    items = [
        normalise_text(row.text)
        for row in queries.read_table(spark, data_dir, "benchmark").collect()
    ]
    texts = {
        row.doc_id: normalise_text(row.text)
        for row in queries.read_table(spark, data_dir, "documents").collect()
    }
    expected = {
        doc_id: any(item in text for item in items) for doc_id, text in texts.items()
    }
    assert any(expected.values())
    assert (
        dict(
            collect_sorted_rows(
                queries.benchmark_contamination(spark, data_dir),
                "doc_id",
                "contaminated",
            )
        )
        == expected
    )
