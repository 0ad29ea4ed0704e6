import random
from itertools import count

import pytest
from pyspark.sql.functions import lit

from airledger.llm.line_dedup import remove_repeated_runs
from tests.building import collect_sorted_rows
from tests.llm.corpora import (
    CLASHING_NAMES,
    documents,
    make_edge_case_texts,
    generate_text,
)


def brute_force_line_dedup(
    texts: list[str | None], min_lines: int, min_words: int
) -> list[tuple]:
    """Deduplicate lines by checking every run of consecutive non-blank lines, of every length."""
    seen, results = set(), []
    for doc_id, text in enumerate(texts):
        lines = (text or "").split("\n")
        non_blank = [
            (line_number, line.encode().strip())
            for line_number, line in enumerate(lines)
            if line.encode().strip()
        ]
        removed_lines, line_numbers = set(), [
            *(line_number for line_number, _ in non_blank),
            len(lines),
        ]
        for start in range(len(non_blank)):
            for end in range(start + 1, len(non_blank) + 1):
                run = tuple(line for _, line in non_blank[start:end])
                if len(run) >= min_lines or len(b" ".join(run).split()) >= min_words:
                    removed_lines.update(
                        range(line_numbers[start], line_numbers[end])
                        if run in seen
                        else ()
                    )
                    seen.add(run)
        cleaned_text = "\n".join(
            line
            for line_number, line in enumerate(lines)
            if line_number not in removed_lines
        )
        results.append((doc_id, text and cleaned_text, sorted(removed_lines)))
    return results


@pytest.mark.parametrize(("min_lines", "min_words"), [(3, 30), (5, 12)])
def test_line_dedup_matches_brute_force(spark, min_lines, min_words):
    rng = random.Random(2)
    line_pool = [
        generate_text(rng, n_words) for n_words in (1, 1, 2, 4, 7, 14, 16, 29, 30, 60)
    ] + ["", "  "]

    def sample_line() -> str:
        return (
            rng.choice(line_pool) + rng.choice(("", "", " \r"))
            if rng.random() < 0.85
            else generate_text(rng, 5)
        )

    texts = [
        "\n".join(sample_line() for _ in range(rng.randint(1, 14))) for _ in range(150)
    ]
    texts = [*make_edge_case_texts(), *make_edge_case_texts(), *texts, "la\n" * 9]
    cleaned_df = remove_repeated_runs(documents(spark, texts), min_lines, min_words)
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "text", "removed_lines"
    ) == brute_force_line_dedup(texts, min_lines, min_words)


def test_boilerplate_line_is_removed_only_within_a_repeated_run(spark, small_blocks):
    texts = [
        f"heading {i % 700}\nall rights reserved\nending {i % 1050}"
        for i in range(3000)
    ]
    cleaned_df = remove_repeated_runs(documents(spark, texts).repartition(3))
    assert collect_sorted_rows(
        cleaned_df, "doc_id", "text", "removed_lines"
    ) == brute_force_line_dedup(texts, 3, 30)


def test_duplicate_rows_get_same_result_and_other_columns_pass_through(spark):
    run = "one\ntwo\nthree"
    docs_df = documents(
        spark, [run, run, f"own\n{run}", "unrelated", run], ids=[1, 1, 2, 2, None]
    )
    cleaned_rows = remove_repeated_runs(docs_df).collect()
    expected = [(0, run), (1, run), (1, run), (2, "own"), (2, "unrelated")]
    assert sorted((row.doc_id or 0, row.text) for row in cleaned_rows) == expected
    assert all(
        row[name] == name
        for row in cleaned_rows
        for name in CLASHING_NAMES
        if name != "removed_lines"
    )


def brute_force_passage_dedup(texts: list[str | None], width: int) -> list[tuple]:
    """Deduplicate passages by checking each sliding window of words against the windows of all earlier texts."""
    seen, results = set(), []
    for text, (doc_id, _, duplicate_lines) in zip(
        texts, brute_force_line_dedup(texts, 3, 30)
    ):
        words = (text or "").encode().split()
        windows = [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]
        duplicate_positions = {
            start + offset
            for start, window in enumerate(windows)
            if window in seen
            for offset in range(width)
        }
        seen.update(windows)
        positions, cleaned_lines, removed_lines, n_cut_words = count(), [], [], 0
        for line_number, line in enumerate(words_by_line(text)):
            remaining_words = [
                word for word in line if next(positions) not in duplicate_positions
            ]
            n_cut_words += (
                0
                if line_number in duplicate_lines
                else len(line) - len(remaining_words)
            )
            if line_number in duplicate_lines or (line and not remaining_words):
                removed_lines.append(line_number)
            else:
                cleaned_lines.append(remaining_words)
        results.append((doc_id, cleaned_lines or [[]], removed_lines, n_cut_words))
    return results


def words_by_line(text: str | None) -> list[list[bytes]]:
    return [line.split() for line in (text or "").encode().split(b"\n")]


@pytest.mark.parametrize("width", [4, 50])
def test_passage_dedup_matches_brute_force_regardless_of_line_breaks(
    spark, small_blocks, width
):
    rng = random.Random(3)
    passage_pool = [
        generate_text(rng, n_words).split() for n_words in (49, 50, 51, 300, 300)
    ] + [["la"] * 90]

    def sample_fragment() -> list[str]:
        words = rng.choice(passage_pool)
        start = rng.choice((0, rng.randrange(100)))
        return (
            words[start : start + rng.randint(40, 160)]
            + generate_text(rng, rng.randint(0, 20)).split()
        )

    def generate_document() -> str:
        words = [word for _ in range(rng.randint(1, 4)) for word in sample_fragment()]
        return "".join(
            word + rng.choice([" "] * 40 + ["\n", "\n\n", " \t", "\r\n"])
            for word in words
        )

    texts = [
        *make_edge_case_texts(),
        *make_edge_case_texts(),
        *(generate_document() for _ in range(120)),
    ]
    cleaned_df = remove_repeated_runs(documents(spark, texts), passage_words=width)
    actual = collect_sorted_rows(
        cleaned_df, "doc_id", "text", "removed_lines", "n_cut_words"
    )
    expected = brute_force_passage_dedup(texts, width)
    assert [
        (doc_id, words_by_line(text), removed_lines, n_cut_words)
        for doc_id, text, removed_lines, n_cut_words in actual
    ] == expected
    assert all(
        text == texts[doc_id]
        for doc_id, text, removed_lines, n_cut_words in actual
        if not removed_lines and not n_cut_words
    )


def test_removes_passages_from_near_duplicates_but_skips_duplicate_rows_and_null_ids(
    spark,
):
    passage = "a b c d e f"
    texts = [
        passage,
        passage,
        f"my own  {passage} words",
        f"{passage} more",
        f"no id {passage} here",
    ]
    docs_df = documents(spark, texts, ids=[1, 1, 2, 3, None]).withColumn(
        "n_cut_words", lit("old")
    )
    cleaned_rows = remove_repeated_runs(docs_df, passage_words=5).collect()
    expected = [
        (0, texts[4], 0),
        (1, passage, 0),
        (1, passage, 0),
        (2, "my own  words", 6),
        (3, "more", 6),
    ]
    assert (
        sorted((row.doc_id or 0, row.text, row.n_cut_words) for row in cleaned_rows)
        == expected
    )
    assert all(
        row[name] == name
        for row in cleaned_rows
        for name in CLASHING_NAMES
        if name != "removed_lines"
    )
