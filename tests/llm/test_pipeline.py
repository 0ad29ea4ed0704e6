"""Pipeline tests on a synthetic corpus that exercises every stage."""

import random

from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from airledger.llm import queries
from airledger.sources.scratch import materialize
from tests.building import collect_sorted_rows
from tests.llm.corpora import collect_by_id, generate_text, write_tables


def replace_every_nth_word(text: str, every: int) -> str:
    return " ".join(
        f"edit{position}" if position % every == 0 else word
        for position, word in enumerate(text.split(" "), 1)
    )


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    rng = random.Random(12)
    item = generate_text(rng, 25)
    passage = generate_text(rng, 60)
    texts = {
        doc_id: generate_text(rng, 200) + " nitwit" * (doc_id < 20)
        for doc_id in range(100)
    }
    labels = [(doc_id, int(doc_id < 20)) for doc_id in texts]
    texts |= {
        100: f"nitwit {generate_text(rng, 200)}",
        101: f"first\n{passage}",
        102: f"{passage}\nsecond",
        103: texts[50],
    }
    texts |= {
        104: f"{texts[51]} more",
        105: f"{generate_text(rng, 90)} {item}",
        106: None,
        107: "",
        108: "calm " * 50_000,
    }
    texts |= {109: texts[52].upper(), 110: replace_every_nth_word(texts[53], every=50)}
    texts_with_edge_case_ids = [*texts.items(), (99, texts[99]), (None, "no id")]
    rows = [
        (doc_id, text, None, "web", len(text or ""))
        for doc_id, text in texts_with_edge_case_ids
    ]
    input_dir = write_tables(
        spark, tmp_path, documents=rows, labels=labels, benchmark=[(1, item)]
    )

    docs_df = original_df = queries.read_table(spark, input_dir, "documents")
    for (_, stage), expected_dropped_ids in zip(
        corpus_pipeline.STAGES, [{*range(20), 100}, {103, 104}, {109, 110}, {105}]
    ):
        rows_before, docs_df = collect_by_id(docs_df), materialize(
            stage(spark, docs_df, input_dir)
        )
        assert (
            docs_df.dtypes == original_df.dtypes
            and rows_before.keys() - collect_by_id(docs_df).keys()
            == expected_dropped_ids
        )
    assert collect_sorted_rows(
        docs_df.exceptAll(original_df), "doc_id", "text", "n_chars"
    ) == [(102, "second", 6)]

    tokenizer = SentencePieceProcessor(
        model_file=queries.resolve_tokenizer_path(queries.PIECE_MODEL)
    )
    encoded_rows = collect_sorted_rows(
        corpus_pipeline.STAGES[-1][1](spark, docs_df, input_dir),
        "doc_id",
        "ids",
        "text",
    )
    remaining_rows = [
        (doc_id, text or "")
        for doc_id, text in collect_sorted_rows(docs_df, "doc_id", "text")
    ]
    assert encoded_rows == [
        (doc_id, tokenizer.encode(text), text) for doc_id, text in remaining_rows
    ]
    assert len(encoded_rows) == len(rows) - 26


def test_inline_passage_is_kept_only_in_first_document(spark, tmp_path):
    rng = random.Random(14)
    passage = generate_text(rng, 51)
    prefix = generate_text(rng, 20)
    suffix = generate_text(rng, 20)
    texts = [f"first {passage} holder", f"{prefix} {passage} {suffix}"]
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)]
    input_dir = write_tables(spark, tmp_path, documents=rows)
    cleaned_df = corpus_pipeline.remove_repeated_lines(
        spark, queries.read_table(spark, input_dir, "documents"), input_dir
    )
    expected = [
        (doc_id, text, len(text))
        for doc_id, text in enumerate([texts[0], f"{prefix} {suffix}"])
    ]
    assert collect_sorted_rows(cleaned_df, "doc_id", "text", "n_chars") == expected


def test_mostly_duplicated_document_retains_no_repeated_passage(spark, tmp_path):
    rng = random.Random(15)
    first_line = generate_text(rng, 300)
    second_line = generate_text(rng, 300)
    unique_text = generate_text(rng, 40)
    excerpt = " ".join(first_line.split()[100:190])
    texts = [
        f"{first_line}\n{second_line}",
        f"{first_line}\n{replace_every_nth_word(second_line, every=120)}",
        f"see {excerpt}",
        f"{unique_text} {excerpt}",
    ]
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)]
    input_dir = write_tables(spark, tmp_path, documents=rows)
    cleaned_df = corpus_pipeline.remove_repeated_lines(
        spark, queries.read_table(spark, input_dir, "documents"), input_dir
    )
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == [
        (0, texts[0]),
        (2, "see"),
        (3, unique_text),
    ]


def test_trimmed_document_is_dropped_only_if_original_text_is_near_duplicate(
    spark, tmp_path
):
    rng = random.Random(16)
    passages = [generate_text(rng, 60) for _ in range(3)]
    unique_text = generate_text(rng, 30)
    source = generate_text(rng, 400)
    originals = [
        *(f"{generate_text(rng, 80)} {passage}" for passage in passages),
        source,
    ]
    # The synthetic edits are so closely spaced that over a third of the near duplicate remains after passage removal.
    near_duplicate = " ".join(
        [
            replace_every_nth_word(" ".join(source.split()[:160]), every=40),
            *source.split()[160:],
        ]
    )
    texts = [*originals, " ".join([unique_text, *passages]), near_duplicate]
    rows = [(doc_id, text, "en", "web", len(text)) for doc_id, text in enumerate(texts)]
    input_dir = write_tables(spark, tmp_path, documents=rows)
    cleaned_df = corpus_pipeline.remove_repeated_lines(
        spark, queries.read_table(spark, input_dir, "documents"), input_dir
    )
    assert collect_sorted_rows(cleaned_df, "doc_id", "text") == list(
        enumerate([*originals, unique_text])
    )


def test_empty_tables_pass_through_all_stages(spark, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path))
    assert (
        result_df.columns == ["doc_id", "n_tokens", "ids", "text"]
        and result_df.collect() == []
    )
