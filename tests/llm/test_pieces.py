import hashlib
import random

import pytest
from sentencepiece import SentencePieceProcessor

from airledger.llm import pieces, queries
from airledger.session import create_small_dataframe
from tests.building import collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_texts, generate_text


@pytest.fixture(scope="module")
def model_path() -> str:
    return queries.resolve_tokenizer_path(queries.PIECE_MODEL)


@pytest.fixture(scope="module")
def library(model_path) -> SentencePieceProcessor:
    return SentencePieceProcessor(model_file=model_path)


def test_token_ids_and_decoded_texts_match_sentencepiece(
    spark, small_blocks, model_path, library
):
    rng = random.Random(4)
    parts = [
        " ",
        " ",
        "  ",
        " " * 19,
        "▁",
        "\n",
        "\t",
        "the",
        "é",
        "漢",
        "🙂",
        "<s>",
        "1",
        ".",
        "\ufffd",
        "\0",
    ]
    texts = make_edge_case_texts() + [
        "".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(1500)
    ]
    doc_ids = [None, *(i // 2 for i in range(len(texts) - 1))]
    encoded_rows = pieces.encode(
        documents(spark, texts, doc_ids), model_path, with_decoded=True
    ).collect()
    expected = [
        (doc_id, token_ids := library.encode(text or ""), library.decode(token_ids))
        for doc_id, text in zip(doc_ids, texts)
    ]
    assert sorted(map(tuple, encoded_rows), key=repr) == sorted(expected, key=repr)


def test_blocks_recomputed_after_executor_loss_align_with_existing_responses(
    spark, small_blocks, model_path
):
    rng = random.Random(13)
    shuffled_df = documents(
        spark, (generate_text(rng, 50) for _ in range(300))
    ).repartition(3, "doc_id")
    encoded_df = pieces.encode(shuffled_df, model_path)
    expected = collect_sorted_rows(encoded_df)

    # Each hop has one shuffle for requests and one for responses. The first shuffle contains the blocks.
    context = spark.sparkContext._jsc.sc()
    tracker = context.env().mapOutputTracker()
    block_shuffle_id = context.newShuffleId() - 2 * small_blocks
    tracker.unregisterAllMapAndMergeOutput(block_shuffle_id)
    assert (
        collect_sorted_rows(encoded_df) == expected
        and tracker.getNumAvailableOutputs(block_shuffle_id) == 3
    )

    # Drop all shuffle output of the tasks that read the blocks. Relays must still align with earlier bucket responses.
    downstream_shuffle_ids = range(
        block_shuffle_id + 1, block_shuffle_id + 2 * small_blocks, 2
    )
    for shuffle_id in downstream_shuffle_ids:
        tracker.unregisterAllMapAndMergeOutput(shuffle_id)
    assert collect_sorted_rows(encoded_df) == expected and all(
        map(tracker.getNumAvailableOutputs, downstream_shuffle_ids)
    )


def test_decodes_stored_token_ids(spark, model_path, library):
    rows = [
        (1, library.encode(" two  words\n")),
        (2, []),
        (3, None),
        (None, [None, *library.encode("a")]),
    ]
    decoded_df = pieces.decode(
        create_small_dataframe(spark, rows, "doc_id long, ids array<int>"), model_path
    )
    assert collect_sorted_rows(decoded_df) == [
        (None, "a"),
        (1, " two  words\n"),
        (2, ""),
        (3, ""),
    ]


def test_rejects_model_with_pieces_crossing_word_boundaries(
    spark, model_path, monkeypatch
):
    monkeypatch.setattr(SentencePieceProcessor, "id_to_piece", lambda *_: ["▁of▁the"])
    with pytest.raises(ValueError, match="cross"):
        pieces.encode(documents(spark, []), model_path)


def test_query_digests_match_sentencepiece_and_texts_are_chunked_once(
    spark, data_dir, library
):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        token_ids = library.encode(text)
        outputs = ",".join(map(str, token_ids)), library.decode(token_ids)
        return (
            doc_id,
            len(token_ids),
            *(hashlib.sha256(output.encode()).hexdigest() for output in outputs),
        )

    result_df = queries.piece_round_trip(spark, data_dir)
    doc_rows = collect_sorted_rows(
        queries.read_table(spark, data_dir, "documents"), "doc_id", "text"
    )
    assert collect_sorted_rows(result_df) == [
        build_expected_row(*row) for row in doc_rows
    ]
    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
    assert plan.count("FileScan") == plan.count("ReusedExchange") == 1
