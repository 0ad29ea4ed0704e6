import random
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from airledger.llm import queries, word_encoder
from airledger.llm.token_files import (
    TokenFileLayout,
    TokenFile,
    read_documents,
    write_documents,
)
from airledger.llm.word_encoder import TextEncoder, WordEncoder
from tests.building import collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_texts, generate_text

LAYOUT = TokenFileLayout(end_id=1, pad_id=7, sequence_length=16, sequences_per_batch=64)


@pytest.fixture(scope="module")
def tokenizer_path() -> str:
    return queries.resolve_tokenizer_path(queries.WORD_TOKENIZER)


def encode_with_reference_tokenizer(
    path: str, texts: list[str | None]
) -> list[list[int]]:
    tokenizer = Tokenizer.from_file(path)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def test_word_encoder_matches_reference_despite_cache_overflow(
    tokenizer_path, monkeypatch
):
    monkeypatch.setattr(word_encoder, "MAX_CACHE_BYTES", 20_000)
    rng = random.Random(5)
    encoder = WordEncoder(tokenizer_path)
    fragments = [
        " ",
        " ",
        "\n",
        "\u00a0",
        "\x1c",
        "It",
        "'s",
        "Σ",
        "\u0301",
        "42",
        "!?",
        "漢",
        "<|endoftext|>",
    ]
    for extra in ([], ["^"], [], []):
        texts = [
            None,
            *(
                "".join(rng.choices(fragments + extra, k=rng.randint(0, 10)))
                for _ in range(400)
            ),
        ]
        assert encoder.encode(
            pa.array(texts)
        ).to_pylist() == encode_with_reference_tokenizer(tokenizer_path, texts)


def test_whitespace_preserving_tokenizer_requires_text_encoder():
    path = queries.resolve_tokenizer_path("byte_bpe_50k.json")
    texts = ["two  words\n", None]
    assert TextEncoder(path).encode(
        pa.array(texts)
    ).to_pylist() == encode_with_reference_tokenizer(path, texts)
    with pytest.raises(ValueError, match="white space"):
        WordEncoder(path).encode(pa.array(texts))


def test_token_files_store_all_ids_in_order_with_zero_copy_reads(
    spark, tmp_path, tokenizer_path
):
    rng = random.Random(6)
    output_dir = tmp_path / "my tokens"
    texts = [
        "no id",
        "same",
        "same",
        *make_edge_case_texts(),
        *(generate_text(rng, rng.randint(0, 30)) for _ in range(200)),
    ]
    doc_ids = [None, -1, -1, *range(len(texts) - 3)]
    expected = [
        [*ids, 1] for ids in encode_with_reference_tokenizer(tokenizer_path, texts)
    ]
    write_documents(
        documents(spark, texts[::-1], doc_ids[::-1]),
        str(output_dir),
        WordEncoder(tokenizer_path),
        LAYOUT,
    )

    offsets = accumulate(map(len, expected), initial=0)
    assert collect_sorted_rows(read_documents(spark, str(output_dir))) == list(
        zip(doc_ids, offsets, expected)
    )

    allocated_before = pa.total_allocated_bytes()
    files = [TokenFile(str(path)) for path in sorted(output_dir.glob("*.arrows"))]
    sequences = [file[index] for file in files for index in range(len(file))]
    assert pa.total_allocated_bytes() <= allocated_before
    assert len(files) > 1 and {(len(ids), len(mask)) for ids, mask in sequences} == {
        (16, 16)
    }
    ids, mask = (np.concatenate(column) for column in zip(*sequences))
    assert ids[mask].tolist() == sum(expected, []) and set(ids[~mask]) == {7}


@pytest.mark.parametrize("doc_id", [None, 5])
def test_skewed_doc_id_is_split_across_files_in_order(
    spark, tmp_path, tokenizer_path, doc_id
):
    rng = random.Random(7)
    output_dir = tmp_path / "tokens"
    texts = [generate_text(rng, 20) for _ in range(200)]
    write_documents(
        documents(spark, texts, [doc_id] * 200),
        str(output_dir),
        WordEncoder(tokenizer_path),
        LAYOUT,
    )
    expected = [
        [*ids, 1]
        for ids in encode_with_reference_tokenizer(tokenizer_path, sorted(texts))
    ]
    assert [
        row.ids
        for row in read_documents(spark, str(output_dir)).orderBy("start").collect()
    ] == expected
    sequence_counts = [
        len(TokenFile(str(path))) for path in output_dir.glob("*.arrows")
    ]
    assert max(sequence_counts) < sum(sequence_counts) / 3


def test_empty_input_writes_empty_output_that_cannot_be_overwritten(
    spark, tmp_path, tokenizer_path
):
    args = (
        documents(spark, []),
        str(tmp_path / "tokens"),
        WordEncoder(tokenizer_path),
        LAYOUT,
    )
    write_documents(*args)
    assert read_documents(spark, args[1]).collect() == []
    with pytest.raises(FileExistsError):
        write_documents(*args)


def test_token_file_index_reports_offsets_and_checksums(
    spark, tmp_path, tokenizer_path
):
    texts = make_edge_case_texts()
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    ids = [
        np.array([*token_ids, 1], "<u4")
        for token_ids in encode_with_reference_tokenizer(tokenizer_path, texts)
    ]
    expected = zip(
        range(len(ids)),
        accumulate(map(len, ids), initial=0),
        map(len, ids),
        map(zlib.crc32, ids),
    )
    assert collect_sorted_rows(queries.token_file_index(spark, str(tmp_path))) == list(
        expected
    )
