import re
import unicodedata
from itertools import groupby

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from airledger.llm.arrays import (
    distinct_per_segment,
    from_binary,
    hash_windows,
    lookup_indices,
    to_binary,
)
from airledger.llm.text import Tokens, block_slices, hash_strings

FAST_SETTINGS = settings(
    deadline=None, database=None, derandomize=True, max_examples=60
)
TEXTS = st.lists(
    st.none() | st.text("ab É9٣.\n\t\0漢🙂\u00a0", max_size=25), max_size=6
)


def split_at_offsets(values, offsets) -> list[list]:
    return [list(values[start:end]) for start, end in zip(offsets, offsets[1:])]


def make_sliced_array(texts: list[str | None]) -> pa.Array:
    return pa.array(["before", *texts, "after"])[1:-1]


@FAST_SETTINGS
@given(TEXTS)
def test_tokens_match_python_reference(texts):
    def is_word_character(character: str) -> bool:
        return unicodedata.category(character).startswith(("L", "M", "Nd"))

    whitespace_tokens = Tokens.between_spaces(make_sliced_array(texts))
    word_tokens = Tokens.alphanumeric(make_sliced_array(texts))
    expected_tokens = [re.findall(r"[^ \t-\r]+", text or "") for text in texts]
    assert (
        split_at_offsets(
            whitespace_tokens.strings().to_pylist(), whitespace_tokens.bounds
        )
        == expected_tokens
    )
    expected_words = [
        [
            "".join(run)
            for is_word, run in groupby(text or "", is_word_character)
            if is_word
        ]
        for text in texts
    ]
    assert (
        split_at_offsets(word_tokens.strings().to_pylist(), word_tokens.bounds)
        == expected_words
    )


@FAST_SETTINGS
@given(TEXTS, st.integers(1, 5))
def test_window_hashes_match_iff_tokens_match(texts, width):
    tokens = Tokens.between_spaces(make_sliced_array(texts))
    hashes, offsets, _ = hash_windows(tokens.hashes(), tokens.bounds, width)
    windows_by_text = [
        [
            tuple(words[start : start + width])
            for start in range(max(len(words) - width + 1, bool(words)))
        ]
        for words in split_at_offsets(tokens.strings().to_pylist(), tokens.bounds)
    ]
    windows = sum(windows_by_text, [])
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )
    assert np.diff(distinct_per_segment(hashes, offsets)[1]).tolist() == [
        len(set(text_windows)) for text_windows in windows_by_text
    ]


def test_hash_depends_on_length_and_every_byte():
    words = ["\0" * size for size in range(40)] + [
        "a" * index + "b" + "a" * (39 - index) for index in range(40)
    ]
    assert len(set(hash_strings(pa.array(words)))) == len(words)


def test_lookup_indices_finds_only_known_hashes():
    hashes = hash_strings(pa.array([str(number) for number in range(5000)]))
    known_hashes = np.sort(hashes[:2000])
    indices = lookup_indices(known_hashes, hashes)
    assert (known_hashes[indices[:2000]] == hashes[:2000]).all() and (
        indices[2000:] == -1
    ).all()
    assert (lookup_indices(known_hashes[:0], hashes) == -1).all()


def test_ragged_array_binary_round_trip_supports_slicing():
    packed = to_binary(np.arange(6, dtype=np.uint16), np.array([0, 2, 2, 5, 6]))
    assert split_at_offsets(*from_binary(packed[1:3], np.uint16)) == [[], [2, 3, 4]]


def test_blocks_cover_all_rows_and_isolate_oversized_text():
    texts = pa.array(["a" * 100] * 20 + ["b" * 5000, None, ""])
    blocks = [range(len(texts))[row_slice] for row_slice in block_slices(texts, 1000)]
    assert [row for block in blocks for row in block] == list(range(23))
    assert range(20, 21) in blocks and max(map(len, blocks)) <= 7
