"""Tokenize batches of texts directly on their UTF-8 bytes, without creating a Python object per token."""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airledger.llm.arrays import (
    offsets_from_sizes,
    from_binary,
    hash_spans,
    run_offsets,
    to_binary,
)

# Texts are processed in blocks of about this size to bound task memory. A longer text gets its own block.
BLOCK_BYTES = 2**20
_BYTES_PER_ROW = 64


def block_slices(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[slice]:
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
        + _BYTES_PER_ROW
    )
    offsets = run_offsets(
        offsets_from_sizes(sizes)[:-1] // block_bytes, sizes > block_bytes
    ).tolist()
    return map(slice, offsets[:-1], offsets[1:])


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and their offsets. Nulls are treated as empty strings."""
    return from_binary(texts.fill_null(""), np.uint8)


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | (data - np.uint8(0x09) <= 0x0D - 0x09)


def _classify_character(character: str) -> int:
    category = unicodedata.category(character)
    if category[0] in "LM":
        return ord("A" if category in ("Lu", "Lt") else "a")
    return ord("9" if category == "Nd" else character if character.isascii() else "~")


_ASCII_CLASSES = bytes(_classify_character(chr(code)) for code in range(128)).ljust(256)


def character_classes(data: np.ndarray) -> np.ndarray:
    """Return each byte's character class: ``A``, ``a``, ``9``, the character itself for other ASCII, or else ``~``."""
    classes = np.frombuffer(bytearray(data).translate(_ASCII_CLASSES), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    codes = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), np.uint32
    )
    unique_codes = np.unique(codes)
    class_lookup = np.array(
        [_classify_character(chr(code)) for code in unique_codes.tolist()], np.uint8
    )
    classes[non_ascii] = class_lookup[np.searchsorted(unique_codes, codes)][
        np.cumsum(data[non_ascii] >= 0xC0) - 1
    ]
    return classes


def is_alphanumeric(classes: np.ndarray) -> np.ndarray:
    return (classes == ord("a")) | (classes == ord("A")) | (classes == ord("9"))


@dataclass(frozen=True)
class Tokens:
    """Token spans in ``data``. The tokens of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``."""

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def runs(
        cls, data: np.ndarray, text_offsets: np.ndarray, token_mask: np.ndarray
    ) -> Tokens:
        """Build tokens from the maximal runs of bytes in ``token_mask``, splitting at text boundaries."""
        joined = np.zeros(len(data) + 1, bool)
        joined[1:-1] = token_mask[1:] & token_mask[:-1]
        joined[text_offsets] = False
        starts = np.flatnonzero(token_mask & ~joined[:-1])
        ends = np.flatnonzero(token_mask & ~joined[1:]) + 1
        return cls(
            data, token_mask, starts, ends, np.searchsorted(starts, text_offsets)
        )

    @classmethod
    def between_spaces(cls, texts: pa.Array) -> Tokens:
        data, text_offsets = to_utf8_bytes(texts)
        return cls.runs(data, text_offsets, ~is_space(data))

    @classmethod
    def alphanumeric(cls, texts: pa.Array) -> Tokens:
        """Tokenize the texts into runs of letters and digits in any script."""
        data, text_offsets = to_utf8_bytes(texts)
        return cls.runs(data, text_offsets, is_alphanumeric(character_classes(data)))

    def hashes(self) -> np.ndarray:
        return hash_spans(self.data, self.starts, self.ends)

    def strings(self) -> pa.Array:
        return to_binary(
            self.data[self.inside], offsets_from_sizes(self.ends - self.starts)
        ).view(pa.string())


def hash_strings(strings: pa.Array) -> np.ndarray:
    data, offsets = to_utf8_bytes(strings)
    return hash_spans(data, offsets[:-1], offsets[1:])


def hash_word_set(words: Iterable[str]) -> np.ndarray:
    """Return the sorted, distinct hashes of the words, for use with ``lookup_indices``."""
    return np.unique(hash_strings(pa.array(list(words), pa.string())))
