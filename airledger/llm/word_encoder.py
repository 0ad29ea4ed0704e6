"""Encode texts as token ids using a tokenizer file from the ``tokenizers`` library."""

from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from airledger.llm.arrays import to_lists
from airledger.llm.text import Tokens

MAX_CACHE_BYTES = 48 * 2**20

_WORDS_PER_CALL = 256
_SEPARATOR = "^"


class TextEncoder:
    """Encodes whole texts without special tokens. Works with any tokenizer."""

    def __init__(self, tokenizer_path: str) -> None:
        self.definition = Path(tokenizer_path).read_text(encoding="utf-8")

    @cached_property
    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self.definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text, or an empty list for a null."""
        return self._one_by_one(texts.fill_null("").to_pylist())

    def _one_by_one(self, texts: list[str]) -> pa.ListArray:
        ids = [
            self.tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        return pa.array(ids, pa.list_(pa.int32()))


class WordEncoder(TextEncoder):
    """Caches token ids per word to produce the same output as ``TextEncoder`` several times faster.

    Requires a tokenizer that discards whitespace and encodes each word independently. The cache is cleared when it
    exceeds ``MAX_CACHE_BYTES``.
    """

    def __init__(self, tokenizer_path: str) -> None:
        super().__init__(tokenizer_path)
        self._forget()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > MAX_CACHE_BYTES:
            self._forget()
        words = Tokens.between_spaces(texts)
        encoded = words.strings().dictionary_encode()
        cache_idx = self._rows_of(encoded.dictionary)
        ids_per_word = self._ids.take(cache_idx).take(encoded.indices)
        return to_lists(
            ids_per_word.values, ids_per_word.offsets.to_numpy()[words.bounds]
        )

    def _forget(self) -> None:
        self._words, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _rows_of(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each word, encoding and caching any misses. ``words`` must be distinct."""
        input_idx = pc.index_in(self._words, value_set=words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[input_idx[input_idx >= 0]] = np.flatnonzero(input_idx >= 0)
        misses = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(misses))
        batches = (
            misses.slice(start, _WORDS_PER_CALL).to_pylist()
            for start in range(0, len(misses), _WORDS_PER_CALL)
        )
        self._ids = pa.concat_arrays([self._ids, *map(self._in_one_call, batches)])
        self._words = pa.concat_arrays([self._words, misses])
        return cache_idx

    @cached_property
    def _separator_id(self) -> int:
        bare_ids, spaced_ids = self._one_by_one(
            [_SEPARATOR, f" {_SEPARATOR} \t\n\v\f\r{_SEPARATOR} "]
        ).to_pylist()
        if len(bare_ids) != 1 or spaced_ids != 2 * bare_ids:
            raise ValueError(
                "this tokenizer does not drop white space; use TextEncoder"
            )
        return bare_ids[0]

    def _in_one_call(self, words: list[str]) -> pa.ListArray:
        """Encode the words as one separator-delimited text, or individually if any contains the separator token."""
        ids = self._one_by_one([f" {_SEPARATOR} ".join([*words, ""])]).values.to_numpy()
        ends = np.flatnonzero(ids == self._separator_id)
        if len(ends) != len(words):
            return self._one_by_one(words)
        return to_lists(np.delete(ids, ends), np.append(0, ends - np.arange(len(ends))))
