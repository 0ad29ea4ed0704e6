"""Passage-level deduplication, for duplicates that start or end mid-line and so are missed by line hashes.

This applies the same winnowing at word granularity. A window is a passage with a fixed number of words, and its
fingerprint is its minimum n-gram hash.
"""

import re
from itertools import compress, pairwise
from string import whitespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, size, when
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from airledger.llm.arrays import offsets_from_sizes, hash_windows, mix64, concat_ranges
from airledger.llm.text import Tokens
from airledger.llm.winnowing import Windows

_REMOVAL_SCHEMA = "text string, removed_lines array<int>, words long"
_WORD = re.compile(r"\S+\s*", re.ASCII)


def passage_windows(width: int, texts: pa.Array) -> Windows:
    """Build all sliding windows of ``width`` words.

    The n-gram size is a third of ``width``, rounded up, so a window's first, middle and last n-grams cover it.
    """
    words = Tokens.between_spaces(texts)
    ngram_size = -(-width // 3)
    ngrams, offsets, _ = hash_windows(words.hashes(), words.bounds, ngram_size)
    counts = np.maximum(np.diff(words.bounds) - width + 1, 0)
    last = width - ngram_size
    first_idx = concat_ranges(offsets[:-1], counts)
    starts = first_idx - np.repeat(offsets[:-1], counts)
    hashes = mix64(
        mix64(mix64(ngrams[first_idx]) + ngrams[first_idx + last // 2])
        + ngrams[first_idx + last]
    )
    selected = _sliding_argmin(ngrams, last + 1)[first_idx]
    return Windows(
        offsets_from_sizes(counts), starts, starts + width, hashes, selected, ngrams
    )


def remove_passages(text: Column, removed_lines: Column, spans: Column) -> Column:
    """Remove the word ``spans`` from ``text``, preserving line numbers and skipping lines in ``removed_lines``.

    Returns a struct of the remaining ``text``, ``removed_lines`` extended with any newly emptied lines, and the number
    of ``words`` removed. The result is null if there are no spans.
    """
    arrow_type = to_arrow_type(StructType.fromDDL(_REMOVAL_SCHEMA))

    def remove_batch_spans(
        texts: pa.Array, lines: pa.Array, starts: pa.Array, ends: pa.Array
    ) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in (texts, lines, starts, ends)))
        return pa.array(
            [_remove_spans(*row) if row[0] else None for row in rows], arrow_type
        )

    return arrow_udf(remove_batch_spans, _REMOVAL_SCHEMA)(
        when(size(spans) > 0, text), removed_lines, spans["start"], spans["end"]
    )


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the minimum of the ``width`` hashes starting at each position, comparing the top 32 bits."""
    packed = hashes >> np.uint64(32) << np.uint64(32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    current_width = 1
    while step := min(current_width, width - current_width):
        packed[:-step] = np.minimum(packed[:-step], packed[step:])
        current_width += step
    return packed.astype(np.uint32)


def _remove_spans(
    text: str, removed_lines: list[int], starts: list[int], ends: list[int]
) -> tuple[str, list[int], int]:
    lines = text.split("\n")
    if len(removed_lines) == len(lines):
        return "\n" * (len(lines) - 1), removed_lines, 0
    offsets = offsets_from_sizes(
        [len(line.encode().split()) for line in lines]
    ).tolist()
    keep_mask = [True] * offsets[-1]
    for start, end in zip(starts, ends):
        keep_mask[start:end] = [False] * (end - start)

    removed = set(removed_lines)
    removed_word_count = 0
    for line_idx, (line_start, line_end) in enumerate(pairwise(offsets)):
        if line_idx not in removed and not all(
            line_mask := keep_mask[line_start:line_end]
        ):
            removed_word_count += line_mask.count(False)
            lines[line_idx] = "".join(
                compress(_WORD.findall(lines[line_idx]), line_mask)
            ).rstrip(whitespace)
            if not any(line_mask):
                removed.add(line_idx)
    return "\n".join(lines), sorted(removed), removed_word_count
