"""Word features for the PII tagger: word shape, trailing separator and cue word category."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airledger.llm.arrays import hash_spans, lookup_indices
from airledger.llm.crf import Lattice
from airledger.llm.text import (
    Tokens,
    character_classes,
    hash_strings,
    is_alphanumeric,
    to_utf8_bytes,
)

# English cue words that introduce PII or are part of it. All words in a category map to the same feature.
CUES = {
    "title": "mr mrs ms miss dr prof sir madam",
    "greeting": "dear hello hi regards sincerely signed",
    "name": "name named surname",
    "copula": "is was",
    "street": "street st road rd avenue ave lane drive boulevard court square",
    "home": "address lives living ship deliver",
    "call": "call phone tel telephone mobile fax",
    "at": "at",
    "dot": "dot",
    "domain": "com org net edu gov io",
    "birth": "born birth birthday dob",
    "month": "january february march april may june july august september october november december",
    "document": "ssn passport iban account",
    "secret": "token key apikey secret password passwd pwd",
}
# Word separators that each get their own class. All others share one class, and end of line has another.
GAPS = (
    " ",
    ". ",
    ", ",
    ": ",
    ".",
    "-",
    "/",
    "_",
    "@",
    ":",
    "=",
    " (",
    ") ",
    " [",
    "] ",
    " +",
    " = ",
    ' = "',
    '" ',
)
_OTHER_GAP, _LINE_END = len(GAPS), len(GAPS) + 1

# Inclusive upper bounds of the word length bins. Alphabetic words only distinguish very short and very long lengths.
_LENGTHS = (1, 2, 3, 4, 5, 7, 9, 11, 19, 31)
_LETTER_LENGTHS = (1, 2, 31)
_LOWER, _TITLE, _UPPER, _DIGITS, _MIXED, _VOID = range(6)
_SIZES = (_VOID + 1, len(_LENGTHS) + 1, len(CUES) + 1, _LINE_END + 1)
# Feature templates, as combinations of case (0), length (1), cue (2) and gap (3).
_COMBINATIONS = ((0,), (0, 1), (2,), (3,), (0, 3), (0, 2))
_FEATURE_STARTS = np.cumsum(
    [0, *(np.prod([_SIZES[dim] for dim in dims]) for dims in _COMBINATIONS)]
)
FEATURE_COUNT = int(_FEATURE_STARTS[-1])


class _HashLookup:
    """Maps strings to integer ids by hash, returning a default for unknown strings."""

    def __init__(self, mapping: dict[str, int], default: int) -> None:
        hashes = hash_strings(pa.array(list(mapping)))
        self.hashes = np.sort(hashes)
        self.numbers = np.append(
            np.array([*mapping.values()])[hashes.argsort()], default
        )

    def __call__(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> np.ndarray:
        return self.numbers[lookup_indices(self.hashes, hash_spans(data, starts, ends))]


_cue_lookup = _HashLookup(
    {
        word: cue_id
        for cue_id, words in enumerate(CUES.values(), 1)
        for word in words.split()
    },
    0,
)
_gap_lookup = _HashLookup({gap: gap_id for gap_id, gap in enumerate(GAPS)}, _OTHER_GAP)
_LENGTH_CLASSES = np.stack(
    [
        np.searchsorted(limits, range(_LENGTHS[-1] + 2))
        for limits in (_LETTER_LENGTHS, _LENGTHS)
    ]
)


@dataclass(frozen=True)
class WordShapes:
    """A tokenized batch of texts, with line offsets in words and a CRF lattice holding one sequence per line."""

    words: Tokens
    text_bounds: np.ndarray
    line_bounds: np.ndarray
    lattice: Lattice


def extract_word_shapes(texts: pa.Array) -> WordShapes:
    data, text_bounds = to_utf8_bytes(texts)
    classes = character_classes(data)
    words = Tokens.runs(data, text_bounds, is_alphanumeric(classes))
    line_bounds = np.union1d(
        words.bounds, np.searchsorted(words.starts, np.flatnonzero(data == ord("\n")))
    )

    case = _classify_casing(words, classes)
    length = _LENGTH_CLASSES[
        (case >= _DIGITS).view(np.uint8),
        np.minimum(words.ends - words.starts, _LENGTHS[-1] + 1),
    ]
    cue = _cue_lookup(to_utf8_bytes(pc.ascii_lower(texts))[0], words.starts, words.ends)
    type_ids = np.ravel_multi_index(
        (case, length, cue, _classify_gaps(words, line_bounds)), _SIZES
    )

    present = np.zeros(np.prod(_SIZES), bool)
    present[type_ids] = present[
        np.ravel_multi_index((_VOID, 0, 0, _LINE_END), _SIZES)
    ] = True
    lattice = Lattice(
        (np.cumsum(present) - 1)[type_ids],
        line_bounds,
        _encode_features(np.flatnonzero(present)),
    )
    return WordShapes(words, text_bounds, line_bounds, lattice)


def _classify_casing(words: Tokens, classes: np.ndarray) -> np.ndarray:
    case = np.full(len(words.starts), _LOWER, np.uint8)
    capitalised = np.flatnonzero(classes[words.starts] == ord("A"))
    case[capitalised] = np.where(
        classes[words.ends[capitalised] - 1] == ord("A"), _UPPER, _TITLE
    )
    digit_word_idx = (
        np.searchsorted(words.starts, np.flatnonzero(classes == ord("9")), "right") - 1
    )
    numeric, digit_counts = np.unique(digit_word_idx, return_counts=True)
    case[numeric] = np.where(
        digit_counts == words.ends[numeric] - words.starts[numeric], _DIGITS, _MIXED
    )
    return case


def _classify_gaps(words: Tokens, line_bounds: np.ndarray) -> np.ndarray:
    gap = np.full(len(words.starts), GAPS.index(" "), np.uint8)
    starts, ends = words.ends[:-1], words.starts[1:]
    non_default = np.flatnonzero(
        (ends - starts != 1) | (words.data[starts] != ord(" "))
    )
    gap[non_default] = _gap_lookup(words.data, starts[non_default], ends[non_default])
    gap[line_bounds[1:] - 1] = _LINE_END
    return gap


def _encode_features(type_ids: np.ndarray) -> np.ndarray:
    values = np.unravel_index(type_ids, _SIZES)
    columns = [
        start
        + np.ravel_multi_index(
            [values[dim] for dim in dims], [_SIZES[dim] for dim in dims]
        )
        for start, dims in zip(_FEATURE_STARTS, _COMBINATIONS)
    ]
    return np.stack(columns, axis=1)
