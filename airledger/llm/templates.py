"""Parse texts into templates: lowercased words with typed slots for numbers, units and names."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from airledger.llm.arrays import (
    offsets_from_sizes,
    mix64,
    segment_sums,
    lookup_indices,
    concat_ranges,
    to_lists,
)
from airledger.llm.text import Tokens, hash_strings, hash_word_set

WORD, NUMBER, UNIT, NAME = range(4)

# English number words, units that may follow a number, and commonly capitalised words that are not names.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion
""".split()
UNIT_SYMBOLS = """
    millimeter millimetre centimeter centimetre meter metre kilometer kilometre yard mile acre hectare
    milligram gram kilogram ounce pound ton tonne milliliter millilitre liter litre cup pint quart gallon
    second minute hour day week month year degree watt volt joule calorie cent dollar euro rupee peso
""".split()
UNIT_SIGNS = """
    mm cm m km inch inches foot feet ft mi mg g kg oz lb lbs ml l s sec min h hr mph kph percent yen usd eur gbp
""".split()
SENTENCE_STARTERS = """
    a an the this that these those each every all some there i you he she it we they his her its their
    how what when where which who why if after before then and but or in on at for from of to with by as
    is are was were do does did can will find calculate compute solve suppose let given
""".split()

_NUMBER_HASHES = hash_word_set(NUMBER_WORDS)
_UNIT_HASHES = hash_word_set(
    [*UNIT_SYMBOLS, *(f"{name}s" for name in UNIT_SYMBOLS), *UNIT_SIGNS]
)
_SENTENCE_STARTER_HASHES = hash_word_set(SENTENCE_STARTERS)


@dataclass(frozen=True)
class TermSequences:
    """Terms for a batch of texts, each with its hash and its kind (a plain word or a slot type)."""

    values: np.ndarray
    kinds: np.ndarray
    bounds: np.ndarray

    def symbols(self) -> np.ndarray:
        """Return the term hashes with each slot replaced by the placeholder for its kind."""
        symbols = self.values.copy()
        slot_indices = np.flatnonzero(self.kinds)
        symbols[slot_indices] = mix64(self.kinds[slot_indices])
        return symbols

    def slots_and_words(self, starts: np.ndarray, sizes: np.ndarray) -> list[pa.Array]:
        """Return the slot hashes and the word hashes of each window as two list arrays."""
        term_indices = concat_ranges(starts, sizes)
        offsets = offsets_from_sizes(sizes)
        hashes = self.values[term_indices]
        is_slot = self.kinds[term_indices] != WORD
        return [
            to_lists(hashes[mask], offsets_from_sizes(segment_sums(mask, offsets)))
            for mask in (is_slot, ~is_slot)
        ]


def read(texts: pa.Array) -> tuple[TermSequences, TermSequences]:
    """Parse the texts into literal and templated term sequences.

    Both ignore punctuation. The literal form also matches copies with changed casing, where names cannot be detected.
    """
    tokens = Tokens.alphanumeric(texts)
    token_strings = tokens.strings()
    hashes = hash_strings(pc.utf8_lower(token_strings))
    kinds = np.zeros(len(hashes), np.uint8)
    literal = TermSequences(hashes, kinds.copy(), tokens.bounds)

    capitalised = np.flatnonzero(
        pc.utf8_is_title(token_strings).to_numpy(zero_copy_only=False)
    )
    kinds[
        capitalised[lookup_indices(_SENTENCE_STARTER_HASHES, hashes[capitalised]) < 0]
    ] = NAME
    kinds[
        (tokens.data[tokens.starts] - np.uint8(ord("0")) < 10)
        | (lookup_indices(_NUMBER_HASHES, hashes) >= 0)
    ] = NUMBER
    after_number = np.setdiff1d(np.flatnonzero(kinds == NUMBER) + 1, tokens.bounds)
    kinds[after_number[lookup_indices(_UNIT_HASHES, hashes[after_number]) >= 0]] = UNIT
    return literal, _merge_adjacent_slots(tokens, hashes, kinds)


def _merge_adjacent_slots(
    tokens: Tokens, hashes: np.ndarray, kinds: np.ndarray
) -> TermSequences:
    """Merge slots of the same kind that are one character apart, e.g. ``1,200.50``, ``twenty-five`` or ``Mary Ann``."""
    to_merge = np.flatnonzero(kinds[1:]) + 1
    to_merge = to_merge[
        (kinds[to_merge] == kinds[to_merge - 1])
        & (tokens.starts[to_merge] == tokens.ends[to_merge - 1] + 1)
    ]
    to_merge = np.setdiff1d(to_merge, tokens.bounds)
    merged = np.delete(hashes, to_merge)
    np.add.at(merged, to_merge - np.arange(len(to_merge)) - 1, mix64(hashes[to_merge]))
    return TermSequences(
        merged,
        np.delete(kinds, to_merge),
        tokens.bounds - np.searchsorted(to_merge, tokens.bounds),
    )
