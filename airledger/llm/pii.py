"""Detect and mask personally identifiable information (PII).

Regexes with validators detect fixed-format PII. A conditional random field (CRF) over word shapes adds the kinds that
can only be recognized from context: names, street addresses, birth dates, document numbers, secrets, local phone
numbers and spelled-out email addresses.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from airledger.llm import crf, pii_patterns
from airledger.llm.arrays import to_contiguous, segment_ids_from_offsets, run_offsets
from airledger.llm.tasks import Columns, select_id_and_text, map_blocks, sanitize_utf8
from airledger.llm.word_shapes import FEATURE_COUNT, WordShapes, extract_word_shapes

# Tag 0 marks non-PII words. Card numbers and IP addresses rely on validators, which word shapes cannot replicate.
TAGS = (None, "email", "phone", "name", "address", "birth_date", "id_number", "secret")
KINDS = tuple(dict.fromkeys([*pii_patterns.KINDS, *TAGS[1:]]))

_BLOCK_BYTES = 2 * 2**20

Span = tuple[str, int, int, bool]


def fit(examples: DataFrame, max_examples: int = 5_000, ridge: float = 0.1) -> crf.Crf:
    """Train a tagger on up to ``max_examples`` short rows of ``text`` and ``spans`` (``kind``, ``start``, ``end``).

    Null spans mean the text has no PII, and kinds not in ``TAGS`` are treated as non-PII. A tagger trained on no
    examples detects nothing.
    """
    sample = (
        examples.select(sanitize_utf8(), "spans")
        .orderBy(xxhash64("text"), "spans")
        .limit(max_examples)
        .toArrow()
    )
    shapes = extract_word_shapes(to_contiguous(sample["text"]))
    offsets = shapes.words.bounds
    word_starts = _to_code_point_offsets(
        shapes, segment_ids_from_offsets(offsets), shapes.words.starts
    )
    tags = np.zeros(len(word_starts), np.int64)
    for doc_start, doc_end, spans in zip(
        offsets, offsets[1:], sample["spans"].to_pylist()
    ):
        for span in spans or ():
            if span and None not in span.values() and span["kind"] in TAGS:
                start, end = doc_start + np.searchsorted(
                    word_starts[doc_start:doc_end], [span["start"], span["end"]]
                )
                tags[start:end] = TAGS.index(span["kind"])
    return crf.train(shapes.lattice, tags, FEATURE_COUNT, len(TAGS), ridge)


def find_personal_data(documents: DataFrame, tagger: crf.Crf) -> DataFrame:
    """Return each input row's ``doc_id`` and the PII ``spans`` in its full text, sorted by start, then ``KINDS`` order.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``by_pattern`` flag for regex
    matches. Regex matches of different kinds may overlap; tagger spans are added only if they overlap no regex match.
    Null or empty texts have no spans. Ids may be duplicated or null, and empty input returns no rows. Other columns
    are ignored, regardless of name.
    """

    def scan_block(block: pa.RecordBatch) -> Columns:
        return block["doc_id"], _find_spans(tagger, block["text"])

    schema = "doc_id long, spans array<struct<kind string, start int, end int, by_pattern boolean>>"
    return map_blocks(select_id_and_text(documents), scan_block, schema, _BLOCK_BYTES)


def mask_personal_data(documents: DataFrame, tagger: crf.Crf) -> DataFrame:
    """Return ``doc_id`` and ``text`` with each PII span replaced by its kind, e.g. ``<EMAIL>``. Nulls are preserved."""
    return map_blocks(
        select_id_and_text(documents),
        partial(_mask_block, tagger),
        "doc_id long, text string",
        _BLOCK_BYTES,
    )


def _mask_block(tagger: crf.Crf, block: pa.RecordBatch) -> Columns:
    texts = block["text"].to_pylist()
    for row, spans in enumerate(_find_spans(tagger, block["text"])):
        parts, cursor = [], 0
        for kind, start, end, _ in spans:
            if start >= cursor:
                parts += [texts[row][cursor:start], f"<{kind.upper()}>"]
            cursor = max(cursor, end)
        if parts:
            texts[row] = "".join(parts) + texts[row][cursor:]
    return block["doc_id"], texts


def _find_spans(tagger: crf.Crf, texts: pa.Array) -> list[list[Span]]:
    spans_by_row = _predict_spans(tagger, texts)
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, pii_patterns.PREFILTER_PATTERN)
    ).to_pylist():
        text = texts[row].as_py()
        pattern_spans = [(*span, True) for span in pii_patterns.find_matches(text)]
        is_covered = np.zeros(len(text), bool)
        for _, start, end, _ in pattern_spans:
            is_covered[start:end] = True
        tagger_spans = [
            span
            for span in spans_by_row[row]
            if not is_covered[span[1] : span[2]].any()
        ]
        spans_by_row[row] = sorted(
            pattern_spans + tagger_spans,
            key=lambda span: (span[1], KINDS.index(span[0])),
        )
    return spans_by_row


def _predict_spans(tagger: crf.Crf, texts: pa.Array) -> list[list[Span]]:
    """Tag each text and merge consecutive words with the same PII tag on the same line into spans."""
    shapes = extract_word_shapes(texts)
    tags = tagger.decode(shapes.lattice)
    offsets = np.union1d(run_offsets(tags), shapes.line_bounds)
    pii_runs = np.flatnonzero(tags[offsets[:-1]])
    first_word = offsets[pii_runs]
    last_word = offsets[pii_runs + 1] - 1
    rows = np.searchsorted(shapes.words.bounds, first_word, "right") - 1

    data = shapes.words.data
    first_word_starts = shapes.words.starts[first_word]
    first_word_ends = shapes.words.ends[first_word]
    # Include a country code's leading plus or an area code's opening parenthesis in the span.
    is_parenthesized = (data[first_word_starts - 1] == ord("(")) & (
        data[np.minimum(first_word_ends, len(data) - 1)] == ord(")")
    )
    has_prefix = (
        (is_parenthesized | (data[first_word_starts - 1] == ord("+")))
        & (last_word > first_word)
        & (first_word_starts > shapes.text_bounds[rows])
    )
    starts, ends = _to_code_point_offsets(
        shapes,
        rows,
        np.stack([first_word_starts - has_prefix, shapes.words.ends[last_word]]),
    ).tolist()

    spans_by_row = [[] for _ in range(len(texts))]
    for row, tag, start, end in zip(
        rows.tolist(), tags[first_word].tolist(), starts, ends
    ):
        spans_by_row[row].append((TAGS[tag], start, end, False))
    return spans_by_row


def _to_code_point_offsets(
    shapes: WordShapes, rows: np.ndarray, places: np.ndarray
) -> np.ndarray:
    """Convert byte offsets within the batch to code point offsets within each text."""
    continuations = np.flatnonzero(shapes.words.data & 0xC0 == 0x80)
    text_starts = shapes.text_bounds[rows]
    return (
        places
        - text_starts
        - np.searchsorted(continuations, places)
        + np.searchsorted(continuations, text_starts)
    )
