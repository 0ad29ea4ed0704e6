"""Corpus-wide detection of duplicate text windows using winnowing.

A window is a minimal run of lines or words that meets the length threshold. Its fingerprint is its minimum hash, so
two texts that share a window are guaranteed to share a fingerprint (Schleimer, Wilkerson and Aiken, "Winnowing: local
algorithms for document fingerprinting", 2003). Consecutive windows that select the same position form a segment.

1. Positions are joined on fingerprint. Most are unique, and exact copies of the earliest segment are marked duplicate.
2. Where segments with the same fingerprint differ, the match is extended in both directions, window by window.

Each position is compared only with the earliest occurrence, and a block sends one request per distinct fingerprint or
window. A hot key, such as a line found in a third of the corpus, therefore costs no more than any other.
"""

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from airledger.llm.arrays import (
    from_binary,
    segment_ids_from_offsets,
    segment_sums,
    concat_ranges,
    run_offsets,
    to_binary,
    to_lists,
)
from airledger.llm.exchange import (
    RequestBatch,
    RequestCombiner,
    run_bucket_exchange,
    assign_buckets,
)
from airledger.llm.tasks import Columns
from airledger.llm.text import block_slices

# A segment is ``count`` windows of a block's ``row``, starting at ``first``. ``content`` is the sum of their hashes.
_SEGMENT_DTYPE = np.dtype(
    [
        ("grain", "u1"),
        *((name, "<i4") for name in ("row", "first", "count", "start", "end")),
        ("content", "<u8"),
    ]
)
# An occurrence records a key's earliest known location. ``divided`` flags keys seen with differing content.
_LOCATION_FIELDS = ["doc_id", "text_key", "first"]
_OCCURRENCE_DTYPE = np.dtype(
    [
        ("key", "<u8"),
        ("content", "<u8"),
        *zip(_LOCATION_FIELDS, ("<i8", "<i8", "<i4")),
        ("divided", "?"),
    ]
)

BlockState = dict[str, pa.Array]


class Windows(NamedTuple):
    """The ordered windows of a batch of texts, stored as ragged arrays with offsets ``bounds``.

    Each window spans lines or words ``[start, end)`` of its text. ``selected`` holds its index into ``fingerprints``.
    """

    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    selected: np.ndarray
    fingerprints: np.ndarray


class Granularity(NamedTuple):
    """A windowing strategy. Duplicates within the same document id count only if ``within_id`` is set."""

    windows: Callable[[pa.Array], Windows]
    within_id: bool


def later_spans(rows: DataFrame, grains: Mapping[str, Granularity]) -> DataFrame:
    """Return one row per ``doc_id`` and ``text_key`` that has duplicates, with their spans at each granularity."""
    granularities = list(grains.values())
    schema = "doc_id long, text_key long" + "".join(
        f", {name} array<struct<start int, end int>>" for name in grains
    )
    combiner = RequestCombiner(
        _merge_occurrence_requests, _respond_with_earliest, _split_occurrence_responses
    )
    winnow, extend, collect_spans = (
        partial(step, granularities)
        for step in (_winnow, _build_window_requests, _collect_duplicate_spans)
    )
    return run_bucket_exchange(
        rows,
        winnow,
        _respond_with_earliest,
        combiner,
        collect_spans,
        schema,
        follow_up=extend,
    ).distinct()


def _winnow(
    grains: Sequence[Granularity], block: pa.RecordBatch, buckets: int
) -> RequestBatch:
    """Fingerprint a block and build requests for the earliest segment with each fingerprint."""
    segments, fingerprints = [], []
    for chunk in block_slices(block["text"]):
        rows = np.arange(chunk.start, chunk.stop)
        for grain_id, grain in enumerate(grains):
            windows = grain.windows(block["text"][chunk])
            runs = run_offsets(windows.selected)
            segments.append(
                _build_segments(
                    grain_id,
                    rows,
                    windows,
                    runs[:-1],
                    runs[1:],
                    segment_sums(windows.hashes, runs),
                )
            )
            fingerprints.append(windows.fingerprints[windows.selected[runs[:-1]]])
    state = {name: block[name] for name in ("doc_id", "text_key", "text")}
    return _build_requests(
        grains, np.concatenate(segments), np.concatenate(fingerprints), state, buckets
    )


def _build_window_requests(
    grains: Sequence[Granularity], aside: BlockState, answers: np.ndarray, buckets: int
) -> RequestBatch:
    """Build requests for the earliest occurrence of each window in the unresolved segments."""
    duplicates, unresolved = _classify_segments(grains, aside, answers)
    window_segments = [unresolved[:0]]
    for grain_id, grain in enumerate(grains):
        segments = unresolved[unresolved["grain"] == grain_id]
        rows, text_idx = np.unique_inverse(segments["row"])
        texts = aside["text"].take(rows)
        for chunk in block_slices(texts):
            windows = grain.windows(texts[chunk])
            in_chunk = slice(*text_idx.searchsorted([chunk.start, chunk.stop]))
            starts = concat_ranges(
                windows.bounds[text_idx[in_chunk] - chunk.start]
                + segments["first"][in_chunk],
                segments["count"][in_chunk],
            )
            window_segments.append(
                _build_segments(
                    grain_id,
                    rows[chunk],
                    windows,
                    starts,
                    starts + 1,
                    windows.hashes[starts],
                )
            )
    window_segments = np.concatenate(window_segments)
    state = {
        "doc_id": aside["doc_id"],
        "text_key": aside["text_key"],
        "settled": duplicates.view(np.uint8),
    }
    return _build_requests(
        grains, window_segments, window_segments["content"], state, buckets
    )


def _collect_duplicate_spans(
    grains: Sequence[Granularity], aside: BlockState, answers: np.ndarray
) -> Columns:
    duplicates = np.append(
        aside["settled"].to_numpy().view(_SEGMENT_DTYPE),
        _classify_segments(grains, aside, answers)[0],
    )
    rows = np.unique(duplicates["row"])
    spans = (
        _merge_spans(duplicates[duplicates["grain"] == grain_id], rows)
        for grain_id in range(len(grains))
    )
    return aside["doc_id"].take(rows), aside["text_key"].take(rows), *spans


def _merge_spans(segments: np.ndarray, rows: np.ndarray) -> pa.Array:
    """Return each row's spans, merging those that overlap or are adjacent."""
    starts, ends = (
        np.sort(segments["row"].astype(np.int64) << 32 | segments[name])
        for name in ("start", "end")
    )
    is_boundary = np.ones(len(starts) + 1, bool)
    is_boundary[1:-1] = starts[1:] > ends[:-1]
    starts = starts[is_boundary[:-1]]
    ends = ends[is_boundary[1:]]
    spans = pa.StructArray.from_arrays(
        [starts.astype(np.int32), ends.astype(np.int32)], ["start", "end"]
    )
    return to_lists(spans, np.append(np.searchsorted(starts >> 32, rows), len(starts)))


def _build_segments(
    grain_id: int,
    rows: np.ndarray,
    windows: Windows,
    starts: np.ndarray,
    stops: np.ndarray,
    content_hashes: np.ndarray,
) -> np.ndarray:
    text_idx = np.searchsorted(windows.bounds, starts, "right") - 1
    spans = windows.starts[starts], windows.ends[stops - 1]
    return _to_structured_array(
        _SEGMENT_DTYPE,
        grain_id,
        rows[text_idx],
        starts - windows.bounds[text_idx],
        stops - starts,
        *spans,
        content_hashes,
    )


def _build_occurrences(
    grains: Sequence[Granularity],
    segments: np.ndarray,
    keys: np.ndarray,
    aside: BlockState,
) -> np.ndarray:
    doc_ids, text_keys = (
        aside[name].to_numpy()[segments["row"]] for name in ("doc_id", "text_key")
    )
    within_id = np.array([grain.within_id for grain in grains])[segments["grain"]]
    locations = doc_ids, text_keys * within_id, segments["first"] * within_id
    return _to_structured_array(
        _OCCURRENCE_DTYPE, keys, segments["content"], *locations, False
    )


def _to_structured_array(dtype: np.dtype, *fields: np.ndarray | int) -> np.ndarray:
    return np.rec.fromarrays(np.broadcast_arrays(*fields), dtype=dtype).view(
        dtype, np.ndarray
    )


def _build_requests(
    grains: Sequence[Granularity],
    segments: np.ndarray,
    keys: np.ndarray,
    aside: BlockState,
    buckets: int,
):
    requests = _deduplicate_by_key(
        _build_occurrences(grains, segments, keys, aside), assign_buckets(keys, buckets)
    )
    return requests._replace(
        aside={**aside, **requests.aside, "stretches": segments.view(np.uint8)}
    )


def _classify_segments(
    grains: Sequence[Granularity], aside: BlockState, answers: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the exact duplicates of earlier segments, and the unresolved segments that may partially match another."""
    segments = aside["stretches"].to_numpy().view(_SEGMENT_DTYPE)
    earliest = answers.view(_OCCURRENCE_DTYPE).take(aside["places"].to_numpy())
    local = _build_occurrences(grains, segments, earliest["key"], aside)
    is_duplicate = (local["content"] == earliest["content"]) & (
        local[_LOCATION_FIELDS] != earliest[_LOCATION_FIELDS]
    )
    return segments.compress(is_duplicate), segments.compress(
        earliest["divided"] & ~is_duplicate
    )


def _deduplicate_by_key(occurrences: np.ndarray, buckets: np.ndarray) -> RequestBatch:
    earliest, inverse = _earliest_per_key(occurrences)
    key_buckets = np.empty(len(earliest), buckets.dtype)
    key_buckets[inverse] = buckets
    order = np.argsort(key_buckets, kind="stable")
    return RequestBatch(
        key_buckets[order],
        earliest.take(order),
        np.arange(len(order) + 1),
        {"places": _invert_permutation(order)[inverse]},
    )


def _merge_occurrence_requests(
    questions: pa.Array, buckets: np.ndarray
) -> RequestBatch:
    return _deduplicate_by_key(from_binary(questions, _OCCURRENCE_DTYPE)[0], buckets)


def _respond_with_earliest(questions: pa.Array) -> pa.Array:
    occurrences, offsets = from_binary(questions, _OCCURRENCE_DTYPE)
    earliest, inverse = _earliest_per_key(occurrences)
    # Requesters already have the keys, so zero them out to improve compression.
    earliest["key"] = 0
    return to_binary(earliest.take(inverse), offsets)


def _split_occurrence_responses(answers: np.ndarray) -> pa.Array:
    return to_binary(
        answers, np.arange(0, len(answers) + 1, _OCCURRENCE_DTYPE.itemsize)
    )


def _earliest_per_key(occurrences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the earliest occurrence per key, regardless of input order, and each input's index into that result."""
    order = np.argsort(occurrences["key"])
    occurrences = occurrences.take(order)
    runs = run_offsets(occurrences["key"])
    earliest = occurrences.take(runs[:-1])
    group_ids = segment_ids_from_offsets(runs)
    is_candidate = np.ones(len(occurrences), bool)
    for name in (*_LOCATION_FIELDS, "content"):
        values = occurrences[name]
        earliest[name] = np.minimum.reduceat(
            np.where(is_candidate, values, np.iinfo(values.dtype).max), runs[:-1]
        )
        is_candidate &= values == earliest[name][group_ids]
    earliest["divided"][
        group_ids[
            occurrences["divided"]
            | (occurrences["content"] != earliest["content"][group_ids])
        ]
    ] = True
    return earliest, group_ids[_invert_permutation(order)]


def _invert_permutation(order: np.ndarray) -> np.ndarray:
    inverse = np.empty(len(order), np.int32)
    inverse[order] = np.arange(len(order))
    return inverse
