"""Detect benchmark items in documents, even if their numbers, names and units have been changed.

Sliding windows over the document and benchmark templates are joined on their hashes. Windows that match at the same
relative offset (``shift``) form one occurrence, which counts only if its slots are filled consistently: where the item
repeats a value, the document must repeat one too. A fixed-size, single-hash Bloom filter removes nearly all clean
windows before the join, with no false negatives.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_distinct, collect_set, count, expr, flatten

from airledger.llm import templates
from airledger.llm.arrays import hash_windows
from airledger.llm.tasks import (
    Columns,
    select_id_and_text,
    run_materialized_steps,
    map_partitions,
    iter_text_blocks,
    text_key,
    with_findings,
)
from airledger.sources.scratch import materialize

FILTER_BITS_PER_WINDOW = 1024
MAX_FILTER_BITS = 2**28

_WINDOW_SCHEMA = (
    "doc_id long, text_key long, is_template boolean, hash long, place int, size int, terms int, "
    "slots array<long>, words array<long>"
)
_OCCURRENCE_KEYS = (
    "doc_id",
    "text_key",
    "item_id",
    "item_key",
    "is_template",
    "terms",
    "shift",
)


@dataclass(frozen=True)
class MatchConfig:
    """Thresholds for matching benchmark items against documents.

    A document contains an item if matching windows of ``window`` terms cover at least ``min_terms`` of the item's
    terms, or all of them. An item shorter than a window must match in full, and items with fewer than
    ``min_item_terms`` terms are ignored as too common. ``min_consistency`` is the minimum ratio of distinct slot values
    to distinct substitutions in an occurrence; it is below 1 because two numbers in an item may be equal by chance.

    Any numeric table matches a run of slots, so an occurrence needs at least half a window's worth of words: either
    within one window, or as distinct words across the whole occurrence.
    """

    window: int = 8
    min_terms: int = 13
    min_item_terms: int = 5
    min_consistency: float = 0.75


def find_contamination(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the item with the highest coverage for each input row.

    That item is described by ``item_id``, ``coverage`` (0 to 1) and ``reparameterised``, which is true if the template
    match covers more than the literal match. All three are null for a clean document. ``benchmark`` must have
    ``item_id`` and ``text``. Items are deduplicated by text; both duplicates and ties resolve to the smallest id.

    Null and empty texts match nothing, and long texts are never truncated. Rows with a duplicate or null id are
    evaluated on their own text. Empty input returns no rows, and an empty benchmark marks every document as clean.
    Other columns are ignored, regardless of name.
    """
    findings_df = with_findings(
        documents.select("doc_id", "text"),
        _compute_contamination(documents, benchmark, matching),
    )
    status_exprs = (
        "n_items IS NOT NULL AS contaminated",
        "coalesce(n_items, 0) AS n_items",
    )
    return findings_df.selectExpr(
        "doc_id", *status_exprs, "item_id", "coverage", "reparameterised"
    )


def drop_contaminated(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig = MatchConfig()
) -> DataFrame:
    """Drop the rows that ``find_contamination`` flags as contaminated, preserving all columns."""
    findings_df = _compute_contamination(documents, benchmark, matching)
    join_condition = documents["doc_id"].eqNullSafe(findings_df["doc_id"]) & (
        text_key() == findings_df["text_key"]
    )
    return documents.join(findings_df, join_condition, "left_anti")


def _compute_contamination(
    documents: DataFrame, benchmark: DataFrame, matching: MatchConfig
) -> DataFrame:
    def compute() -> DataFrame:
        distinct_items_df = benchmark.groupBy("text").agg(
            F.min("item_id").alias("doc_id")
        )
        item_windows_df = materialize(
            _windows(distinct_items_df, matching, [matching.window])
        )
        window_count, widths = item_windows_df.agg(
            count("*"), collect_set("size")
        ).first()
        candidates_df = materialize(
            _windows(
                documents,
                matching,
                widths,
                _build_bit_filter(item_windows_df, window_count),
            ).drop("words")
        )
        return _select_best_items(
            _find_occurrences(_matches(candidates_df, item_windows_df), matching),
            matching,
        )

    return run_materialized_steps(documents.sparkSession, compute)


def _build_bit_filter(item_windows_df: DataFrame, window_count: int) -> Broadcast:
    """Build and broadcast a bitmap indexed by the low bits of each window hash.

    The size is capped at 32 MB, so a very large benchmark only raises the false positive rate.
    """
    num_bits = min(FILTER_BITS_PER_WINDOW << window_count.bit_length(), MAX_FILTER_BITS)
    word_index = expr(f"(hash & {num_bits - 1}) div 64 AS word")
    set_bits = (
        item_windows_df.groupBy(word_index)
        .agg(expr("bit_or(shiftleft(1L, int(hash & 63))) AS bits"))
        .toArrow()
    )
    bitmap = np.zeros(num_bits // 64, "<i8")
    bitmap[set_bits["word"].to_numpy()] = set_bits["bits"].to_numpy()
    return item_windows_df.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _matches(candidates_df: DataFrame, item_windows_df: DataFrame) -> DataFrame:
    """Join document windows to benchmark windows with the same hash.

    Slot-only windows are joined only at shifts where a window containing words has matched. This loses no occurrences
    and avoids a join explosion between numeric tables in the corpus and lists of numbers in the benchmark.
    """
    doc_df = candidates_df.selectExpr("is_template", "hash", "struct(*) AS found")
    item_df = item_windows_df.selectExpr("is_template", "hash", "struct(*) AS item")
    word_matches_df = (
        doc_df.filter("size(found.slots) < found.size")
        .join(item_df, ["is_template", "hash"])
        .select("found", "item")
    )
    anchor_exprs = (
        "found.doc_id",
        "found.text_key",
        "item.text_key AS item_key",
        "found.place - item.place AS shift",
    )
    anchors_df = (
        word_matches_df.filter("item.is_template").selectExpr(*anchor_exprs).distinct()
    )
    expected_df = anchors_df.join(
        item_df.filter("size(item.words) = 0").select("item"),
        expr("item_key = item.text_key"),
    )
    join_condition = """doc_id <=> found.doc_id AND text_key = found.text_key
                  AND item.place + shift = found.place AND item.hash = found.hash"""
    slot_matches_df = expected_df.join(
        doc_df.filter("size(found.slots) = found.size").select("found"),
        expr(join_condition),
    )
    return word_matches_df.union(slot_matches_df.select(word_matches_df.columns))


def _find_occurrences(matches_df: DataFrame, matching: MatchConfig) -> DataFrame:
    """Return the item terms covered by each consistent occurrence. Group size is bounded by the item's window count.

    Lists of numbers can repeat values by chance, so each occurrence is also evaluated without the windows that are
    mostly slots.
    """
    windows_df = matches_df.selectExpr(
        "found.doc_id",
        "found.text_key",
        "item.doc_id AS item_id",
        "item.text_key AS item_key",
        "item.is_template",
        "item.terms",
        "found.place - item.place AS shift",
        "sequence(item.place, item.place + item.size - 1) AS covered",
        "zip_with(item.slots, found.slots, (old, new) -> named_struct('old', old, 'new', new)) AS swaps",
        "item.words",
        "2 * size(item.words) >= item.size AS is_wordy",
    )
    extent_expr = "explode(if(is_template AND is_wordy, array('whole', 'wordy'), array('whole'))) AS extent"
    agg_exprs = (
        *map(_collect_array_union, ("covered", "swaps", "words")),
        expr("bool_or(is_wordy) AS is_wordy"),
    )
    occurrences_df = (
        windows_df.selectExpr("*", extent_expr)
        .groupBy(*_OCCURRENCE_KEYS, "extent")
        .agg(*agg_exprs)
    )
    eligible_df = occurrences_df.filter(
        f"is_wordy OR 2 * size(words) >= least({matching.window}, terms)"
    )
    distinct_value_count = (
        "least(size(array_distinct(swaps.old)), size(array_distinct(swaps.new)))"
    )
    return eligible_df.filter(
        f"{distinct_value_count} >= {matching.min_consistency} * size(swaps)"
    )


def _select_best_items(occurrences_df: DataFrame, matching: MatchConfig) -> DataFrame:
    pair_keys = ("doc_id", "text_key", "item_id", "item_key")
    coverage_df = occurrences_df.groupBy(*pair_keys, "is_template", "terms").agg(
        _collect_array_union("covered")
    )
    matched_df = coverage_df.filter(
        f"size(covered) >= least({matching.min_terms}, terms)"
    )
    sort_key = "struct(-size(covered) / terms AS lack, item_id, is_template)"
    best_df = matched_df.groupBy(*pair_keys[:2]).agg(
        expr("count(DISTINCT item_key) AS n_items"), expr(f"min({sort_key}) AS best")
    )
    item_exprs = (
        "best.item_id",
        "-best.lack AS coverage",
        "best.is_template AS reparameterised",
    )
    return best_df.selectExpr("doc_id", "text_key", "n_items", *item_exprs)


def _collect_array_union(name: str):
    return array_distinct(flatten(collect_set(name))).alias(name)


def _windows(
    texts_df: DataFrame,
    matching: MatchConfig,
    widths: list[int],
    bit_filter: Broadcast | None = None,
) -> DataFrame:
    partition_fn = partial(_generate_block_windows, matching, widths, bit_filter)
    return map_partitions(
        select_id_and_text(texts_df, text_key()), partition_fn, _WINDOW_SCHEMA
    )


def _generate_block_windows(
    matching: MatchConfig,
    widths: list[int],
    bit_filter: Broadcast | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    for block in iter_text_blocks(batches):
        for is_template, sequences in zip((False, True), templates.read(block["text"])):
            for width in widths:
                text_indices, *window_columns = _filter_windows(
                    sequences, width, matching, bit_filter
                )
                keys = block["doc_id"].take(text_indices), block["text_key"].take(
                    text_indices
                )
                yield *keys, np.full(len(text_indices), is_template), *window_columns


def _filter_windows(
    sequences: templates.TermSequences,
    width: int,
    matching: MatchConfig,
    bit_filter: Broadcast | None,
) -> Columns:
    """Return the windows that pass the bit filter, skipping texts with fewer than ``min_item_terms`` terms."""
    hashes, _, starts = hash_windows(sequences.symbols(), sequences.bounds, width)
    hashes = hashes.view(np.int64)
    if bit_filter is not None:
        filter_bytes = bit_filter.value[(hashes >> 3) & (len(bit_filter.value) - 1)]
        hit_indices = np.flatnonzero(
            (filter_bytes >> (hashes.astype(np.uint8) & 7)) & 1
        )
        hashes = hashes[hit_indices]
        starts = starts[hit_indices]

    text_indices = np.searchsorted(sequences.bounds, starts, "right") - 1
    term_counts = np.diff(sequences.bounds)[text_indices]
    sizes = np.minimum(term_counts, width)
    valid_indices = np.flatnonzero(term_counts >= matching.min_item_terms)
    columns = (
        text_indices,
        hashes,
        starts - sequences.bounds[text_indices],
        sizes,
        term_counts,
    )
    return *(column[valid_indices] for column in columns), *sequences.slots_and_words(
        starts[valid_indices], sizes[valid_indices]
    )
