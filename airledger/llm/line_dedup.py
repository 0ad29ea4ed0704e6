"""Deduplicate runs of lines by winnowing over line hashes.

A window is a minimal run of lines that meets the length threshold, and its fingerprint is its smallest line hash.
``winnowing`` joins positions on fingerprint and extends the matches. In the same pass, ``word_runs`` extends the
search to lines that are only partially duplicated.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, coalesce, col, expr, lit

from airledger.llm.arrays import offsets_from_sizes, mix64, segment_ids_from_offsets
from airledger.llm.tasks import (
    select_id_and_text,
    run_materialized_steps,
    text_key,
    sanitize_utf8,
    with_findings,
)
from airledger.llm.text import Tokens, hash_strings
from airledger.llm.winnowing import Granularity, Windows, later_spans
from airledger.llm.word_runs import remove_passages, passage_windows


def remove_repeated_runs(
    documents: DataFrame,
    min_lines: int = 3,
    min_words: int = 30,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove duplicate runs of lines from each row's ``text``, listing their 0-based line numbers in ``removed_lines``.

    A run qualifies if it has at least ``min_lines`` lines or ``min_words`` words. It is removed if another occurrence
    starts earlier, either in a document with a smaller id or in the same document. Lines are split on line feeds,
    trimmed and compared by 64-bit hash. Blank lines are not counted, and are removed along with the preceding line.

    If ``passage_words`` is set, that many consecutive words are also removed when they occur in a document with a
    smaller id, regardless of line breaks in either text. Lines that lose words are trimmed, lines that lose all of them
    are dropped, and the added ``n_cut_words`` column counts the words removed by this rule alone.

    Null or empty texts and rows with a null ``doc_id`` are unchanged, and texts are never truncated. Duplicate rows are
    treated as one document and get the same result; different texts with the same id are ordered by hash. Empty input
    returns no rows. Other columns pass through, unless an added column overwrites them.
    """
    if (
        min_lines < 1
        or min_words < 1
        or (passage_words is not None and passage_words < 1)
    ):
        raise ValueError("a run needs at least one line and one word")
    rows = select_id_and_text(documents, text_key()).filter("doc_id IS NOT NULL")
    granularities = {
        "lines": Granularity(
            partial(_line_windows, min_lines, min_words), within_id=True
        )
    }
    if passage_words is not None:
        granularities["words"] = Granularity(
            partial(passage_windows, passage_words), within_id=False
        )
    # Avoid a broadcast join: the spans grow with the corpus and are far larger in memory than on disk.
    spans = run_materialized_steps(
        rows.sparkSession, partial(later_spans, rows, granularities)
    ).hint("merge")
    removal_exprs = (
        "doc_id",
        "text_key",
        "flatten(transform(lines, run -> sequence(run.start, run.end - 1))) AS removed_lines",
    )
    if passage_words is None:
        annotated = with_findings(documents, spans.selectExpr(*removal_exprs))
    else:
        annotated = _without_passages(
            with_findings(
                documents, spans.selectExpr(*removal_exprs, "words AS n_cut_words")
            )
        )
    # Wrapping the lines in an array binds them to a lambda variable, so the text is split once instead of per line.
    deduped_text_expr = """transform(array(split(text, '\n')), lines -> array_join(
        transform(array_except(sequence(0, size(lines) - 1), removed_lines), line -> lines[line]), '\n'))[0]"""
    return annotated.withColumns(
        {
            "text": expr(f"if(removed_lines IS NULL, text, {deduped_text_expr})"),
            "removed_lines": coalesce("removed_lines", array()),
        }
    )


def _without_passages(annotated: DataFrame) -> DataFrame:
    # Reuse the output column for the spans and the intermediate result to avoid column name collisions.
    with_result = annotated.withColumn(
        "n_cut_words",
        remove_passages(sanitize_utf8(), col("removed_lines"), col("n_cut_words")),
    )
    updated_cols = {
        name: coalesce(f"n_cut_words.{name}", name)
        for name in ("text", "removed_lines")
    }
    return with_result.withColumns(
        {**updated_cols, "n_cut_words": coalesce("n_cut_words.words", lit(0))}
    )


def _line_windows(min_lines: int, min_words: int, texts: pa.Array) -> Windows:
    """Build windows over the non-blank lines. Each window also covers its trailing blank lines."""
    lines_by_doc = pc.split_pattern(texts.fill_null(""), "\n")
    all_lines = pc.ascii_trim_whitespace(lines_by_doc.values)
    all_offsets = lines_by_doc.offsets.to_numpy()
    word_counts = np.diff(Tokens.between_spaces(all_lines).bounds)
    nonblank_lines = np.flatnonzero(word_counts)
    hashes = hash_strings(all_lines)[nonblank_lines]
    offsets = np.searchsorted(nonblank_lines, all_offsets)
    doc_indices = segment_ids_from_offsets(offsets)
    line_numbers = nonblank_lines - all_offsets[doc_indices]
    next_line_numbers = (
        np.minimum(
            np.append(nonblank_lines, len(word_counts))[1:],
            all_offsets[doc_indices + 1],
        )
        - all_offsets[doc_indices]
    )

    starts, ends = _shortest_runs(
        word_counts[nonblank_lines],
        offsets[doc_indices],
        offsets[doc_indices + 1],
        min_lines,
        min_words,
    )
    min_hash_indices = starts
    window_hashes = mix64(hashes[starts])
    for step in range(1, min_lines):
        line_indices = np.minimum(starts + step, ends - 1)
        min_hash_indices = np.where(
            hashes[line_indices] <= hashes[min_hash_indices],
            line_indices,
            min_hash_indices,
        )
        window_hashes = np.where(
            starts + step < ends,
            mix64(window_hashes + hashes[line_indices]),
            window_hashes,
        )
    return Windows(
        starts.searchsorted(offsets),
        line_numbers[starts],
        next_line_numbers[ends - 1],
        window_hashes,
        min_hash_indices,
        hashes,
    )


def _shortest_runs(
    word_counts: np.ndarray,
    doc_starts: np.ndarray,
    doc_ends: np.ndarray,
    min_lines: int,
    min_words: int,
):
    """Return the shortest qualifying runs that start or end at each line and fit within its document."""
    line_indices = np.arange(len(word_counts))
    word_offsets = offsets_from_sizes(word_counts)
    forward_ends = np.minimum(
        line_indices + min_lines,
        np.searchsorted(word_offsets, word_offsets[:-1] + min_words),
    )
    backward_starts = np.maximum(
        line_indices + 1 - min_lines,
        word_offsets.searchsorted(word_offsets[1:] - min_words, "right") - 1,
    )
    is_valid = np.append(
        forward_ends <= doc_ends,
        (backward_starts >= doc_starts)
        & (forward_ends[backward_starts] != line_indices + 1),
    )
    # No run is strictly nested inside another, so starts and ends can be sorted independently.
    return np.sort(np.append(line_indices, backward_starts)[is_valid]), np.sort(
        np.append(forward_ends, line_indices + 1)[is_valid]
    )
