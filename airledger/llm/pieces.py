"""SentencePiece encoding via a lookup table of distinct chunks, and decoding.

A chunk is a run of whitespace markers plus the following word. If no piece in the model spans a word and the next
marker, a text's token ids are the concatenation of its chunks' ids. Each distinct chunk in the corpus is therefore
tokenized once, and its ids are joined back to every occurrence.
"""

from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_compact, col
from sentencepiece import SentencePieceProcessor

from airledger.llm.arrays import (
    offsets_from_sizes,
    from_binary,
    hash_spans,
    to_binary,
    to_lists,
)
from airledger.llm.exchange import (
    RequestBatch,
    RequestCombiner,
    run_bucket_exchange,
    assign_buckets,
    lookup_and_concat,
)
from airledger.llm.tasks import Columns, select_id_and_text, map_partitions
from airledger.llm.text import to_utf8_bytes

MARKER = "▁"

# Sentinel for the first marker of a chunk. This byte never occurs in valid UTF-8.
_CUT = 0xFF
_CHUNKS_PER_CALL = 20_000
_PROBES = ("one two", "  one   two ", "one\ttwo\n three  ", " ", f"one{MARKER} 2")


def encode(
    documents: DataFrame, model_path: str, with_decoded: bool = False
) -> DataFrame:
    """Return ``doc_id`` and token ``ids`` for each input row, exactly matching SentencePiece without BOS or EOS ids.

    ``with_decoded`` adds ``decoded``, the text that the ids decode to. Null or empty texts have no ids. Texts are never
    truncated, rows with a duplicate or null ``doc_id`` are encoded normally, and empty input returns no rows. Raises
    ValueError if the model has pieces that cross whitespace markers. Other columns are ignored, regardless of name.
    """
    model_bytes = Path(model_path).read_bytes()
    _Model(model_bytes).require_separate_chunks()
    broadcast_model = documents.sparkSession.sparkContext.broadcast(_Model(model_bytes))

    def tokenize_chunks(questions: pa.Array) -> pa.Array:
        return broadcast_model.value.segment(questions)

    def build_output(context: dict[str, pa.Array], responses: np.ndarray) -> Columns:
        ids = broadcast_model.value.joined_by_position(context, responses)
        return [
            context["doc_id"],
            ids,
            *([broadcast_model.value.decode(ids)] if with_decoded else []),
        ]

    schema = "doc_id long, ids array<int>" + (
        ", decoded string" if with_decoded else ""
    )
    combiner = RequestCombiner(
        _merge_chunk_requests,
        tokenize_chunks,
        lambda responses: broadcast_model.value.by_chunk(responses),
    )
    return run_bucket_exchange(
        select_id_and_text(documents),
        _build_chunk_requests,
        tokenize_chunks,
        combiner,
        build_output,
        schema,
    )


def decode(encoded: DataFrame, model_path: str) -> DataFrame:
    """Decode rows of ``doc_id`` and ``ids`` into rows of ``doc_id`` and ``text``. Null token ids are ignored."""
    broadcast_model = encoded.sparkSession.sparkContext.broadcast(
        _Model(Path(model_path).read_bytes())
    )
    rows = encoded.select(
        col("doc_id").cast("long"),
        array_compact(col("ids").cast("array<int>")).alias("ids"),
    )

    def decode_partition(batches):
        return (
            (batch["doc_id"], broadcast_model.value.decode(batch["ids"]))
            for batch in batches
        )

    return map_partitions(rows, decode_partition, "doc_id long, text string")


def _build_chunk_requests(block: pa.RecordBatch, buckets: int) -> RequestBatch:
    """Build token id requests for the block's distinct chunks, recording which chunk occurs at each position."""
    data, offsets = to_utf8_bytes(pc.replace_substring(block["text"], MARKER, " "))
    is_nonempty = np.diff(offsets) > 0
    delimited = data.copy()
    delimited[1:][(data[1:] == 0x20) & (data[:-1] != 0x20)] = _CUT
    text_starts = offsets[:-1][is_nonempty]
    delimited[text_starts] = data[text_starts]
    chunks, chunk_offsets = _split_chunks(
        np.insert(delimited, text_starts, _CUT),
        offsets + offsets_from_sizes(is_nonempty),
    )

    encoded = chunks.dictionary_encode()
    chunk_indices = encoded.indices.to_numpy()
    # Frequent chunks get small indices, which compress well when split into byte planes.
    frequency_order = np.argsort(-np.bincount(chunk_indices), kind="stable")
    byte_planes = (
        np.argsort(frequency_order)
        .astype("<u4")[chunk_indices]
        .view(np.uint8)
        .reshape(-1, 4)
        .T.ravel()
    )
    dict_bytes, dict_offsets = from_binary(encoded.dictionary, np.uint8)
    bucket_ids = assign_buckets(
        hash_spans(dict_bytes, dict_offsets[:-1], dict_offsets[1:]), buckets
    )[frequency_order]
    order = np.argsort(bucket_ids, kind="stable")
    context = {
        "doc_id": block["doc_id"],
        "bounds": chunk_offsets,
        "planes": byte_planes,
        "owner": bucket_ids,
    }
    return RequestBatch(
        bucket_ids[order],
        *from_binary(encoded.dictionary.take(frequency_order[order]), np.uint8),
        context,
    )


def _merge_chunk_requests(questions: pa.Array, buckets: np.ndarray) -> RequestBatch:
    chunks, _ = _split_chunks(*from_binary(questions, np.uint8))
    encoded = chunks.dictionary_encode()
    bucket_ids = np.empty(len(encoded.dictionary), np.int64)
    bucket_ids[encoded.indices.to_numpy()] = buckets
    order = np.argsort(bucket_ids, kind="stable")
    inverse_indices = np.argsort(order).astype(np.int32)[encoded.indices.to_numpy()]
    return RequestBatch(
        bucket_ids[order],
        *from_binary(encoded.dictionary.take(order), np.uint8),
        {"places": inverse_indices},
    )


def _split_chunks(
    delimited: np.ndarray, offsets: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    starts = np.flatnonzero(delimited == _CUT)
    return to_binary(delimited, np.append(starts, len(delimited))), np.searchsorted(
        starts, offsets
    )


class _Model:
    """A serialized SentencePiece model. In the chunk table, each chunk's ids end with an out-of-range sentinel id."""

    def __init__(self, content: bytes) -> None:
        self.content = content

    @cached_property
    def processor(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self.content)

    @cached_property
    def closing(self) -> np.unsignedinteger:
        vocab_size = self.processor.get_piece_size()
        return np.min_scalar_type(vocab_size).type(vocab_size)

    def require_separate_chunks(self) -> None:
        pieces = self.processor.id_to_piece(list(range(self.closing)))
        if any(MARKER in piece.lstrip(MARKER) for piece in pieces):
            raise ValueError("the model has pieces that cross whitespace markers")
        requests = _build_chunk_requests(
            pa.record_batch({"doc_id": range(len(_PROBES)), "text": _PROBES}), buckets=1
        )
        responses, _ = from_binary(
            self.segment(pa.array([requests.values.tobytes()])), np.uint8
        )
        actual_ids = self.joined_by_position(
            {name: pa.array(values) for name, values in requests.aside.items()},
            responses,
        )
        if actual_ids.to_pylist() != [
            self.processor.encode(probe) for probe in _PROBES
        ]:
            raise ValueError("the model does not mark the start of every word")

    def segment(self, questions: pa.Array) -> pa.Array:
        """Build one bucket of the chunk table, and look up every block's chunks in it."""
        chunks, offsets = _split_chunks(*from_binary(questions, np.uint8))
        encoded = chunks.dictionary_encode()
        batch_starts = range(0, len(encoded.dictionary), _CHUNKS_PER_CALL)
        table = pa.concat_arrays(
            [
                self._ids_of(encoded.dictionary.slice(start, _CHUNKS_PER_CALL))
                for start in batch_starts
            ]
        )
        return lookup_and_concat(table, encoded.indices, offsets)

    def by_chunk(self, responses: np.ndarray) -> pa.Array:
        terminated_ids = responses.view(self.closing.dtype)
        return to_binary(
            terminated_ids,
            np.append(0, np.flatnonzero(terminated_ids == self.closing) + 1),
        )

    def _ids_of(self, chunks: pa.Array) -> pa.Array:
        # SentencePiece adds the leading marker back itself, except for empty input.
        words = pc.binary_replace_slice(chunks, 0, 1, b"").cast(pa.string()).to_pylist()
        marker_ids = self.processor.encode("a ")[len(self.processor.encode("a")) :]
        ids_by_chunk = [
            ids if word else marker_ids
            for word, ids in zip(words, self.processor.encode(words, num_threads=1))
        ]
        offsets = offsets_from_sizes(np.fromiter(map(len, ids_by_chunk), np.int64))
        ids = np.fromiter(chain.from_iterable(ids_by_chunk), self.closing.dtype)
        return to_binary(
            np.insert(ids, offsets[1:], self.closing), offsets + np.arange(len(offsets))
        )

    def joined_by_position(
        self, context: dict[str, pa.Array], responses: np.ndarray
    ) -> pa.Array:
        terminated_ids = responses.view(self.closing.dtype)
        ends = np.flatnonzero(terminated_ids == self.closing)
        table = to_lists(
            terminated_ids[terminated_ids != self.closing].astype(np.int32),
            np.append(0, ends - np.arange(len(ends))),
        )
        chunk_to_row = np.argsort(
            np.argsort(context["owner"].to_numpy(), kind="stable")
        )
        chunk_indices = (
            np.ascontiguousarray(context["planes"].to_numpy().reshape(4, -1).T)
            .view("<u4")
            .ravel()
        )
        joined = table.take(chunk_to_row[chunk_indices])
        return to_lists(
            joined.values, joined.offsets.to_numpy()[context["bounds"].to_numpy()]
        )

    def decode(self, ids: pa.Array) -> list[str]:
        values = ids.flatten().to_numpy()
        offsets = offsets_from_sizes(
            ids.value_lengths().fill_null(0).to_numpy()
        ).tolist()
        spans = zip(offsets[:-1], offsets[1:])
        return [
            self.processor.decode(values[start:end]) if end > start else ""
            for start, end in spans
        ]
