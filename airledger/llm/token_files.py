"""Read and write token ids as Arrow stream files of fixed-length sequences, which a trainer can memory-map.

Documents are concatenated in ``doc_id`` order and split into sequences. Each file has this schema::

    input_ids       fixed_size_list<uint16 or uint32>   the token ids of the sequence
    attention_mask  fixed_size_list<bool>               false for the padding in a file's last sequence
    doc_ids         list<int64>                         the documents that end in this sequence
    doc_ends        list<int32>                         their exclusive end offsets within the sequence

Every batch in a file except the last has the same number of rows, so any sequence can be located in constant time. The
directory's ``manifest`` is a Parquet table with one row per file. It is written last, so a directory without it is
incomplete.
"""

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, substring

from airledger.llm.arrays import to_binary, to_lists
from airledger.llm.tasks import (
    Columns,
    select_id_and_text,
    map_partitions,
    shuffle_partitions,
    iter_text_blocks,
)
from airledger.llm.word_encoder import TextEncoder
from airledger.sources.files import Location

MANIFEST = "manifest"

_BLOCK_BYTES = 6 * 2**20
_RANGE_KEY_CHARACTERS = 64


@dataclass(frozen=True)
class TokenFileLayout:
    """Packing settings. ``end_id`` is appended to each document, and ``pad_id`` pads the last sequence of each file."""

    end_id: int
    pad_id: int = 0
    sequence_length: int = 2048
    sequences_per_batch: int = 256


def write_documents(
    documents: DataFrame, output_dir: str, encoder: TextEncoder, layout: TokenFileLayout
) -> None:
    """Tokenize the documents and write one file per ``doc_id`` range to a new directory accessible to all executors.

    A null or empty text produces only the end id, and a long text spans as many sequences as it needs. Rows with a null
    id sort first, and rows with duplicate ids are all written, ordered by text. Empty input produces an empty manifest.
    Each task writes to a hidden temporary file and renames it on completion, so tasks are safe to retry. Other columns
    are ignored, regardless of their names.
    """
    spark = documents.sparkSession
    target = Location(spark, output_dir)
    if target.exists():
        raise FileExistsError(output_dir)
    target.ensure_folder()
    # A prefix sorts consistently with the full text, so rows with the same or a null id can be split across partitions.
    text_prefix = substring("text", 1, _RANGE_KEY_CHARACTERS)
    partitioned_df = select_id_and_text(documents).repartitionByRange(
        shuffle_partitions(spark), "doc_id", text_prefix
    )
    write_partition = partial(
        _write_file, target.uri, spark.sparkContext.broadcast(encoder), layout
    )
    sorted_df = partitioned_df.sortWithinPartitions("doc_id", "text")
    manifest_df = map_partitions(
        sorted_df, write_partition, "file string, sequences long, ids long"
    )
    manifest_df.withColumn(
        "start", expr("sum(ids) OVER (ORDER BY file) - ids")
    ).write.parquet((target / MANIFEST).path)


def read_documents(
    spark: SparkSession, input_dir: str, as_bytes: bool = False
) -> DataFrame:
    """Read one row per document: ``doc_id``, ``start`` (its global token offset) and ``ids`` (including the end id).

    With ``as_bytes``, ``ids`` is one binary value of little-endian unsigned 32-bit integers instead of an array.
    """
    source = Location(spark, input_dir)
    manifest_df = spark.read.parquet((source / MANIFEST).path).repartition(
        shuffle_partitions(spark)
    )
    schema = f"doc_id long, start long, ids {'binary' if as_bytes else 'array<int>'}"
    return map_partitions(
        manifest_df, partial(_read_files, source.uri, as_bytes), schema
    )


class TokenFile:
    """Random-access reader for the sequences in a local token file. Opening it reads only the batch headers."""

    def __init__(self, path: str) -> None:
        self.batches = list(pa.ipc.open_stream(pa.memory_map(path)))

    def __len__(self) -> int:
        return sum(map(len, self.batches))

    def __getitem__(self, index: int) -> tuple[pa.Array, pa.Array]:
        """Return the token ids and attention mask at a zero-based index, as views of the memory-mapped file."""
        if index < 0:
            raise IndexError(index)
        batch, row = divmod(index, len(self.batches[0]))
        return (
            self.batches[batch]["input_ids"][row].values,
            self.batches[batch]["attention_mask"][row].values,
        )


def _resolve_file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def _write_file(
    uri: str,
    encoder: Broadcast,
    layout: TokenFileLayout,
    rows: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    batches = _pack_sequences(
        iter_text_blocks(rows, _BLOCK_BYTES), encoder.value, layout
    )
    if (first_batch := next(batches, None)) is None:
        return
    file_system, output_dir = _resolve_file_system(uri)
    name = f"tokens-{TaskContext.get().partitionId():08d}.arrows"
    temp_path = f"{output_dir}/.draft-{uuid4().hex}"
    n_sequences = n_tokens = 0
    with file_system.open_output_stream(temp_path) as sink, pa.ipc.new_stream(
        sink, first_batch.schema
    ) as writer:
        for batch in chain([first_batch], batches):
            writer.write(batch)
            n_sequences, n_tokens = (
                n_sequences + len(batch),
                n_tokens + batch["attention_mask"].values.true_count,
            )
    file_system.move(temp_path, f"{output_dir}/{name}")
    yield [name], [n_sequences], [n_tokens]


def _pack_sequences(
    blocks: Iterable[pa.RecordBatch], encoder: TextEncoder, layout: TokenFileLayout
) -> Iterator[pa.RecordBatch]:
    """Encode the blocks and pack their token ids into full batches, carrying any remainder over to the next block."""
    tokens_per_batch = layout.sequence_length * layout.sequences_per_batch
    max_id = max(encoder.tokenizer.get_vocab_size() - 1, layout.end_id, layout.pad_id)
    ids = np.zeros(0, np.uint16 if max_id < 2**16 else np.uint32)
    doc_ids = pa.array([], pa.int64())
    doc_ends = np.zeros(0, np.int64)
    for block in blocks:
        encoded = encoder.encode(block["text"])
        text_ends = encoded.offsets.to_numpy()[1:]
        doc_ids = pa.concat_arrays([doc_ids, block["doc_id"]])
        doc_ends = np.append(
            doc_ends, len(ids) + np.arange(1, len(block) + 1) + text_ends
        )
        ids = np.append(
            ids,
            np.insert(
                encoded.values.to_numpy().astype(ids.dtype), text_ends, layout.end_id
            ),
        )
        while len(ids) >= tokens_per_batch:
            n_docs = np.searchsorted(doc_ends, tokens_per_batch, "right")
            yield _build_batch(
                ids[:tokens_per_batch], doc_ids[:n_docs], doc_ends[:n_docs], layout
            )
            ids = ids[tokens_per_batch:]
            doc_ids = doc_ids[n_docs:]
            doc_ends = doc_ends[n_docs:] - tokens_per_batch
    if len(ids):
        yield _build_batch(ids, doc_ids, doc_ends, layout)


def _build_batch(
    ids: np.ndarray, doc_ids: pa.Array, doc_ends: np.ndarray, layout: TokenFileLayout
) -> pa.RecordBatch:
    seq_len = layout.sequence_length
    padded = np.pad(ids, (0, -len(ids) % seq_len), constant_values=layout.pad_id)
    mask = np.pad(np.ones(len(ids), bool), (0, len(padded) - len(ids)))
    list_offsets = np.searchsorted(
        doc_ends, np.arange(0, len(padded) + 1, seq_len), "right"
    )
    return pa.record_batch(
        {
            "input_ids": pa.FixedSizeListArray.from_arrays(padded, seq_len),
            "attention_mask": pa.FixedSizeListArray.from_arrays(mask, seq_len),
            "doc_ids": to_lists(doc_ids, list_offsets),
            "doc_ends": to_lists(
                ((doc_ends - 1) % seq_len + 1).astype(np.int32), list_offsets
            ),
        }
    )


def _read_files(
    uri: str, as_bytes: bool, manifest: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    file_system, input_dir = _resolve_file_system(uri)
    for entry in chain.from_iterable(batch.to_pylist() for batch in manifest):
        start = entry["start"]
        pending_ids = np.zeros(0, "<u4")
        with file_system.open_input_stream(f"{input_dir}/{entry['file']}") as source:
            for batch in pa.ipc.open_stream(source):
                seq_len = batch["input_ids"].type.list_size
                sequence_starts = (
                    batch["doc_ends"].value_parent_indices().to_numpy() * seq_len
                )
                offsets = np.append(
                    0,
                    len(pending_ids)
                    + sequence_starts
                    + batch["doc_ends"].flatten().to_numpy(),
                )
                ids = np.append(pending_ids, batch["input_ids"].flatten().to_numpy())
                ids, pending_ids = ids[: offsets[-1]], ids[offsets[-1] :]
                ids_by_document = (
                    to_binary(ids, offsets) if as_bytes else to_lists(ids, offsets)
                )
                yield batch["doc_ids"].flatten(), start + offsets[:-1], ids_by_document
                start += offsets[-1]
