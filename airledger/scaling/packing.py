"""Reduce shuffle size for text data by packing rows into compressed blocks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def repartition_packed(df: DataFrame, num_partitions: int, *keys: str) -> DataFrame:
    """Repartition by ``keys`` using compressed blocks. Rows are unchanged, but their order is not preserved.

    Within each Arrow batch, rows with the same key are shuffled as one zstd block. For JSON lines this is about half
    the size produced by Spark's shuffle codec, which cannot be changed in a running session. It only helps when
    many consecutive rows share a key.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
        for batch in batches:
            indexed_keys = pa.table(batch.select(keys)).append_column(
                "_place", pa.array(np.arange(len(batch)))
            )
            groups = indexed_keys.group_by(list(keys), use_threads=False).aggregate(
                [("_place", "list")]
            )
            blocks = []
            for row_indices in groups["_place_list"]:
                sink = pa.BufferOutputStream()
                with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
                    writer.write_batch(batch.take(row_indices.values))
                blocks.append(sink.getvalue().to_pybytes())
            yield from groups.select(keys).append_column(
                "_block", pa.array(blocks, pa.binary())
            ).to_batches()

    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["_block"]:
                yield from pa.ipc.open_stream(
                    block.as_py(), options=pa.ipc.IpcReadOptions(use_threads=False)
                )

    packed = df.mapInArrow(pack, f"{df.select(*keys).schema.toDDL()}, _block binary")
    return packed.repartition(num_partitions, *keys).mapInArrow(unpack, df.schema)
