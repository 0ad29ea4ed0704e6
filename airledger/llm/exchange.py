"""Join every token of a corpus with a table of its distinct tokens, without creating a row per token.

A block of documents sends a request for each of its distinct tokens to the bucket that owns it. Each bucket receives
and responds to all requests for its tokens. The responses are then joined with the block's saved state. The number of
buckets scales with the corpus size, so that the data held on either side stays bounded.

A token that occurs in every block is still a hot key, with one request per block. For a large corpus, requests are
therefore salted and pre-aggregated: blocks are hashed into regions, and a combiner merges the requests from one region
to one range of buckets. The region count and range size are both the square root of the bucket count, so that at
100 TB no group has more than a few thousand rows, and each row still carries many requests.
"""

from collections.abc import Callable, Mapping
from functools import partial
from math import ceil, sqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length, spark_partition_id

from airledger.llm.arrays import (
    to_contiguous,
    from_binary,
    mix64,
    run_offsets,
    to_binary,
)
from airledger.llm.tasks import (
    Columns,
    make_batch_builder,
    map_partitions,
    with_memory_release,
    iter_text_blocks,
)
from airledger.sources.scratch import materialize

BLOCK_BYTES = 6 * 2**20
TEXT_BYTES_PER_BUCKET = 16 * 2**20
MAX_DIRECT_BUCKETS = 4096

# Buckets and combiners have negative addresses. A sender addresses its saved state to itself; ``seal`` is that state's
# checksum. For a combiner, ``onward`` holds the offset of each request's bucket within the combiner's range.
_MESSAGE = "address long, sender long, seal long, body binary, onward binary"
_BLOCKS_PER_PARTITION = 2**32

ResponseFn = Callable[[pa.Array], pa.Array]
FinalizeFn = Callable[[dict[str, pa.Array], np.ndarray], Columns]


class RequestBatch(NamedTuple):
    """A block's requests as a ragged array ordered by ``buckets``, with its saved state in ``aside``."""

    buckets: np.ndarray
    values: np.ndarray
    bounds: np.ndarray
    aside: dict[str, pa.Array | np.ndarray]


class RequestCombiner(NamedTuple):
    """Callbacks for combining the requests of several blocks into one batch.

    ``merge`` takes one binary value per block and the bucket of each request. It returns the deduplicated requests,
    and saves each original request's index into them as ``places``. ``answer`` responds to merged requests, and
    ``split`` splits the response bytes into one binary value per request.
    """

    merge: Callable[[pa.Array, np.ndarray], RequestBatch]
    answer: ResponseFn
    split: Callable[[np.ndarray], pa.Array]


def assign_buckets(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) % np.uint64(buckets)).astype(
        np.min_scalar_type(buckets)
    )


def lookup_and_concat(
    table: pa.Array, places: pa.Array, bounds: np.ndarray
) -> pa.Array:
    """For each segment of the ragged array ``places``, concatenate the table's binary values at those indices."""
    data, data_offsets = from_binary(table.take(places), np.uint8)
    return to_binary(data, data_offsets[bounds])


def run_bucket_exchange(
    documents: DataFrame,
    build_requests: Callable[[pa.RecordBatch, int], RequestBatch],
    answer: ResponseFn,
    relay: RequestCombiner,
    finalize: FinalizeFn,
    schema: str,
    follow_up: (
        Callable[[dict[str, pa.Array], np.ndarray, int], RequestBatch] | None
    ) = None,
) -> DataFrame:
    """Run the request/response exchange over rows of ``doc_id`` and ``text``.

    ``build_requests`` takes a block and the number of buckets. ``answer`` takes a bucket's requests, one binary value
    per block, and returns one binary value for each. ``finalize`` takes a block's saved state and its response bytes,
    in request order. Above ``MAX_DIRECT_BUCKETS``, all requests go through the ``relay`` combiner. If given,
    ``follow_up`` builds more requests from each block's first responses, and ``finalize`` gets the second responses.

    Partitions are sorted before they are split, so a retried task produces the same blocks. Every message carries its
    block's checksum, so input that changes between attempts raises an error instead of producing incorrect rows.
    """
    text_bytes = documents.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(
        ceil(text_bytes / TEXT_BYTES_PER_BUCKET),
        documents.sparkSession.sparkContext.defaultParallelism,
    )
    regions = ceil(sqrt(buckets)) if buckets > MAX_DIRECT_BUCKETS else 1
    block_bytes = BLOCK_BYTES

    def send_requests(batches):
        for block_index, block in enumerate(iter_text_blocks(batches, block_bytes)):
            sender = block["partition"][0].as_py() * _BLOCKS_PER_PARTITION + block_index
            requests = build_requests(block, buckets)
            yield _build_messages(
                sender,
                requests._replace(
                    aside={**requests.aside, "block": np.array([sender])}
                ),
                regions,
            )

    def send_follow_up(state: dict[str, pa.Array], responses: np.ndarray) -> Columns:
        return _build_messages(
            state["block"][0].as_py(), follow_up(state, responses, buckets), regions
        )

    sorted_documents = documents.sortWithinPartitions("doc_id", "text").withColumn(
        "partition", spark_partition_id()
    )
    respond = (
        partial(_respond_via_combiners, relay, regions)
        if regions > 1
        else partial(_respond_directly, answer)
    )
    messages = map_partitions(sorted_documents, send_requests, _MESSAGE)
    if follow_up:
        messages = materialize(_round_trip(messages, respond, send_follow_up, _MESSAGE))
    return _round_trip(messages, respond, finalize, schema)


def _round_trip(
    messages: DataFrame,
    respond: Callable[[GroupedData], DataFrame],
    finalize: FinalizeFn,
    schema: str,
) -> DataFrame:
    build_batch = make_batch_builder(schema)

    def receive_responses(
        address: tuple, state_rows: pa.Table, response_rows: pa.Table
    ) -> pa.Table:
        if address[0].as_py() < 0:
            return pa.table({})
        if len(state_rows) != 1 or set(response_rows["seal"].unique()) - {
            state_rows["seal"][0]
        }:
            raise RuntimeError(
                "the documents changed while they were read; store them first"
            )
        responses, _ = from_binary(
            response_rows.sort_by([("sender", "descending")])["body"], np.uint8
        )
        return pa.table(
            build_batch(
                finalize(
                    _deserialize_arrays(state_rows["body"][0].as_buffer()), responses
                )
            )
        )

    # Both sides of the cogroup read the same shuffle unfiltered, which lets Spark reuse it.
    sent = messages.repartition("address").groupBy("address")
    return sent.cogroup(respond(sent).groupBy("address")).applyInArrow(
        with_memory_release(receive_responses), schema
    )


def _respond_directly(answer: ResponseFn, sent: GroupedData) -> DataFrame:
    return _map_by_recipient(
        sent,
        lambda messages: _build_responses(
            messages, answer(to_contiguous(messages["body"]))
        ),
    )


def _respond_via_combiners(
    relay: RequestCombiner, regions: int, sent: GroupedData
) -> DataFrame:
    """Send each combiner's merged requests to the buckets, then route the responses back to the original senders."""

    def forward_requests(messages: pa.Table) -> Columns:
        # Row order is nondeterministic, and a retried combiner must produce byte-identical state.
        messages = messages.sort_by("sender")
        combiner_id = -1 - messages["address"][0].as_py()
        relative_buckets, bounds = from_binary(messages["onward"], np.uint16)
        merged = relay.merge(
            to_contiguous(messages["body"]),
            combiner_id % regions * regions + relative_buckets.astype(np.int64),
        )
        headers = {
            name: to_contiguous(messages[name])
            for name in ("address", "sender", "seal")
        }
        return _build_messages(
            combiner_id,
            merged._replace(aside={**merged.aside, **headers, "bounds": bounds}),
        )

    def route_responses(state: dict[str, pa.Array], responses: np.ndarray) -> Columns:
        return _build_responses(
            state,
            lookup_and_concat(
                relay.split(responses), state["places"], state["bounds"].to_numpy()
            ),
        )

    return _round_trip(
        _map_by_recipient(sent, forward_requests),
        partial(_respond_directly, relay.answer),
        route_responses,
        _MESSAGE,
    )


def _map_by_recipient(
    sent: GroupedData, handler: Callable[[pa.Table], Columns]
) -> DataFrame:
    build_batch = make_batch_builder(_MESSAGE)

    def handle_group(address: tuple, messages: pa.Table) -> pa.Table:
        return (
            pa.table(build_batch(handler(messages)))
            if address[0].as_py() < 0
            else messages[:0]
        )

    return sent.applyInArrow(with_memory_release(handle_group), _MESSAGE)


def _build_messages(sender: int, requests: RequestBatch, regions: int = 1) -> Columns:
    """Build one message per bucket (per combiner if ``regions > 1``), followed by a state message to the sender."""
    recipients, relative_buckets = np.divmod(requests.buckets, regions)
    runs = run_offsets(recipients)
    region = int(mix64(np.array([sender]))[0]) % regions
    state_bytes = _serialize_arrays(requests.aside)
    return (
        np.append(
            -1 - region * regions - recipients[runs[:-1]].astype(np.int64), sender
        ),
        np.full(len(runs), sender),
        np.full(len(runs), xxhash.xxh3_64_intdigest(state_bytes) >> 1),
        pa.concat_arrays(
            [
                to_binary(requests.values, requests.bounds[runs]),
                pa.array([state_bytes], pa.binary()),
            ]
        ),
        (
            to_binary(relative_buckets.astype(np.uint16), np.append(runs, runs[-1]))
            if regions > 1
            else pa.nulls(len(runs))
        ),
    )


def _build_responses(
    headers: pa.Table | Mapping[str, pa.Array], responses: pa.Array
) -> Columns:
    return (
        headers["sender"],
        headers["address"],
        headers["seal"],
        responses,
        pa.nulls(len(responses)),
    )


def _serialize_arrays(arrays: dict[str, pa.Array | np.ndarray]) -> bytes:
    batch = pa.record_batch(
        {
            name: pa.LargeListArray.from_arrays([0, len(array)], array)
            for name, array in arrays.items()
        }
    )
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="zstd", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write(batch)
    return sink.getvalue().to_pybytes()


def _deserialize_arrays(buffer: pa.Buffer) -> dict[str, pa.Array]:
    batch = pa.ipc.open_stream(
        buffer, options=pa.ipc.IpcReadOptions(use_threads=False)
    ).read_next_batch()
    return {name: batch[name].values for name in batch.schema.names}
