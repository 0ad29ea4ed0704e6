import numpy as np
import pyarrow as pa
import pytest

from airledger.llm import exchange
from airledger.llm.arrays import from_binary, mix64, to_binary
from airledger.llm.exchange import (
    RequestBatch,
    RequestCombiner,
    run_bucket_exchange,
    assign_buckets,
)

BLOCKS = 400


def count_senders_per_token(docs_df):
    """For each block, request token 0 and the block's doc IDs, and return the row count each token's bucket received."""

    def deduplicate_requests(tokens, buckets):
        keys, inverse_indices = np.unique_inverse(
            buckets.astype(np.int64) << 32 | tokens
        )
        request_tokens = keys & 0xFFFFFFFF
        return RequestBatch(
            keys >> 32,
            request_tokens,
            np.arange(len(keys) + 1),
            {"places": inverse_indices, "asked": request_tokens},
        )

    def build_requests(block, n_buckets):
        tokens = np.append(0, block["doc_id"].to_numpy())
        return deduplicate_requests(tokens, assign_buckets(mix64(tokens), n_buckets))

    def handle_requests(requests):
        tokens, offsets = from_binary(requests, np.int64)
        return to_binary(tokens << 32 | len(requests), offsets)

    def merge_requests(requests, buckets):
        return deduplicate_requests(from_binary(requests, np.int64)[0], buckets)

    def split_responses(responses):
        return pa.array(list(map(bytes, responses.reshape(-1, 8))))

    def build_output(state, responses):
        return state["asked"], *np.divmod(responses.view(np.int64), 2**32)

    schema = "asked long, answered long, senders long"
    return run_bucket_exchange(
        docs_df,
        build_requests,
        handle_requests,
        RequestCombiner(merge_requests, handle_requests, split_responses),
        build_output,
        schema,
    )


@pytest.mark.parametrize(
    ("max_direct_buckets", "most_senders", "reused_shuffles"),
    [(BLOCKS, BLOCKS, 1), (BLOCKS - 1, BLOCKS**0.5, 2)],
)
def test_relays_limit_fan_in_for_hot_token(
    spark,
    monkeypatch,
    many_partitions,
    max_direct_buckets,
    most_senders,
    reused_shuffles,
):
    monkeypatch.setattr(exchange, "BLOCK_BYTES", 1)
    monkeypatch.setattr(exchange, "TEXT_BYTES_PER_BUCKET", len("word"))
    monkeypatch.setattr(exchange, "MAX_DIRECT_BUCKETS", max_direct_buckets)
    result_df = count_senders_per_token(
        spark.range(1, BLOCKS + 1).selectExpr("id AS doc_id", "'word' AS text")
    )
    request_tokens, response_tokens, sender_counts = zip(*result_df.collect())
    assert request_tokens == response_tokens and sorted(request_tokens) == [
        0
    ] * BLOCKS + list(range(1, BLOCKS + 1))
    assert max(sender_counts) == most_senders

    plan = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert plan.count("ReusedExchange") == reused_shuffles
