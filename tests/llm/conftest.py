import pytest

from airledger.llm import exchange


@pytest.fixture(params=[1, 2], ids=["direct", "relayed"])
def small_blocks(monkeypatch, request) -> int:
    """Split even a small corpus into many blocks and buckets. Return the exchange hop count: 1 direct, 2 relayed."""
    monkeypatch.setattr(exchange, "BLOCK_BYTES", 8_000)
    monkeypatch.setattr(exchange, "TEXT_BYTES_PER_BUCKET", 20_000)
    if request.param == 2:
        monkeypatch.setattr(exchange, "MAX_DIRECT_BUCKETS", 1)
    return request.param
