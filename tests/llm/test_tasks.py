"""Tests that Python workers release freed memory to the OS."""

import mmap
from pathlib import Path

from airledger.llm.tasks import with_memory_release


def resident_pages() -> int:
    return int(Path("/proc/self/statm").read_text().split()[1])


def test_releases_freed_memory_after_call():
    def allocate_buffers(count: int) -> tuple[int, list[bytes]]:
        buffers = [b"x" * (50_000 + i % 2) for i in range(count)]
        return resident_pages(), buffers[::100]

    peak_pages, _ = with_memory_release(allocate_buffers)(4000)
    assert peak_pages - resident_pages() > 100 * 2**20 // mmap.PAGESIZE
