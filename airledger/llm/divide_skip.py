"""T-occurrence search over the inverted index of one shard.

Based on Li, Lu and Lu, "Efficient merging and filtering algorithms for approximate string searches" (2008), with two
additions. Identical posting lists are stored once, weighted by the number of shingles they represent. A bitmap per set
gives an upper bound on its overlaps (Sandes, Teodoro and Melo, "Bitmap filter", 2020), so that a search can prune the
many candidates in a dense cluster that fall just below the threshold.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterator
from heapq import heapify, heappop, heappush
from math import log2

import numpy as np

from airledger.llm.arrays import (
    offsets_from_segment_ids,
    offsets_from_sizes,
    mix64,
    segment_ids_from_offsets,
    segment_sums,
    concat_ranges,
    run_offsets,
)

# The paper's cost of a binary search relative to a heap operation, which determines how many lists count as long.
PROBE_COST = 0.0085
BITMAP_BITS_PER_SHINGLE = 8


class InvertedIndex:
    """Sorted posting lists of set ids for the shingles that occur in more than one set."""

    def __init__(self, shingles: np.ndarray, bounds: np.ndarray) -> None:
        self.set_count = len(bounds) - 1
        order = np.argsort(shingles, kind="stable")
        set_ids = segment_ids_from_offsets(bounds)[order]
        runs = run_offsets(shingles[order])
        _, distinct, weights = np.unique(
            segment_sums(mix64(set_ids), runs), return_index=True, return_counts=True
        )
        lengths = np.diff(runs)[distinct]
        shortest_first = np.argsort(lengths)[np.count_nonzero(lengths == 1) :]

        self.weights = weights[shortest_first]
        self.bounds = offsets_from_sizes(lengths[shortest_first])
        self.entries = set_ids[
            concat_ranges(runs[distinct[shortest_first]], lengths[shortest_first])
        ]
        list_ids = segment_ids_from_offsets(self.bounds)
        self._keys = np.append(
            list_ids * self.set_count + self.entries, np.iinfo(np.int64).max
        )
        by_set = np.argsort(self.entries, kind="stable")
        self._lists, self._list_bounds = list_ids[by_set], offsets_from_segment_ids(
            self.entries[by_set], self.set_count
        )
        self.shared = segment_sums(self.weights[self._lists], self._list_bounds)

        self._sizes = np.diff(bounds)
        num_words = 1 + BITMAP_BITS_PER_SHINGLE * len(shingles) // (64 * self.set_count)
        word, bit = np.divmod(shingles % np.uint64(64 * num_words), np.uint64(64))
        self._bitmaps = np.zeros((self.set_count, num_words), np.uint64)
        np.bitwise_xor.at(
            self._bitmaps.ravel(),
            segment_ids_from_offsets(bounds) * num_words + word.view(np.int64),
            np.uint64(1) << bit,
        )

    def most_overlap(self, query_id: int, candidate_ids: np.ndarray) -> np.ndarray:
        """Return upper bounds on overlap. Each differing bitmap bit implies a shingle found in only one of the sets."""
        hamming_distances = np.bitwise_count(
            self._bitmaps[candidate_ids] ^ self._bitmaps[query_id]
        ).sum(axis=1, dtype=np.int64)
        return (
            self._sizes[query_id] + self._sizes[candidate_ids] - hamming_distances
        ) // 2

    def search(
        self, query_id: int, min_overlap: int, next_eligible: Callable[[int], int]
    ) -> Iterator[tuple[int, int]]:
        """Yield the id and overlap of each eligible set sharing at least ``min_overlap`` shingles with ``query_id``.

        ``next_eligible`` returns the first eligible set id at or after a given id, or ``set_count`` if there is none.
        It is called lazily, so the caller can exclude sets during iteration.
        """
        list_ids = self._lists[
            self._list_bounds[query_id] : self._list_bounds[query_id + 1]
        ]
        if not len(list_ids):
            return
        max_length = self.bounds[list_ids[-1] + 1] - self.bounds[list_ids[-1]]
        suffix_weights = np.cumsum(self.weights[list_ids[::-1]])
        split_index = len(list_ids) - np.searchsorted(
            suffix_weights, min_overlap / (PROBE_COST * log2(max_length) + 1), "right"
        )
        short_lists = list_ids[:split_index]
        long_lists = list_ids[split_index:]
        long_weights = self.weights[long_lists]
        long_keys = long_lists * self.set_count

        for candidate, overlap in self._merge_skip(
            short_lists, min_overlap - int(long_weights.sum()), next_eligible
        ):
            probe_keys = long_keys + candidate
            overlap += int(
                long_weights[
                    self._keys[np.searchsorted(self._keys, probe_keys)] == probe_keys
                ].sum()
            )
            if overlap >= min_overlap:
                yield candidate, overlap

    def _merge_skip(
        self,
        list_ids: np.ndarray,
        min_overlap: int,
        next_eligible: Callable[[int], int],
    ) -> Iterator[tuple[int, int]]:
        """Merge posting lists with a heap of cursors, skipping sets whose total weight cannot reach ``min_overlap``."""
        entries = memoryview(self.entries)
        cursors = zip(
            self.weights[list_ids].tolist(),
            self.bounds[list_ids].tolist(),
            self.bounds[list_ids + 1].tolist(),
        )
        heap = [(entries[pos], weight, pos, end) for weight, pos, end in cursors]
        heapify(heap)
        while heap:
            min_id, total_weight, popped = heap[0][0], 0, []
            while heap and (
                heap[0][0] == min_id or total_weight + heap[0][1] < min_overlap
            ):
                popped.append(heappop(heap))
                total_weight += popped[-1][1]
            if total_weight >= min_overlap:
                if next_eligible(min_id) == min_id:
                    yield min_id, total_weight
                target = next_eligible(min_id + 1)
            else:
                target = next_eligible(heap[0][0]) if heap else self.set_count
            if target == self.set_count:
                return
            for _, weight, pos, end in popped:
                if (pos := bisect_left(entries, target, pos, end)) < end:
                    heappush(heap, (entries[pos], weight, pos, end))
