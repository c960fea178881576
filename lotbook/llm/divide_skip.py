"""T-occurrence search over the posting lists of one block of sets.

DivideSkip and MergeSkip are from Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for
Approximate String Searches" (2008). Here each posting list is weighted by the number of shingles it
represents, and a search also skips sets that are already in the query's connected component.
"""

import heapq
import math
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Sequence
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lotbook.llm.arrays import sizes_to_offsets

# The paper's coefficient for the cost of a binary search relative to a heap operation.
MU = 0.0085


def link_similar_sets(
    sets: pa.Table, search_limits: np.ndarray, threshold: Fraction
) -> pa.Table:
    """Connect each set to the similar sets within its search limit in the block.

    Args:
        sets: Rows with the set's ``size``, the ids of the posting ``lists`` that contain it, their
            ``weights``, and its currently known ``component``.
        search_limits: Number of leading rows to search for each row; at most the row's own index.
        threshold: Minimum Jaccard similarity for an edge.

    Returns:
        ``(larger, smaller)`` edges between the components that were merged.
    """
    index = _InvertedIndex(sets, search_limits)
    size = sets["size"].to_numpy().astype(np.int64)
    initial_component = sets["component"].to_numpy()
    component, (numerator, denominator) = (
        initial_component.copy(),
        threshold.as_integer_ratio(),
    )
    for query in np.flatnonzero(index.reachable * denominator >= numerator * size):
        rows = slice(search_limits[query])
        min_overlap = -(
            -numerator * (size[rows] + size[query]) // (numerator + denominator)
        )
        is_feasible = min_overlap <= np.minimum(
            index.shared[rows], index.reachable[query]
        )
        candidate_flags = bytearray(
            (is_feasible & (component[rows] != component[query])).tobytes()
        )
        is_candidate = np.frombuffer(candidate_flags, dtype=bool)
        if not is_candidate.any():
            continue
        for row, overlap in index.search(
            query, int(min_overlap[is_candidate].min()), candidate_flags
        ):
            if overlap >= min_overlap[row]:
                smaller, larger = sorted((component[row], component[query]))
                component[component == larger] = smaller
                is_candidate &= component[rows] != smaller
    merged, first_indices = np.unique(
        initial_component[component != initial_component], return_index=True
    )
    return pa.table(
        {
            "larger": merged,
            "smaller": component[component != initial_component][first_indices],
        }
    )


def merge_skip(
    entries: Sequence[int],
    posting_lists: Iterable[Sequence[int]],
    min_overlap: int,
    candidate_flags: bytearray,
) -> Iterator[tuple[int, int]]:
    """Yield ``(row, weight)`` for each candidate whose total list weight is at least ``min_overlap``.

    Args:
        entries: Concatenated row indices of all posting lists, ascending within each list.
        posting_lists: Each list's start and end offsets in ``entries``, and its weight. Lists must
            be non-empty.
        min_overlap: Minimum total weight. Must be positive.
        candidate_flags: One flag per row. The caller may clear flags during iteration.
    """
    heap = [
        (entries[start], start, end, weight) for start, end, weight in posting_lists
    ]
    heapq.heapify(heap)
    while heap:
        # The pivot is the row where the popped weight reaches min_overlap. No earlier row can match.
        popped, weight, pivot = [], 0, -1
        while heap and (weight < min_overlap or heap[0][0] == pivot):
            popped.append(heapq.heappop(heap))
            pivot, weight = popped[-1][0], weight + popped[-1][3]
        if weight < min_overlap:
            return
        if popped[0][0] == pivot:
            if candidate_flags[pivot]:
                yield pivot, weight
            pivot += 1
        next_candidate = candidate_flags.find(1, pivot)
        if next_candidate < 0:
            return
        for _, start, end, weight in popped:
            start = bisect_left(entries, next_candidate, start, end)
            if start < end:
                heapq.heappush(heap, (entries[start], start, end, weight))


class _InvertedIndex:
    """Inverted index from posting list to the rows of a block.

    Attributes:
        shared: Per row, the total weight of its lists that also contain another row.
        reachable: Per row, the total weight of its lists that contain a row within its search limit.
    """

    def __init__(self, sets: pa.Table, search_limits: np.ndarray):
        n_rows = len(sets)
        lengths = pc.list_value_length(sets["lists"]).to_numpy()
        rows = np.repeat(np.arange(n_rows), lengths)
        list_ids = pc.list_flatten(sets["lists"]).to_numpy()
        _, list_indices, list_sizes = np.unique(
            list_ids, return_inverse=True, return_counts=True
        )
        self._edges = sizes_to_offsets(lengths)
        self._weights = pc.list_flatten(sets["weights"]).to_numpy()
        # Encode each posting as one integer, so a single sorted array serves all binary searches.
        self._bases = list_indices * n_rows
        self._postings = np.sort(self._bases + rows)
        self._entries = (self._postings % n_rows).tolist()
        self._starts = sizes_to_offsets(list_sizes)[list_indices]
        self._ends = np.searchsorted(self._postings, self._bases + search_limits[rows])
        self.shared = np.bincount(
            rows, self._weights * (list_sizes[list_indices] > 1), n_rows
        )
        self.reachable = np.bincount(
            rows, self._weights * (self._ends > self._starts), n_rows
        )

    def search(
        self, query: int, min_overlap: int, candidate_flags: bytearray
    ) -> Iterator[tuple[int, int]]:
        """Yield ``(row, overlap)`` for a superset of the candidates that reach ``min_overlap``."""
        query_lists = np.arange(self._edges[query], self._edges[query + 1])
        lengths = self._ends[query_lists] - self._starts[query_lists]
        query_lists = query_lists[np.argsort(-lengths)[: np.count_nonzero(lengths)]]
        max_long_weight = min(
            min_overlap - 1, min_overlap / (MU * math.log2(lengths.max()) + 1)
        )
        split = np.searchsorted(
            np.cumsum(self._weights[query_lists]), max_long_weight, "right"
        )
        long_lists = query_lists[:split]
        short_lists = query_lists[split:]
        long_bases = self._bases[long_lists]
        long_weights = self._weights[long_lists]
        short_ranges = np.column_stack(
            (
                self._starts[short_lists],
                self._ends[short_lists],
                self._weights[short_lists],
            )
        )
        min_short_overlap = min_overlap - int(long_weights.sum())
        for row, overlap in merge_skip(
            self._entries, short_ranges.tolist(), min_short_overlap, candidate_flags
        ):
            # The query sorts after the row in each of its lists, so no probe goes out of bounds.
            probes = long_bases + row
            is_present = self._postings[self._postings.searchsorted(probes)] == probes
            yield row, overlap + long_weights @ is_present
