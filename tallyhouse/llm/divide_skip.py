"""T-occurrence search using DivideSkip on a single size-bounded shard of an inverted index.

Based on Li, Lu and Lu, "Efficient Merging and Filtering Algorithms for Approximate String Searches" (2008). Here,
posting lists are weighted: each one represents all the shingles that occur in exactly the same sets.
"""

import math
from bisect import bisect_left, bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from heapq import heappop, heappush
from typing import NamedTuple

# Coefficient from the paper that controls the fraction of the threshold allocated to the long lists.
_MU = 0.0085

WeightedList = tuple[list[int], int]


class Record(NamedTuple):
    """A set of ``size`` shingles, represented by its posting ``lists``. Sets of equal ``rank`` are already connected."""

    node: int
    rank: int
    size: int
    lists: Sequence[int]
    weights: Sequence[int]


class InvertedIndex:
    """Finds the records whose Jaccard similarity to a query is at least ``percent``."""

    def __init__(self, records: Iterable[Record], percent: int):
        self._percent = percent
        # Within a rank, sets with the fewest unshared shingles sort first because they are the most likely to match.
        self._records = sorted(
            records, key=lambda record: (record.rank, record.size - sum(record.weights))
        )
        self._ranks = [record.rank for record in self._records]
        self._least_size = min(record.size for record in self._records)
        self._postings = defaultdict(list)
        for record_index, record in enumerate(self._records):
            for key in record.lists:
                self._postings[key].append(record_index)

    def matches(self, query: Record) -> Iterator[tuple[Record, int]]:
        """Yield one ``(record, overlap)`` pair for each rank above the query's that contains a match."""
        weighted_postings = zip(map(self._postings.get, query.lists), query.weights)
        posting_lists = [
            (postings, weight) for postings, weight in weighted_postings if postings
        ]
        threshold = max(
            self._required(query.size + self._least_size),
            -(-self._percent * query.size // 100),
        )
        short_lists, long_lists = _split_posting_lists(posting_lists, threshold)
        long_weight = sum(weight for _, weight in long_lists)
        merger = _MergeSkip(short_lists, threshold - long_weight)
        start = bisect_right(self._ranks, query.rank)
        while candidate := merger.first_from(start):
            record_index, overlap = candidate
            record = self._records[record_index]
            start = record_index + 1
            required_overlap = self._required(query.size + record.size)
            overlap = _probe_long_lists(
                long_lists, record_index, overlap + long_weight, required_overlap
            )
            if overlap >= required_overlap:
                yield record, overlap
                start = bisect_right(self._ranks, record.rank)

    def _required(self, combined_size: int) -> int:
        return -(-self._percent * combined_size // (100 + self._percent))


def _split_posting_lists(
    posting_lists: list[WeightedList], threshold: int
) -> tuple[list[WeightedList], list[WeightedList]]:
    """Split posting lists into short and long lists.

    The long lists' total weight stays below ``threshold``, so every match appears in at least one short list.
    """
    short_lists = sorted(posting_lists, key=lambda entry: len(entry[0]))
    long_lists = []
    weight_budget = (
        min(threshold / (_MU * math.log2(len(short_lists[-1][0])) + 1), threshold - 1)
        if short_lists
        else 0
    )
    while short_lists and short_lists[-1][1] <= weight_budget:
        long_lists.append(short_lists.pop())
        weight_budget -= long_lists[-1][1]
    return short_lists, long_lists


def _probe_long_lists(
    long_lists: list[WeightedList],
    record_index: int,
    max_overlap: int,
    required_overlap: int,
) -> int:
    """Return ``max_overlap`` minus the weights of the lists that do not contain ``record_index``.

    Stops early once the result falls below ``required_overlap``.
    """
    for postings, weight in reversed(long_lists):
        if max_overlap < required_overlap:
            break
        if postings[bisect_right(postings, record_index) - 1] != record_index:
            max_overlap -= weight
    return max_overlap


class _MergeSkip:
    """Merges sorted posting lists with a heap, skipping entries whose total weight cannot reach ``threshold``."""

    def __init__(self, posting_lists: list[WeightedList], threshold: int):
        self._lists = posting_lists
        self._threshold = threshold
        self._heap: list[tuple[int, int]] = []
        self._popped = list(range(len(posting_lists)))

    def first_from(self, start: int) -> tuple[int, int] | None:
        """Return ``(entry, weight)`` for the first entry at or after ``start`` that meets the threshold, or ``None``."""
        heap = self._heap
        while True:
            while self._popped or (heap and heap[0][0] < start):
                list_index = self._popped.pop() if self._popped else heappop(heap)[1]
                postings = self._lists[list_index][0]
                if postings[-1] >= start:
                    heappush(heap, (postings[bisect_left(postings, start)], list_index))
            min_entry = heap[0][0] if heap else None
            weight = 0
            while heap and (weight < self._threshold or heap[0][0] == start):
                start, list_index = heappop(heap)
                self._popped.append(list_index)
                weight += self._lists[list_index][1]
            if weight < self._threshold:
                return None
            if start == min_entry:
                return start, weight
