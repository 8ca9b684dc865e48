"""The byte-pair encoding (BPE) merge algorithm for a single word of any length."""

import heapq
from collections.abc import Iterator, Mapping, Sequence

# Maps (left symbol, right symbol) to (merge rank, merged symbol).
Merges = Mapping[tuple[int, int], tuple[int, int]]


def iter_merge_steps(
    word: Sequence[int], merges: Merges
) -> Iterator[tuple[int, int, int, int]]:
    """Merge the lowest-ranked pair, leftmost first on ties, until no merge applies.

    Yields ``(rank, symbol, start, stop)`` for each merge, where the merged symbol spans ``word[start:stop]``.
    """
    symbols = list(word)
    stops = list(range(1, len(word) + 1))
    prev_starts = list(range(-1, len(word)))
    heap: list[tuple[int, int, int, int, int]] = []

    def push_candidate(start: int) -> None:
        if start >= 0 and (middle := stops[start]) < len(word):
            if merge := merges.get((symbols[start], symbols[middle])):
                heapq.heappush(heap, (merge[0], start, middle, stops[middle], merge[1]))

    for start in range(len(word)):
        push_candidate(start)
    while heap:
        rank, start, middle, stop, symbol = heapq.heappop(heap)
        if stops[start] == middle and stops[middle] == stop:
            symbols[start], stops[start], stops[middle], prev_starts[stop] = (
                symbol,
                stop,
                0,
                start,
            )
            push_candidate(prev_starts[start])
            push_candidate(start)
            yield rank, symbol, start, stop
