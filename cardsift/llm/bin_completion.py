"""Bin completion (Korf, 2002 and 2003) on a histogram of lengths.

Items of equal length are interchangeable, so a packing plan is a list of patterns, each with the
number of sequences that use it. Plan size and search cost depend on the sequence length, not on
the number of items.
"""

from bisect import bisect_left, insort
from collections.abc import Iterator, Mapping
from operator import neg

import numpy as np

# The contents of one sequence, as (length, copies) pairs.
PackingPattern = tuple[tuple[int, int], ...]
# (pattern, number of sequences) pairs.
PackingPlan = list[tuple[PackingPattern, int]]

# Node interval at which best fit completes the partial plan to try to improve the incumbent.
_NODES_PER_BEST_FIT = 100


def sequences_in(plan: PackingPlan) -> int:
    """Return the number of sequences in a packing plan."""
    return sum(repeats for _, repeats in plan)


def plan_packing(
    histogram: Mapping[int, int], capacity: int, max_patterns: int
) -> PackingPlan:
    """Pack ``histogram[length]`` items of each length, minimising the number of sequences.

    The result is optimal if the search ends before evaluating ``max_patterns`` patterns.
    Otherwise it is the best plan found, which includes every item and is no worse than best fit.
    """
    counts = np.zeros(capacity + 1, np.int64)
    counts[list(histogram)] = list(histogram.values())
    return _BranchAndBoundSearch(counts, max_patterns).run()


def best_fit(counts: np.ndarray) -> PackingPlan:
    """Pack by best fit decreasing: place each item, longest first, in the tightest bin it fits."""
    capacity = len(counts) - 1
    bins: list[tuple[int, PackingPattern, int]] = []
    for length in np.flatnonzero(counts)[::-1].tolist():
        remaining = int(counts[length])
        while remaining:
            index = bisect_left(bins, (length,))
            space, pattern, num_bins = (
                bins.pop(index) if index < len(bins) else (capacity, (), 0)
            )
            copies = min(space // length, remaining)
            num_used = min(remaining // copies, num_bins or remaining)
            insort(
                bins, (space - copies * length, (*pattern, (length, copies)), num_used)
            )
            if num_bins > num_used:
                insort(bins, (space, pattern, num_bins - num_used))
            remaining -= copies * num_used
    return [(pattern, num_bins) for _, pattern, num_bins in bins]


def lower_bound(counts: np.ndarray) -> int:
    """Return a lower bound on the sequence count, from total length plus unavoidable waste.

    Each item over half the capacity leaves a gap that only items no longer than the gap can use.
    Wherever the gaps up to some size exceed the items up to that size, the difference is wasted.
    """
    capacity = len(counts) - 1
    sizes = np.arange(capacity + 1)
    surplus = ((counts[::-1] - counts) * sizes)[: (capacity + 1) // 2]
    return -(-int(counts @ sizes + surplus.cumsum().max()) // capacity)


class _BranchAndBoundSearch:
    """Depth-first branch and bound over patterns containing the longest remaining item."""

    def __init__(self, counts: np.ndarray, max_patterns: int):
        self.counts = counts
        self.fillings_left = max_patterns

    def run(self) -> PackingPlan:
        incumbent = best_fit(self.counts)
        best_count = sequences_in(incumbent)
        min_count = lower_bound(self.counts)
        path: PackingPlan = []
        open_nodes = [self._branches()]
        num_sequences = num_nodes = 0
        while open_nodes and best_count > min_count and self.fillings_left > 0:
            if len(path) == len(open_nodes):
                pattern, repeats = path.pop()
                num_sequences += self._take(pattern, -repeats)
            branch = next(open_nodes[-1], None)
            if branch is None:
                open_nodes.pop()
                continue
            path.append(branch)
            num_sequences += self._take(*branch)
            if num_sequences + lower_bound(self.counts) >= best_count:
                continue
            num_nodes += 1
            is_complete = not self.counts.any()
            if is_complete or num_nodes % _NODES_PER_BEST_FIT == 0:
                incumbent = min(
                    incumbent, path + best_fit(self.counts), key=sequences_in
                )
                best_count = sequences_in(incumbent)
            if not is_complete:
                open_nodes.append(self._branches())
        return incumbent

    def _take(self, pattern: PackingPattern, repeats: int) -> int:
        for length, copies in pattern:
            self.counts[length] -= copies * repeats
        return repeats

    def _branches(self) -> Iterator[tuple[PackingPattern, int]]:
        """Yield undominated patterns, fullest first, each with maximum repeats and then once."""
        longest = int(np.flatnonzero(self.counts)[-1])
        space = len(self.counts) - 1 - longest
        remaining_counts = self.counts[: space + 1].copy()
        remaining_counts[longest : longest + 1] -= 1
        for completion, waste in _completions(remaining_counts):
            self.fillings_left -= 1
            if self.fillings_left < 0:
                return
            if _is_dominated(completion, waste, remaining_counts):
                continue
            pattern = {longest: 0, **dict(completion)}
            pattern[longest] += 1
            repeats = min(
                int(self.counts[length]) // copies for length, copies in pattern.items()
            )
            yield tuple(pattern.items()), repeats
            if repeats > 1:
                yield tuple(pattern.items()), 1


def _completions(counts: np.ndarray) -> Iterator[tuple[PackingPattern, int]]:
    """Yield each item combination that fits in ``len(counts) - 1`` with its waste, lowest first.

    Ties go to the combination whose shortest item is longest, as short items fill more gaps later.
    """
    space = len(counts) - 1
    lengths = np.flatnonzero(counts)[::-1].tolist()
    # Bit s of subset_sums[i] is set if items of the i longest lengths can sum to s.
    subset_sums, capacity_mask = [1], (2 << space) - 1
    for length in lengths:
        reachable = subset_sums[-1]
        for _ in range(min(counts[length], space // length)):
            if (
                extended := (reachable | reachable << length) & capacity_mask
            ) == reachable:
                break
            reachable = extended
        subset_sums.append(reachable)

    def iter_subsets(total: int, num_lengths: int) -> Iterator[PackingPattern]:
        if total == 0:
            yield ()
        for index in range(bisect_left(lengths, -total, key=neg), num_lengths):
            length = lengths[index]
            for copies in range(1, min(counts[length], total // length) + 1):
                if subset_sums[index] >> (rest := total - copies * length) & 1:
                    yield from (
                        (*prefix, (length, copies))
                        for prefix in iter_subsets(rest, index)
                    )

    for total in range(subset_sums[-1].bit_length() - 1, -1, -1):
        if subset_sums[-1] >> total & 1:
            yield from (
                (subset, space - total) for subset in iter_subsets(total, len(lengths))
            )


def _is_dominated(completion: PackingPattern, waste: int, counts: np.ndarray) -> bool:
    """Return whether an excluded item could be added, or replace a subset no longer than itself."""
    excluded_counts = counts.copy()
    # Bit s is set if a subset of the chosen items sums to s. subset_sums covers subsets of any
    # size, multi_item_sums those with at least two items.
    subset_sums, multi_item_sums = 1, 0
    for length, copies in completion:
        excluded_counts[length] -= copies
        for _ in range(copies):
            multi_item_sums |= (subset_sums & ~1) << length
            subset_sums |= subset_sums << length
    replaceable = multi_item_sums
    for slack in range(1, waste + 1):
        replaceable |= subset_sums << slack
    available = int.from_bytes(
        np.packbits(excluded_counts > 0, bitorder="little").tobytes(), "little"
    )
    return bool(replaceable & available)
