"""BPE by tree reduction: encode each half of a byte string, then join the two encodings.

The join relies on a result from Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023:
a token sequence is the encoding of its bytes if and only if each adjacent pair is the encoding of
that pair's bytes. The trees of a batch of strings are reduced together, one level at a time.
"""

import heapq
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from cardsift.llm.texts import lengths_to_offsets, expand_ranges
from cardsift.llm.vocabulary import TOKEN_DTYPE, Encoded, pre_tokenize

_LEAF_BYTES = 8
# Each merge costs one vectorised pass, so larger windows are merged individually with a heap.
_WIDE_WINDOW = 128
_NO_MERGE = (1 << 31) - 1


def build_token_table(ranks: Mapping[bytes, int]) -> pa.Array:
    """Build an id-to-bytes table with null for unused ids and a final null for out-of-range ids."""
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array(map(tokens.get, range(max(tokens) + 2)), pa.large_binary())


@dataclass
class _TokenAlignment:
    """Maps each byte of ``data`` to the id and start offset of the token containing it."""

    data: np.ndarray
    token: np.ndarray
    origin: np.ndarray


class TreeEncoder:
    """BPE encoder that merges the lowest-ranked adjacent pair first, the leftmost on a tie."""

    def __init__(self, ranks: Mapping[bytes, int]):
        if any(bytes([value]) not in ranks for value in range(256)):
            raise ValueError("a byte-level vocabulary needs a token for every byte")
        self._table = build_token_table(ranks)
        self._sizes = pc.binary_length(self._table).fill_null(0).to_numpy()
        self._byte_ids = np.array([ranks[bytes([value])] for value in range(256)])
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self._pairs = pd.Index(list(merges), np.int64)
        self._merged = np.array([*merges.values(), _NO_MERGE])

    def __call__(self, texts: pa.Array) -> Encoded:
        """Encode each text as token ids. Pre-tokens already in the vocabulary skip merging."""
        pre_tokens, text_starts = pre_tokenize(texts)
        n_bytes = len(pre_tokens.data)
        starts = pre_tokens.offsets[:-1]
        ends = pre_tokens.offsets[1:]
        vocab_ids = pc.index_in(
            pre_tokens.strings().view(pa.large_binary()), self._table
        )
        vocab_ids = vocab_ids.fill_null(-1).to_numpy()
        alignment = _TokenAlignment(
            pre_tokens.data, *(np.repeat(x, ends - starts) for x in (vocab_ids, starts))
        )
        self._reduce(alignment, starts[vocab_ids < 0], ends[vocab_ids < 0])
        token_starts = np.flatnonzero(alignment.origin == np.arange(n_bytes))
        return alignment.token[token_starts].astype(TOKEN_DTYPE), np.searchsorted(
            token_starts, text_starts
        )

    def _reduce(
        self, alignment: _TokenAlignment, starts: np.ndarray, ends: np.ndarray
    ) -> None:
        """Encode the leaves of each range, then join halves until each range is one node."""
        positions, token_ids, token_starts = self._encode(
            alignment.data, *_split_into_blocks(starts, ends, _LEAF_BYTES)
        )
        alignment.token[positions], alignment.origin[positions] = (
            token_ids,
            token_starts,
        )
        child_size = _LEAF_BYTES
        while (needs_join := ends - starts > child_size).any():
            starts = starts[needs_join]
            ends = ends[needs_join]
            low, high = _split_into_blocks(starts, ends, 2 * child_size)
            has_right_child = high - low > child_size
            self._join(
                alignment,
                low[has_right_child],
                low[has_right_child] + child_size,
                high[has_right_child],
            )
            child_size *= 2

    def _join(
        self,
        alignment: _TokenAlignment,
        low: np.ndarray,
        mid: np.ndarray,
        high: np.ndarray,
    ) -> None:
        """Join the encodings of each pair of adjacent ranges ``[low, mid)`` and ``[mid, high)``.

        A window of whole tokens around ``mid`` is re-encoded. If its outermost tokens are
        unchanged, every pair outside it is still valid, so the result is final. Otherwise, the
        window is doubled on each side that changed.
        """
        first, last = mid - 1, mid
        while len(mid):
            start = alignment.origin[first]
            end = alignment.origin[last] + self._sizes[alignment.token[last]]
            positions, token_ids, token_starts = self._encode(
                alignment.data, start, end
            )
            offsets = lengths_to_offsets(end - start)
            left_stable = (start == low) | (
                token_ids[offsets[:-1]] == alignment.token[first]
            )
            right_stable = (end == high) | (
                token_ids[offsets[1:] - 1] == alignment.token[last]
            )
            stable = left_stable & right_stable
            is_final = np.repeat(stable, end - start)
            (
                alignment.token[positions[is_final]],
                alignment.origin[positions[is_final]],
            ) = (token_ids[is_final], token_starts[is_final])
            first = np.where(left_stable, first, np.maximum(2 * start - mid, low))
            last = np.where(right_stable, last, np.minimum(2 * end - mid, high) - 1)
            low, first, mid, last, high = (
                x[~stable] for x in (low, first, mid, last, high)
            )

    def _encode(
        self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Encode byte windows and return each byte's position, token id and token start offset."""
        positions = expand_ranges(starts, ends - starts)
        offsets = lengths_to_offsets(ends - starts)
        ids = self._byte_ids[data[positions]]
        is_wide = ends - starts > _WIDE_WINDOW
        self._merge_together(ids, offsets, np.flatnonzero(~is_wide))
        for window in np.flatnonzero(is_wide):
            content = data[starts[window] : ends[window]].tobytes()
            ids[offsets[window] : offsets[window + 1]] = self._merge_alone(content)
        start_indices = np.maximum.accumulate(
            np.where(ids >= 0, np.arange(len(ids)), 0)
        )
        return positions, ids[start_indices], positions[start_indices]

    def _merge_together(
        self, ids: np.ndarray, offsets: np.ndarray, active: np.ndarray
    ) -> None:
        """Merge in place, one pair per active window per pass. Non-initial token bytes get -1."""
        if not len(active):
            return
        size = len(ids)
        is_boundary = np.zeros(size + 1, bool)
        is_boundary[offsets] = True
        prev_start = np.arange(-1, size)
        # High bits: merge rank with the right neighbour. Low bits: position, to break ties.
        priority = np.full(size + 1, _NO_MERGE << 32)

        def update_priorities(right: np.ndarray) -> None:
            right = right[~is_boundary[right]]
            left = prev_start[right]
            pair_indices = self._pairs.get_indexer(ids[left] << 32 | ids[right])
            priority[left] = self._merged[pair_indices] << 32 | left

        update_priorities(np.arange(size))
        while len(active):
            bounds = np.column_stack([offsets[active], offsets[active + 1]]).ravel()
            best = np.minimum.reduceat(priority, bounds)[::2]
            can_merge = best >> 32 != _NO_MERGE
            active, left, merged_ids = (
                active[can_merge],
                best[can_merge] & 0xFFFFFFFF,
                best[can_merge] >> 32,
            )
            right, pair_end = (
                left + self._sizes[ids[left]],
                left + self._sizes[merged_ids],
            )
            ids[left], ids[right], prev_start[pair_end] = merged_ids, -1, left
            priority[left] = priority[right] = _NO_MERGE << 32
            update_priorities(np.concatenate([left, pair_end]))

    @cached_property
    def _ranks(self) -> dict[bytes, int]:
        return {token: rank for rank, token in enumerate(self._table.to_pylist())}

    def _merge_alone(self, content: bytes) -> list[int]:
        """Merge one window with a heap in O(n log n). Equivalent to :meth:`_merge_together`."""
        size = len(content)
        ids = self._byte_ids[list(content)].tolist()
        next_start = list(range(1, size + 2))
        prev_start = list(range(-1, size))
        heap: list[tuple[int, int, int]] = []

        def push_pair(left: int) -> None:
            if left >= 0 and (end := next_start[next_start[left]]) <= size:
                if (rank := self._ranks.get(content[left:end])) is not None:
                    heapq.heappush(heap, (rank, left, end))

        for left in range(size):
            push_pair(left)
        while heap:
            rank, left, end = heapq.heappop(heap)
            if ids[left] >= 0 and next_start[next_start[left]] == end:
                ids[left], ids[next_start[left]] = rank, -1
                next_start[left], prev_start[end] = end, left
                push_pair(prev_start[left])
                push_pair(left)
        return ids


def _split_into_blocks(
    starts: np.ndarray, ends: np.ndarray, block_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split ranges into blocks of ``block_size``; the last block of each range may be shorter."""
    counts = -((starts - ends) // block_size)
    block_starts = np.repeat(starts, counts) + block_size * expand_ranges(
        np.zeros_like(counts), counts
    )
    return block_starts, np.minimum(block_starts + block_size, np.repeat(ends, counts))
