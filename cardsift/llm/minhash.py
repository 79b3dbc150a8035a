"""Shingle sets, MinHash signatures, and pairwise document comparison within a tile."""

from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, pairwise
from math import comb

import numpy as np
import pyarrow as pa
import xxhash

from cardsift.llm.batches import Columns
from cardsift.llm.texts import (
    HASH_MULTIPLIER,
    Texts,
    mix64,
    lengths_to_offsets,
    offsets_to_parent_indices,
    expand_ranges,
)

# Matches the bit width of a long, so that a set of coordinates fits in one bitmask.
NUM_PERMUTATIONS = 64
_MULTIPLIERS = mix64(
    np.arange(1, NUM_PERMUTATIONS + 1, dtype=np.uint64) * HASH_MULTIPLIER
) | np.uint64(1)
_CACHED_SHINGLES = 1 << 15


@dataclass(frozen=True)
class SimilarityConfig:
    """Documents are linked if the Jaccard similarity of their word shingles reaches ``percent``.

    Attributes:
        miss_rate: the false-negative probability of the signature filter for a pair exactly at
            the threshold. It falls steeply for more similar pairs.
    """

    shingle_words: int = 5
    percent: int = 80
    miss_rate: float = 1e-6

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or not 0 < self.percent <= 100
            or self.min_matches < 1
        ):
            raise ValueError(
                f"signatures of {NUM_PERMUTATIONS} coordinates can't serve {self}"
            )

    @cached_property
    def min_matches(self) -> int:
        """The minimum number of matching signature coordinates for an exact set comparison."""
        p, n = self.percent / 100, NUM_PERMUTATIONS
        binomial_cdf = accumulate(
            comb(n, k) * p**k * (1 - p) ** (n - k) for k in range(n)
        )
        return sum(probability <= self.miss_rate for probability in binomial_cdf)

    def reached[Values](
        self, intersection_size: Values, size: Values, other_size: Values
    ) -> Values:
        """Return whether the Jaccard similarity meets the threshold. Accepts arrays or columns."""
        return 100 * intersection_size >= self.percent * (
            size + other_size - intersection_size
        )


def shingle_sets(texts: Texts, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, and the per-text offsets.

    ASCII letters are lowercased. A text with fewer than ``shingle_words`` words yields one shingle,
    and a text without words yields none.
    """
    words = texts.lower_ascii().words()
    window_starts, window_hashes = words.windows(shingle_words)
    window_hashes = mix64(window_hashes)
    offsets = np.searchsorted(window_starts, words.offsets)
    sets = []
    for text_idx, (start, end) in enumerate(pairwise(offsets.tolist())):
        if end > start:
            shingles = np.sort(window_hashes[start:end])
            sets.append(shingles[np.append(True, shingles[1:] != shingles[:-1])])
        else:
            word_hashes = words.hashes[
                words.offsets[text_idx] : words.offsets[text_idx + 1]
            ]
            sets.append(
                np.array(
                    [xxhash.xxh3_64_intdigest(word_hashes)][: len(word_hashes)],
                    np.uint64,
                )
            )
    return np.concatenate(sets), lengths_to_offsets(np.array(list(map(len, sets))))


def compute_sketches(texts: Texts, shingle_words: int) -> Columns:
    """Compute each text's ``n_shingles``, 128-bit shingle set ``digest`` and signature ``keys``.

    Each key packs a coordinate-value pair: the coordinate in the low six bits and a hash of the
    value in the remaining bits.
    """
    shingles, offsets = shingle_sets(texts, shingle_words)
    min_hashes = np.full((NUM_PERMUTATIONS, len(texts)), np.iinfo(np.uint64).max)
    text_indices = offsets_to_parent_indices(offsets)
    for block_start in range(0, len(shingles), _CACHED_SHINGLES):
        block = slice(block_start, block_start + _CACHED_SHINGLES)
        starts = np.flatnonzero(np.diff(text_indices[block], prepend=-1))
        block_mins = [
            np.minimum.reduceat(shingles[block] * multiplier, starts)
            for multiplier in _MULTIPLIERS
        ]
        block_text_indices = text_indices[block][starts]
        min_hashes[:, block_text_indices] = np.minimum(
            min_hashes[:, block_text_indices], block_mins
        )
    keys = mix64(min_hashes.T.ravel()).view(np.int64) << 6 | np.tile(
        np.arange(NUM_PERMUTATIONS), len(texts)
    )
    return {
        "n_shingles": np.diff(offsets),
        "digest": [
            xxhash.xxh3_128_digest(shingles[a:b]) for a, b in pairwise(offsets.tolist())
        ],
        "keys": pa.FixedSizeListArray.from_arrays(keys, NUM_PERMUTATIONS),
    }


class _DeltaEncodedSets:
    """A tile's shingle sets, each stored as a delta from the shingles present in most of them.

    Intersections stay exact, and for near-duplicates their cost scales with the size of the deltas.
    """

    def __init__(self, shingles: np.ndarray, sizes: np.ndarray):
        _, codes, doc_freqs = np.unique(
            shingles, return_inverse=True, return_counts=True
        )
        rows = offsets_to_parent_indices(lengths_to_offsets(sizes))
        is_common = 2 * doc_freqs > len(sizes)
        common_mask = is_common[codes]
        extra_mask = ~common_mask & (doc_freqs[codes] > 1)
        is_missing = np.ones((len(sizes), is_common.sum()), bool)
        is_missing[rows[common_mask], is_common.cumsum()[codes[common_mask]] - 1] = (
            False
        )
        missing_rows, missing_cols = np.nonzero(is_missing)
        delta_rows = np.concatenate([missing_rows, rows[extra_mask]])
        delta_codes = np.concatenate(
            [np.flatnonzero(is_common)[missing_cols], codes[extra_mask]]
        )
        self._differences = delta_codes[np.argsort(delta_rows, kind="stable")]
        self._counts = np.bincount(delta_rows, minlength=len(sizes))
        self._starts = lengths_to_offsets(self._counts)
        self._n_common = is_missing.shape[1]
        self._n_lacked = is_missing.sum(axis=1)
        self._marked = np.zeros(len(doc_freqs), bool)
        # Shingles unique to one set cannot contribute to any intersection.
        self.sharable = np.bincount(
            rows[common_mask | extra_mask], minlength=len(sizes)
        )

    def shared(self, row: int, other_rows: np.ndarray) -> np.ndarray:
        """Return the intersection size of the set at ``row`` with each set in ``other_rows``."""
        row_delta = self._differences[self._starts[row] : self._starts[row + 1]]
        other_deltas = self._differences[
            expand_ranges(self._starts[other_rows], self._counts[other_rows])
        ]
        self._marked[row_delta] = True
        hits = np.flatnonzero(self._marked[other_deltas])
        self._marked[row_delta] = False
        delta_overlap = np.diff(
            np.searchsorted(hits, lengths_to_offsets(self._counts[other_rows]))
        )
        return (
            self._n_common
            - self._n_lacked[row]
            - self._n_lacked[other_rows]
            + delta_overlap
        )


class Tiles:
    """A batch of tiles, each holding a subset of the documents in one posting list.

    Two documents in a tile are compared if they differ in both ``side`` and ``component``, and this
    is the first posting list they share: none of the coordinates in ``earlier`` collides.
    """

    def __init__(
        self, rows: pa.RecordBatch, offsets: np.ndarray, similarity: SimilarityConfig
    ):
        self._rows = rows
        self._offsets = offsets
        self._similarity = similarity
        self._signature = (
            rows["signature"].flatten().to_numpy().reshape(-1, NUM_PERMUTATIONS)
        )
        self._earlier, self._side, self._component, self._size = (
            rows[name].to_numpy()
            for name in ("earlier", "side", "component", "n_shingles")
        )

    def with_a_match(self) -> pa.RecordBatch:
        """Return the rows whose signature matches at least one other row in the same tile."""
        matched = np.zeros(len(self._rows), bool)
        for tile in self._unsettled():
            median_masks = self._usual(tile)
            for row in range(tile.start, tile.stop - 1):
                candidates = np.arange(row + 1, tile.stop)
                if matched[row]:
                    candidates = candidates[~matched[candidates]]
                if len(
                    matching_rows := self._matches(
                        row, candidates, median_masks, tile.start
                    )
                ):
                    matched[matching_rows] = matched[row] = True
        return self._rows.filter(matched)

    def links(self) -> Columns:
        """Verify matches against the full ``shingles``, skipping pairs that are already connected.

        Returns:
            For each linked row: its previous component as ``node``, the ``component`` it is merged
            into, and its number of verified links as ``degree``.
        """
        serialised = Texts.of(self._rows["shingles"])
        shingles = serialised.data.view(np.uint64)
        offsets = serialised.offsets // 8
        components = self._component.copy()
        degree = np.zeros(len(self._rows), np.int64)
        for tile in self._unsettled():
            sets = _DeltaEncodedSets(
                shingles[offsets[tile.start] : offsets[tile.stop]], self._size[tile]
            )
            self._link_tile(tile, sets, components[tile], degree[tile])
        columns = {"node": self._component, "component": components, "degree": degree}
        return {name: values[degree > 0] for name, values in columns.items()}

    def _link_tile(
        self,
        tile: slice,
        sets: _DeltaEncodedSets,
        components: np.ndarray,
        degree: np.ndarray,
    ) -> None:
        median_masks = self._usual(tile)
        sizes = self._size[tile]
        meets_threshold = self._similarity.reached
        for row in range(len(sizes) - 1):
            candidates = (
                row + 1 + np.flatnonzero(components[row + 1 :] != components[row])
            )
            max_overlap = np.minimum(sets.sharable[candidates], sets.sharable[row])
            candidates = (
                candidates[meets_threshold(max_overlap, sizes[row], sizes[candidates])]
                + tile.start
            )
            candidates = (
                self._matches(row + tile.start, candidates, median_masks, tile.start)
                - tile.start
            )
            if len(candidates):
                candidates = candidates[
                    meets_threshold(
                        sets.shared(row, candidates), sizes[row], sizes[candidates]
                    )
                ]
            if len(candidates):
                degree[candidates] += 1
                degree[row] += len(candidates)
                linked_components = components[np.append(candidates, row)]
                components[np.isin(components, linked_components)] = (
                    linked_components.min()
                )

    def _unsettled(self) -> list[slice]:
        """Return the multi-row tiles, except those whose rows all share an earlier posting list."""
        starts = self._offsets[:-1]
        sizes = np.diff(self._offsets)
        first_row_collisions = _pack_bits(
            self._signature == np.repeat(self._signature[starts], sizes, axis=0)
        )
        earlier_collisions = np.bitwise_and.reduceat(
            first_row_collisions & self._earlier, starts
        )
        pending_tiles = np.flatnonzero((earlier_collisions == 0) & (sizes > 1))
        return [
            slice(*self._offsets[tile : tile + 2].tolist()) for tile in pending_tiles
        ]

    def _usual(self, tile: slice) -> np.ndarray:
        """Return a bitmask per row of the earlier coordinates that equal the tile's median.

        Rows that share a set bit also share an earlier posting list, so a single AND prunes most
        pairs in a large tile.
        """
        signatures = self._signature[tile]
        median = np.partition(signatures, len(signatures) // 2, axis=0)[
            len(signatures) // 2
        ]
        return _pack_bits(signatures == median) & self._earlier[tile]

    def _matches(
        self,
        row: int,
        candidates: np.ndarray,
        median_masks: np.ndarray,
        tile_start: int,
    ) -> np.ndarray:
        """Return candidates with enough collisions with ``row`` and no earlier list in common."""
        maybe_new_pair = (
            median_masks[candidates - tile_start] & median_masks[row - tile_start] == 0
        )
        candidates = candidates[
            maybe_new_pair & (self._side[candidates] != self._side[row])
        ]
        if not len(candidates):
            return candidates
        row_size = self._size[row]
        candidate_sizes = self._size[candidates]
        passes_size_filter = self._similarity.reached(
            np.minimum(row_size, candidate_sizes), row_size, candidate_sizes
        )
        candidates = candidates[
            passes_size_filter & (self._component[candidates] != self._component[row])
        ]
        collisions = _pack_bits(self._signature[candidates] == self._signature[row])
        has_min_matches = (
            np.bitwise_count(collisions.view(np.uint64)) >= self._similarity.min_matches
        )
        return candidates[
            has_min_matches
            & (collisions & self._earlier[candidates] & self._earlier[row] == 0)
        ]


def _pack_bits(coordinate_flags: np.ndarray) -> np.ndarray:
    return np.packbits(coordinate_flags, axis=1, bitorder="little").view("<i8").ravel()
