"""Text batches stored as flat arrays for vectorized word splitting and hashing."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import xxhash

# SplitMix64 constants: the finalizer multipliers and the generator's golden-ratio increment.
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# Spans up to this size use vectorized hashing, 8 bytes at a time; longer ones are hashed one by one.
_SHORT_SPAN = 32
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to 64-bit integers."""
    values = values.astype(np.uint64)
    for shift, multiplier in ((30, _MIX_1), (27, _MIX_2)):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    return values ^ (values >> np.uint64(31))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offsets of consecutive ranges, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the range that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def expand_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of all ranges."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Wrap consecutive slices of ``data`` in a zero-copy Arrow binary array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


@dataclass(frozen=True)
class Texts:
    """A batch of UTF-8 texts, where text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array) -> "Texts":
        """Create a view of a string or binary column, treating nulls as empty texts."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64)[column.offset :][: len(column) + 1]
        data = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(data, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def strings(self) -> pa.Array:
        """Return the texts as an Arrow string array."""
        return binary_array(self.data, self.offsets).view(pa.large_string())

    def lower_ascii(self) -> "Texts":
        """Return a copy with ASCII letters lowercased."""
        is_upper = (self.data >= ord("A")) & (self.data <= ord("Z"))
        return Texts(self.data + is_upper * np.uint8(32), self.offsets)

    @cached_property
    def is_space(self) -> np.ndarray:
        """Boolean mask of the ASCII whitespace bytes."""
        return (self.data == 0x20) | ((self.data >= 0x09) & (self.data <= 0x0D))

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> "Spans":
        """Build spans from sorted, disjoint, non-empty byte ranges, each within a single text."""
        return Spans(self.data, starts, ends, np.searchsorted(starts, self.offsets))

    def runs(self, mask: np.ndarray) -> "Spans":
        """Return the maximal runs of bytes selected by ``mask`` within each text."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[:-1] & mask[1:]
        continues_run[self.offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        return self.spans(starts, np.flatnonzero(mask & ~continues_run[1:]) + 1)

    def words(self) -> "Spans":
        """Split the texts into words on ASCII whitespace."""
        return self.runs(~self.is_space)


@dataclass(frozen=True)
class Spans:
    """Byte ranges of ``data``. Spans ``offsets[i]:offsets[i + 1]`` belong to text ``i``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of spans per text."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each span."""
        return offsets_to_parent_indices(self.offsets)

    def count(self, selection: np.ndarray) -> np.ndarray:
        """Count the selected spans per text, given a boolean mask or span indices."""
        return np.bincount(self.owners[selection], minlength=len(self.counts))

    def distinct(self, first: pa.Array | None = None) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the spans, returning the distinct values and each span's code.

        Args:
            first: distinct values that seed the dictionary and keep their codes even if unused.
        """
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]).ravel(), len(self.data)
        )
        values = binary_array(self.data, boundaries).take(
            np.arange(0, 2 * len(self), 2)
        )
        encoded = (
            pa.concat_arrays([first, values]) if first else values
        ).dictionary_encode()
        return (
            encoded.dictionary,
            encoded.indices[len(encoded) - len(self) :].to_numpy(),
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each span's bytes, stable across batches and processes."""
        lengths = self.ends - self.starts
        hashes = lengths.astype(np.uint64) * HASH_MULTIPLIER
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        short_idx = np.flatnonzero(lengths <= _SHORT_SPAN)
        for offset in range(0, _SHORT_SPAN, 8):
            short_idx = short_idx[lengths[short_idx] > offset]
            masks = _LOW_BYTE_MASKS[np.minimum(lengths[short_idx] - offset, 8)]
            hashes[short_idx] = mix64(
                hashes[short_idx] ^ uint64_view[self.starts[short_idx] + offset] & masks
            )
        long_idx = np.flatnonzero(lengths > _SHORT_SPAN)
        slices = map(
            slice, self.starts[long_idx].tolist(), self.ends[long_idx].tolist()
        )
        values = map(memoryview(self.data).__getitem__, slices)
        hashes[long_idx] = np.fromiter(
            map(xxhash.xxh3_64_intdigest, values), np.uint64, len(long_idx)
        )
        return hashes

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index and hash of each sliding window of ``width`` spans in a text."""
        n_windows = max(len(self) - width + 1, 0)
        window_hashes = self.hashes[:n_windows].copy()
        for shift in range(1, width):
            window_hashes *= HASH_MULTIPLIER
            window_hashes += self.hashes[shift : shift + n_windows]
        window_starts = np.flatnonzero(
            self.owners[:n_windows] == self.owners[width - 1 :]
        )
        return window_starts, window_hashes[window_starts]
