"""Tokenizer file lookup, and cached tokenization that encodes each distinct word once per batch."""

import os
from collections.abc import Callable
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from cardsift.llm.texts import Spans, Texts, binary_array, lengths_to_offsets

# Token ids are stored as little-endian unsigned 32-bit integers.
TOKEN_DTYPE = np.dtype("<u4")
# Larger batches have a higher share of repeated words.
BATCH_BYTES = 4 << 20

# The pre-tokenization pattern for byte-level BPE. Each match is encoded independently.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Each task caches token ids for the first chunks it sees, up to this many bytes of chunk text.
_CACHE_BYTES = 4 << 20
_CHUNKS_PER_CALL = 30_000

# The concatenated token ids of a batch of texts, and each text's offset into them.
Encoded = tuple[np.ndarray, np.ndarray]


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path to ``filename`` in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``.

    Operators read the file once and ship its contents with their tasks.
    """
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def split_into_chunks(texts: Texts) -> Spans:
    """Split texts where ASCII whitespace follows a known non-whitespace character.

    The byte-level split pattern never matches or looks ahead across such a boundary, so the chunks
    can be tokenized independently.
    """
    data = texts.data
    is_non_space = (data > 0x20) & (data < 0x7F)
    # U+00C0 to U+07FF contains no whitespace; these are the lead bytes of its two-byte encodings.
    is_non_space[1:] |= (data[:-1] >= 0xC3) & (data[:-1] <= 0xDF)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = is_non_space[:-1] & texts.is_space[1:]
    is_boundary[texts.offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return texts.spans(boundaries[:-1], boundaries[1:])


def pre_tokenize(texts: pa.Array) -> tuple[Texts, np.ndarray]:
    """Return the split pattern's matches, which cover every byte, and each text's byte offset."""
    batch = Texts.of(texts)
    split = regex.compile(SPLIT_PATTERN).findall
    characters = Texts(
        batch.data, np.flatnonzero(np.append(batch.data & 0xC0 != 0x80, True))
    )
    ascii_texts = Texts(
        _to_ascii_equivalents(characters),
        np.searchsorted(characters.offsets, batch.offsets),
    )
    matches = chain.from_iterable(
        map(split, ascii_texts.strings().to_numpy(zero_copy_only=False))
    )
    match_offsets = lengths_to_offsets(np.fromiter(map(len, matches), np.int64))
    return Texts(batch.data, characters.offsets[match_offsets]), batch.offsets


def _to_ascii_equivalents(characters: Texts) -> np.ndarray:
    """Map each character to an ASCII character that the split pattern treats the same way.

    Letters and numbers are classified with Arrow. The regex package uses a newer Unicode version
    than the tokenizer libraries, and would split differently around recently added characters.
    """
    ascii_codes = characters.data[characters.offsets[:-1]]
    non_ascii_idx = np.flatnonzero(ascii_codes >= 0x80)
    non_ascii_chars = characters.strings().take(non_ascii_idx)
    predicates = {
        "x": pc.utf8_is_alpha,
        "0": pc.utf8_is_numeric,
        "\t": pc.utf8_is_space,
    }
    masks = [
        predicate(non_ascii_chars).to_numpy(zero_copy_only=False)
        for predicate in predicates.values()
    ]
    ascii_codes[non_ascii_idx] = np.select(masks, list(map(ord, predicates)), ord("#"))
    return ascii_codes


class ChunkTokenizer:
    """Tokenizes texts with a per-task cache, calling the encoder only for uncached chunks."""

    def __init__(self, encode_chunks: Callable[[pa.Array], Encoded]):
        self._encode_chunks = encode_chunks
        self._known = self._known_ids = pa.array([], pa.large_binary())

    def __call__(self, texts: Texts) -> Encoded:
        # Release unused memory from the previous batch so that it doesn't add to peak usage.
        pa.default_memory_pool().release_unused()
        chunks = split_into_chunks(texts)
        dictionary, codes = chunks.distinct(first=self._known)
        uncached = dictionary[len(self._known) :].view(pa.large_string())
        batches = (
            uncached[i : i + _CHUNKS_PER_CALL]
            for i in range(0, len(uncached), _CHUNKS_PER_CALL)
        )
        new_ids = (binary_array(*self._encode_chunks(batch)) for batch in batches)
        token_ids = pa.concat_arrays([self._known_ids, *new_ids])
        n_cached = (
            np.searchsorted(Texts.of(dictionary).offsets, _CACHE_BYTES, side="right")
            - 1
        )
        self._known, self._known_ids = dictionary[:n_cached], token_ids[:n_cached]
        encoded = Texts.of(token_ids.take(codes))
        return (
            encoded.data.view(TOKEN_DTYPE),
            encoded.offsets[chunks.offsets] // TOKEN_DTYPE.itemsize,
        )
