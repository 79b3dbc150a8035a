"""Byte-level BPE encoding and decoding of a text column, by monoid tree reduction.

:mod:`cardsift.llm.merge_tree` implements the tree within one match of the split pattern. Merges
never cross matches, so the boundary window between them is empty. Those upper levels of a text's
tree, like all levels when decoding, are plain concatenation and are vectorised over the batch.
"""

import base64
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from cardsift.llm.batches import Columns, map_texts, with_struct_fields
from cardsift.llm.merge_tree import TreeEncoder, build_token_table
from cardsift.llm.texts import Texts, binary_array, lengths_to_offsets
from cardsift.llm.vocabulary import BATCH_BYTES, ChunkTokenizer


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file: each line holds a base64 token and its rank, which is also its id."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


def encode(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add ``ids``, the token ids of the full ``text``. Null or empty text yields no tokens.

    Special tokens are treated as ordinary text. Every row is encoded within its partition,
    including duplicates, with no shuffle.
    """
    tokenizer = ChunkTokenizer(TreeEncoder(ranks))

    def encode_batch(texts: Texts) -> Columns:
        return {"ids": _to_token_id_lists(*tokenizer(texts))}

    return with_struct_fields(
        docs, map_texts(encode_batch, "ids array<int>", limit=BATCH_BYTES)
    )


def decode(encoded_df: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Add ``decoded``, the bytes decoded from ``ids``; a slice of ids may end mid-character.

    The result is null if the list is null, or contains a null or an out-of-vocabulary id.
    """
    token_table = build_token_table(ranks)

    @arrow_udf("binary")
    def decode_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            yield _concatenate_token_bytes(ids, token_table).cast(pa.binary())

    return encoded_df.withColumn("decoded", decode_batches("ids"))


def round_trip(docs: DataFrame, ranks: Mapping[bytes, int]) -> DataFrame:
    """Compute the result of :func:`encode` followed by :func:`decode` in a single Python UDF."""
    tokenizer = ChunkTokenizer(TreeEncoder(ranks))
    token_table = build_token_table(ranks)

    def encode_and_decode(texts: Texts) -> Columns:
        ids = _to_token_id_lists(*tokenizer(texts))
        return {"ids": ids, "decoded": _concatenate_token_bytes(ids, token_table)}

    return with_struct_fields(
        docs,
        map_texts(
            encode_and_decode, "ids array<int>, decoded binary", limit=BATCH_BYTES
        ),
    )


def _to_token_id_lists(ids: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), ids.view(np.int32))


def _concatenate_token_bytes(id_lists: pa.Array, token_table: pa.Array) -> pa.Array:
    """Gather all token bytes into one contiguous buffer and return each row as a slice of it."""
    unknown_id = len(token_table) - 1
    ids = id_lists.flatten().fill_null(unknown_id).to_numpy()
    tokens = token_table.take(np.where((ids < 0) | (ids > unknown_id), unknown_id, ids))
    offsets = lengths_to_offsets(pc.list_value_length(id_lists).fill_null(0).to_numpy())
    token_buffer = Texts.of(tokens)
    decoded = binary_array(token_buffer.data, token_buffer.offsets[offsets])
    null_indices = pc.indices_nonzero(tokens.is_null()).to_numpy().astype(np.int64)
    all_tokens_valid = pa.array(np.diff(np.searchsorted(null_indices, offsets)) == 0)
    return pc.if_else(pc.and_(id_lists.is_valid(), all_tokens_valid), decoded, None)
