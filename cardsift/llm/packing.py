"""Best-fit packing of documents into training sequences, splitting only oversized documents.

:func:`tokenize_and_split` creates the pieces, :func:`pack` assigns them to sequences and
:func:`assemble_sequences` builds the sequences. Packing is planned globally from the corpus's
length histogram, so no capacity is wasted at partition boundaries.
"""

import json
from collections.abc import Sequence
from functools import cached_property
from itertools import pairwise
from math import isqrt
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    arrow_udf,
    col,
    collect_list,
    expr,
    row_number,
    struct,
    when,
)
from pyspark.sql.types import BinaryType, NumericType, StringType
from tokenizers import Tokenizer

from cardsift.functions.sql_text import quoted
from cardsift.llm.batches import Columns, explode_texts, with_struct_fields
from cardsift.llm.bin_completion import PackingPlan, plan_packing
from cardsift.llm.texts import (
    Texts,
    binary_array,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from cardsift.llm.vocabulary import (
    BATCH_BYTES,
    TOKEN_DTYPE,
    ChunkTokenizer,
    Encoded,
    pre_tokenize,
)
from cardsift.sources.workspace import materialize

CAPACITY = 1024

# Byte-level vocabularies map printable bytes to themselves and the rest to U+0100 and above.
_PRINTABLE = np.array(
    [chr(value).isprintable() and value != 0x20 for value in range(256)]
)
_ALPHABET = np.where(_PRINTABLE, np.arange(256), 0xFF + np.cumsum(~_PRINTABLE)).astype(
    "<u2"
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str | Path, end_id: int, capacity: int = CAPACITY
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split the result if it exceeds ``capacity``.

    Every piece after a document's first has exactly ``capacity`` tokens. A null or empty text
    yields one piece containing only the end token. Each row is treated as a document, even if its
    ``doc_id`` is null or duplicated; other columns are ignored. Special tokens in the input are
    encoded as plain text.

    Args:
        tokenizer_path: path to a byte-level BPE in the tokenizers library's JSON format.

    Returns:
        ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``,
        and ``ids`` as little-endian unsigned 32-bit integers.
    """
    tokenize = ChunkTokenizer(
        _ByteLevelTokenizer(Path(tokenizer_path).read_text("utf-8"))
    )

    def split_batch(texts: Texts) -> tuple[np.ndarray, Columns]:
        ids, offsets = tokenize(texts)
        ids = np.insert(ids, offsets[1:], end_id)
        doc_lengths = np.diff(offsets) + 1
        piece_offsets = lengths_to_offsets(-(-doc_lengths // capacity))
        doc_indices = offsets_to_parent_indices(piece_offsets)
        piece = np.arange(len(doc_indices)) - piece_offsets[doc_indices]
        first_length = ((doc_lengths - 1) % capacity + 1)[doc_indices]
        length = np.where(piece == 0, first_length, capacity)
        start = np.where(piece == 0, 0, first_length + (piece - 1) * capacity)
        piece_tokens = binary_array(ids, lengths_to_offsets(length))
        return doc_indices, {
            "piece": piece,
            "start": start,
            "length": length,
            "ids": piece_tokens,
        }

    schema = "piece int, start long, length long, ids binary"
    return explode_texts(
        docs.select("doc_id", "text"), split_batch, schema, BATCH_BYTES
    )


def pack(
    pieces: DataFrame, capacity: int = CAPACITY, max_completions: int = 5000
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` within it, both from 0 with no gaps.

    Pieces are shuffled once, along with any extra columns. Ties on length are broken by
    ``doc_id``, ``piece`` and then content, so the result does not depend on input partitioning or
    on row order in a retried task.

    Args:
        max_completions: the search budget for bin completion to improve on best fit. All pieces
            are assigned regardless of this value.

    Raises:
        ValueError: if a ``length`` is not between 1 and ``capacity``.
    """
    pieces = materialize(pieces.drop("_lane", "_before", "_rank"), "pieces")
    # Out-of-range lengths are grouped under null, so at most capacity + 1 rows are collected.
    valid_length = when(col("length").between(1, capacity), col("length"))
    histogram = dict(pieces.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length between 1 and {capacity}"
        )
    plan = plan_packing(histogram, capacity, max_completions)
    counts = [histogram.get(length, 0) for length in range(capacity + 1)]
    return with_struct_fields(
        _rank_by_length(pieces, counts), _lookup_placement(plan, counts)
    ).drop("_rank")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one row per sequence: ``ids``, ``n_tokens``, and per-piece ``doc_ids`` and ``offsets``.

    The offsets mark where attention masks reset. Each group holds at most one sequence's tokens.
    """
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    sequences = packed.groupBy("sequence_id").agg(
        sorted_pieces.alias("parts"), F.sum("length").alias("n_tokens")
    )
    return sequences.select(
        "sequence_id",
        expr("aggregate(parts.ids, X'', (so_far, more) -> concat(so_far, more))").alias(
            "ids"
        ),
        "n_tokens",
        col("parts.doc_id").alias("doc_ids"),
        col("parts.offset").alias("offsets"),
    )


class _ByteLevelTokenizer:
    """A byte-level tokenizer, loaded lazily from its JSON definition on first use in a task.

    Pre-tokens are passed directly to the BPE model. The library's own pre-tokenizer is several
    times slower because it tracks the source offset of each character.
    """

    def __init__(self, definition: str):
        config = json.loads(definition)
        pre_tokenizer = config.get("pre_tokenizer") or {}
        if (
            config.get("normalizer")
            or pre_tokenizer.get("type") != "ByteLevel"
            or pre_tokenizer.get("add_prefix_space")
            or not pre_tokenizer.get("use_regex", True)
            or not all(token["special"] for token in config.get("added_tokens", ()))
        ):
            raise ValueError(
                "only a plain byte-level tokenizer can be applied word by word"
            )
        self._definition = definition

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        vocabulary = self._tokenizer.get_vocab()
        return np.bincount(
            list(vocabulary.values()), list(map(len, vocabulary))
        ).astype(np.int64)

    def __call__(self, chunks: pa.Array) -> Encoded:
        pre_tokens, chunk_starts = pre_tokenize(chunks)
        mapped_text = _ALPHABET[pre_tokens.data].tobytes().decode("utf-16-le")
        offsets = pre_tokens.offsets.tolist()
        encoded = map(
            self._tokenizer.model.tokenize,
            (mapped_text[a:b] for a, b in pairwise(offsets)),
        )
        ids = np.array(
            [token.id for tokens in encoded for token in tokens], TOKEN_DTYPE
        )
        return ids, np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), chunk_starts
        )


def _rank_by_length(pieces: DataFrame, counts: Sequence[int]) -> DataFrame:
    """Add ``_rank``, a zero-based row number among pieces of the same length.

    The n pieces of each length are salted into about sqrt(n) buckets. Each bucket is ranked
    separately, then offset by the row count of the preceding buckets. No window partition has more
    than about sqrt(n) rows.
    """
    salt_counts_sql = ", ".join(str(isqrt(count) + 1) for count in counts)
    salt = expr(f"pmod(xxhash64(doc_id, piece), array({salt_counts_sql})[int(length)])")
    salted = pieces.withColumn("_lane", salt)
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("_lane"))
    bucket_offsets = (
        salted.groupBy("length", "_lane")
        .count()
        .select("length", "_lane", (running_count - col("count")).alias("_before"))
    )
    sortable_types = BinaryType | NumericType | StringType
    sortable_cols = (
        field.name
        for field in pieces.schema
        if isinstance(field.dataType, sortable_types)
    )
    sort_keys = map(quoted, dict.fromkeys(["doc_id", "piece", *sortable_cols]))
    bucket_rank = row_number().over(
        Window.partitionBy("length", "_lane").orderBy(*sort_keys)
    )
    return salted.join(bucket_offsets, ["length", "_lane"]).select(
        pieces["*"], (col("_before") + bucket_rank - 1).alias("_rank")
    )


def _lookup_placement(plan: PackingPlan, counts: Sequence[int]) -> Column:
    """Look up each piece's sequence id and offset in ``plan`` by its length and rank."""
    slots, sequence_id = [], 0
    for pattern, repeats in plan:
        offset = 0
        for length, copies in pattern:
            slots.append((length, sequence_id, offset, copies, copies * repeats))
            offset += length * copies
        sequence_id += repeats
    _, sequence_ids, offsets, copies, sizes = (
        np.array(sorted(slots), np.int64).reshape(-1, 5).T
    )
    # With all pieces sorted by length and rank, each slot covers a contiguous range.
    slot_starts = lengths_to_offsets(sizes)
    length_starts = lengths_to_offsets(np.array(counts))

    @arrow_udf("sequence_id long, offset long")
    def get_placement(lengths: pa.Array, ranks: pa.Array) -> pa.Array:
        length = lengths.to_numpy()
        position = length_starts[length] + ranks.to_numpy()
        slot = np.searchsorted(slot_starts, position, side="right") - 1
        repeat_index, copy_index = np.divmod(position - slot_starts[slot], copies[slot])
        placement = [
            sequence_ids[slot] + repeat_index,
            offsets[slot] + copy_index * length,
        ]
        return pa.StructArray.from_arrays(placement, ["sequence_id", "offset"])

    return get_placement("length", "_rank")
