"""Substring deduplication by sliding sentence spans.

Every sentence starts and ends a span of several consecutive sentences. Spans are matched by hash
across the corpus, and the sentences covered by any occurrence after the first are removed.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    arrow_udf,
    asc_nulls_last,
    coalesce,
    col,
    collect_set,
    rank,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cardsift.llm.batches import (
    to_record_batch,
    iter_text_slices,
    sanitize_utf8,
    with_struct_fields,
)
from cardsift.llm.groups import document_key
from cardsift.llm.texts import (
    HASH_MULTIPLIER,
    Spans,
    Texts,
    mix64,
    offsets_to_parent_indices,
)

# Sentences with more words than this are split.
MAX_SENTENCE_WORDS = 12
# Slices of this size are deduplicated locally before the shuffle.
_SLICE_BYTES = 4 << 20
_SPAN_SCHEMA = "span long, start int, end int, seen_before boolean"
_REMOVED_RANGES_TYPE = "array<struct<start int, end int>>"


def remove_duplicate_spans(
    docs: DataFrame, min_sentences: int = 3, min_words: int = 25
) -> DataFrame:
    """Remove passages from each ``text`` that already occur earlier in the corpus.

    Occurrences are ordered by ``doc_id`` (nulls last), then by position in the text. Matching is
    exact except for whitespace between words. Null texts and texts shorter than one span are
    unchanged, and fully duplicated texts become empty. Rows with the same id and text are treated
    as one document and get the same result.

    With the defaults, every verbatim duplicate of 49 words or more is detected, even mid-sentence,
    and at most 12 words remain at either end of it.

    All rows and columns are preserved. Adds ``removed`` (the removed byte ranges) and
    ``n_chars_removed`` (their character count), overwriting any columns with those names.

    Args:
        min_sentences: minimum number of sentences per span.
        min_words: minimum number of words per span. Spans are extended by whole sentences to reach
            it, so short common phrases are preserved.
    """
    ranges_df = find_duplicate_ranges(docs, min_sentences, min_words)
    doc_ranges_df = ranges_df.groupBy("document").agg(
        array_sort(collect_set(struct("start", "end"))).alias("ranges")
    )
    keyed_df = docs.select(struct("*").alias("row"), document_key().alias("document"))
    joined_df = keyed_df.join(doc_ranges_df, "document", "left")
    # Only texts with ranges to remove are sent to Python.
    edited = _remove_ranges(
        when(col("ranges").isNotNull(), sanitize_utf8("row.text")), col("ranges")
    )
    updated_row = (
        col("row")
        .withField("text", coalesce("text", "row.text"))
        .withField("removed", col("removed"))
        .withField("n_chars_removed", col("n_chars"))
    )
    return (
        with_struct_fields(joined_df, edited)
        .select(updated_row.alias("row"))
        .select("row.*")
    )


def find_duplicate_ranges(
    docs: DataFrame, min_sentences: int, min_words: int
) -> DataFrame:
    """Return (``document``, ``start``, ``end``) ranges covering span occurrences after the first.

    Each task first deduplicates spans within slices of a few megabytes. Local duplicates need no
    global comparison, so they are merged and salted by document. This limits skew: a passage that
    appears in every document sends only one row per slice to the partition for its hash.
    """
    keyed_df = docs.select(
        document_key().alias("document"), sanitize_utf8().alias("text")
    )
    corpus_order = asc_nulls_last("doc_id"), "variant"
    # Local deduplication determines each span's shuffle partition, so a retried task must produce
    # the same slices regardless of input row order.
    keyed_df = keyed_df.select("document.*", "text").sortWithinPartitions(*corpus_order)
    schema = StructType(
        keyed_df.schema.fields[:2] + StructType.fromDDL(_SPAN_SCHEMA).fields
    )
    arrow_schema = to_arrow_schema(schema)

    def hash_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in map(_deduplicate_documents, batches):
            for row_offset, texts in iter_text_slices(batch["text"], _SLICE_BYTES):
                text_idx, spans = _deduplicate_local_spans(
                    texts, *sliding_spans(texts, min_sentences, min_words)
                )
                keys = {
                    name: batch[name].take(text_idx + row_offset)
                    for name in ("doc_id", "variant")
                }
                yield to_record_batch({**keys, **spans}, arrow_schema)

    salt = when(col("seen_before"), F.hash("doc_id", "variant"))
    span_window = Window.partitionBy("span", salt).orderBy(*corpus_order, "start")
    return (
        keyed_df.mapInArrow(hash_spans, schema)
        .withColumn("turn", rank().over(span_window))
        .where("seen_before OR turn > 1")
        .select(struct("doc_id", "variant").alias("document"), "start", "end")
    )


def sentence_offsets(texts: Texts, words: Spans) -> np.ndarray:
    """Return the index of each sentence's first word, followed by the total word count.

    A sentence ends at a line end, or at ``.``, ``!`` or ``?`` with an optional closing quote or
    bracket. In any 12-word window with no such boundary, the word with the lowest hash also ends a
    sentence (Schleimer, Wilkerson and Aiken, "Winnowing", 2003). A passage is therefore split the
    same way in any context, from the boundary chosen in its first 12 words to that in its last 12.
    """
    data, n_words = texts.data, len(words)
    has_closing_mark = np.isin(data[words.ends - 1], list(b"\"')]")) & (
        words.ends - words.starts > 1
    )
    is_last = np.append(
        np.isin(data[words.ends - 1 - has_closing_mark], list(b".!?")), False
    )
    is_last[np.searchsorted(words.starts, np.flatnonzero(data == ord("\n"))) - 1] = True
    is_last[words.offsets - 1] = True
    hashes = np.where(is_last[:n_words], np.uint64(0), words.hashes)
    window_minima = _rolling_reduce(np.minimum, np.pad(hashes, MAX_SENTENCE_WORDS - 1))
    is_window_minimum = hashes == _rolling_reduce(np.maximum, window_minima)
    return np.append(0, np.flatnonzero(is_window_minimum) + 1)


def sliding_spans(
    texts: Texts, min_sentences: int, min_words: int
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Return each span's text index, along with its hash (``span``), ``start`` and ``end``.

    A span's byte range includes trailing whitespace.
    """
    words = texts.words()
    offsets = sentence_offsets(texts, words)
    positions = (
        np.arange(len(words)) - offsets[offsets_to_parent_indices(offsets)]
    ).astype(np.uint64)
    prefix_sums = np.append(
        np.uint64(0), mix64(words.hashes + positions * HASH_MULTIPLIER).cumsum()
    )
    sentence_hashes = np.diff(prefix_sums[offsets])

    starts, ends = _find_minimal_windows(offsets, min_sentences, min_words)
    text_idx = words.owners[offsets[starts]]
    in_bounds = offsets[ends] <= words.offsets[text_idx + 1]
    starts = starts[in_bounds]
    ends = ends[in_bounds]
    text_idx = text_idx[in_bounds]

    hashes = np.zeros(len(starts), np.uint64)
    active = np.arange(len(starts))
    step = 0
    while len(active := active[starts[active] + step < ends[active]]):
        hashes[active] = mix64(hashes[active] + sentence_hashes[starts[active] + step])
        step += 1
    next_word_starts = np.append(words.starts, len(texts.data))[offsets[ends]]
    return text_idx, {
        "span": hashes.view(np.int64),
        "start": words.starts[offsets[starts]] - texts.offsets[text_idx],
        "end": np.minimum(next_word_starts, texts.offsets[text_idx + 1])
        - texts.offsets[text_idx],
    }


def _rolling_reduce(ufunc: np.ufunc, values: np.ndarray) -> np.ndarray:
    """Reduce each sliding window of ``MAX_SENTENCE_WORDS`` values with ``ufunc``."""
    n_windows = len(values) - MAX_SENTENCE_WORDS + 1
    return reduce(
        ufunc, (values[shift:][:n_windows] for shift in range(MAX_SENTENCE_WORDS))
    )


def _deduplicate_local_spans(
    texts: Texts, text_idx: np.ndarray, spans: dict[str, np.ndarray]
) -> tuple[np.ndarray, dict[str, np.ndarray]]:
    """Keep the first span per hash and merge the duplicates into ranges flagged ``seen_before``."""
    seen_before = np.ones(len(text_idx), bool)
    seen_before[np.unique(spans["span"], return_index=True)[1]] = False
    dup_idx = np.flatnonzero(seen_before)
    # Leave a one-byte gap between texts so that ranges never merge across a text boundary.
    shift = texts.offsets[text_idx[dup_idx]] + text_idx[dup_idx]
    first_idx, merged_ends = _merge_intervals(
        spans["start"][dup_idx] + shift, spans["end"][dup_idx] + shift
    )
    keep_mask = ~seen_before
    ends = spans["end"].copy()
    keep_mask[dup_idx[first_idx]], ends[dup_idx[first_idx]] = (
        True,
        merged_ends - shift[first_idx],
    )
    columns = {**spans, "end": ends, "seen_before": seen_before}
    return text_idx[keep_mask], {
        name: values[keep_mask] for name, values in columns.items()
    }


def _merge_intervals(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Merge sorted intervals that overlap or touch; return each group's first index and end."""
    max_ends = np.append(-1, np.maximum.accumulate(ends))
    first_idx = np.flatnonzero(starts > max_ends[:-1])
    return first_idx, max_ends[np.append(first_idx, len(starts))[1:]]


def _find_minimal_windows(
    offsets: np.ndarray, min_sentences: int, min_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shortest windows starting and ending at each sentence, sorted and deduplicated.

    Both directions are needed to cover a duplicate passage from its first sentence to its last.
    """
    boundaries = np.arange(len(offsets))
    forward_ends = np.maximum(
        boundaries + min_sentences, np.searchsorted(offsets, offsets + min_words)
    )
    backward_starts = np.searchsorted(offsets, offsets - min_words, side="right") - 1
    starts = np.append(
        boundaries, np.minimum(boundaries - min_sentences, backward_starts)
    )
    ends = np.append(forward_ends, boundaries)
    packed = np.sort((starts << 32 | ends)[(starts >= 0) & (ends < len(offsets))])
    packed = packed[np.diff(packed, prepend=-1) > 0]
    return packed >> 32, packed & 0xFFFFFFFF


def _deduplicate_documents(batch: pa.RecordBatch) -> pa.RecordBatch:
    keys = ["doc_id", "variant"]
    indexed = pa.table(batch.select(keys)).append_column("row", [np.arange(len(batch))])
    first_rows = indexed.group_by(keys, use_threads=False).aggregate([("row", "min")])
    return batch.take(np.sort(first_rows["row_min"].to_numpy()))


def _remove_ranges(text: Column, ranges: Column) -> Column:
    """Return a struct of the remaining text, merged removed ranges and removed character count."""
    schema = StructType.fromDDL(
        f"text string, removed {_REMOVED_RANGES_TYPE}, n_chars long"
    )
    result_type = pa.struct(to_arrow_schema(schema))

    @arrow_udf(schema)
    def remove_ranges_udf(texts: pa.Array, range_lists: pa.Array) -> pa.Array:
        offsets = range_lists.offsets.to_numpy()
        starts, ends = (
            range_lists.values.field(name).to_numpy() for name in ("start", "end")
        )
        results = [
            (
                (None, [], 0)
                if text is None
                else _remove_text_ranges(text, starts[low:high], ends[low:high])
            )
            for text, low, high in zip(
                texts.to_pylist(), offsets[:-1], offsets[1:], strict=True
            )
        ]
        return pa.array(results, result_type)

    return remove_ranges_udf(text, ranges)


def _remove_text_ranges(
    text: str, starts: np.ndarray, ends: np.ndarray
) -> tuple[str, list, int]:
    first_idx, ends = _merge_intervals(starts, ends)
    data, starts, ends = text.encode(), starts[first_idx].tolist(), ends.tolist()
    remaining = b"".join(
        data[end:start] for end, start in zip([0, *ends], [*starts, None])
    ).decode()
    return remaining, list(zip(starts, ends)), len(text) - len(remaining)
