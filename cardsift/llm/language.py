"""Compression-based language identification.

Each language is modelled as a zstandard raw-content dictionary. A text is assigned the language
whose dictionary compresses it best, unless the margin over the runner-up is too small.
"""

from collections.abc import Mapping
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    collect_list,
    desc,
    explode,
    lit,
    lower,
    octet_length,
    regexp_extract_all,
    sort_array,
    struct,
    xxhash64,
)

from cardsift.llm.batches import Columns, map_texts, sanitize_utf8, with_struct_fields
from cardsift.llm.sampling import bounded_sample
from cardsift.llm.texts import Texts

UNDETERMINED = "und"

# Texts are compressed in windows of this size. In larger windows, most back-references would
# point to the text itself rather than the dictionary.
_WINDOW_BYTES = 1024
# Very short inputs are stored uncompressed regardless of the dictionary. Padding prevents that.
_PADDING = b" " * 32
# Pattern for dictionary words; scripts without spaces are split every 16 letters.
_WORD = r"[\p{L}\p{M}]{1,16}"


def fit_dictionaries(
    labelled_df: DataFrame, *, max_examples: int = 1000, dictionary_bytes: int = 1 << 16
) -> dict[str, bytes]:
    """Build a dictionary for each non-null ``lang`` from the most common words in its ``text``.

    Words with the highest document frequency come last, where back-references are cheapest.
    Duplicate texts count once, and null texts are ignored.

    Args:
        max_examples: maximum sample size per language. Up to 500 languages are supported.
    """
    keyed_df = (
        labelled_df.select("lang", "text")
        .dropna()
        .withColumn("key", xxhash64("lang", "text"))
    )
    sample_df = bounded_sample(keyed_df, "key", max_examples, by="lang")
    words = array_distinct(regexp_extract_all(lower(sanitize_utf8()), lit(_WORD), 0))
    frequency_window = Window.partitionBy("lang").orderBy(
        desc("count"), xxhash64("word"), "word"
    )
    top_words_df = (
        sample_df.repartition(
            sample_df.sparkSession.sparkContext.defaultParallelism, "key"
        )
        .select("lang", explode(words).alias("word"))
        .groupBy("lang", "word")
        .count()
        .withColumn("filled", F.sum(octet_length("word") + 1).over(frequency_window))
        .filter(col("filled") <= dictionary_bytes)
    )
    sorted_words = sort_array(collect_list(struct("filled", "word")), asc=False)["word"]
    rows = top_words_df.groupBy("lang").agg(array_join(sorted_words, " ")).collect()
    return {lang: f" {content} ".encode() for lang, content in rows}


def identify_language(
    docs_df: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = 0.02
) -> DataFrame:
    """Identify the language of each full ``text`` without a shuffle. Duplicates get equal results.

    Adds:
        best_lang: the language with the smallest compressed size, with ties broken by name. It is
            ``und`` if the text is null or has no letters, or if there are no dictionaries.
        margin: bytes saved as a fraction of the runner-up's compressed size.
        score: the normalised weight of ``best_lang`` among all languages, from 0 to 1.
        accepted_lang: ``best_lang``, or ``und`` if the margin is below ``min_margin`` or at most
            one byte, as with mixed-language texts and languages absent from the training data.
    """
    schema = "best_lang string, margin double, score double, accepted_lang string"
    return with_struct_fields(
        docs_df, map_texts(_CompressionClassifier(dictionaries, min_margin), schema)
    )


class _CompressionClassifier:
    def __init__(self, dictionaries: Mapping[str, bytes], min_margin: float):
        self._dictionaries = dict(sorted(dictionaries.items()))
        self._min_margin = min_margin

    @cached_property
    def _compressors(self) -> list[zstandard.ZstdCompressor]:
        """One compressor per language, then a no-dictionary baseline that the best must beat."""
        params = zstandard.ZstdCompressionParameters(
            format=zstandard.FORMAT_ZSTD1_MAGICLESS,
            strategy=zstandard.STRATEGY_GREEDY,
            window_log=20,
            hash_log=16,
            search_log=3,
            min_match=4,
            write_content_size=False,
        )
        compressors = []
        for content in [*self._dictionaries.values(), b""]:
            # zstandard ignores dictionary content shorter than eight bytes.
            raw_dict = zstandard.ZstdCompressionDict(
                content.rjust(16), zstandard.DICT_TYPE_RAWCONTENT
            )
            raw_dict.precompute_compress(compression_params=params)
            compressors.append(
                zstandard.ZstdCompressor(dict_data=raw_dict, compression_params=params)
            )
        return compressors

    def _encoded_sizes(self, texts: Texts) -> np.ndarray:
        normalised = _normalise_text(texts)
        data = normalised.data.tobytes()
        text_indices = []
        windows = []
        for text_idx, (start, end) in enumerate(pairwise(normalised.offsets.tolist())):
            for offset in range(start, max(end, start + 1), _WINDOW_BYTES):
                text_indices.append(text_idx)
                windows.append(
                    b" " + data[offset : min(offset + _WINDOW_BYTES, end)] + _PADDING
                )
        sizes = (
            [len(compressor.compress(window)) for window in windows]
            for compressor in self._compressors
        )
        return np.column_stack(
            [np.bincount(text_indices, size, len(texts)) for size in sizes]
        )

    def __call__(self, texts: Texts) -> Columns:
        languages = np.array([*self._dictionaries, UNDETERMINED], object)
        sizes = self._encoded_sizes(texts)
        best_idx = sizes[:, : max(len(self._dictionaries), 1)].argmin(axis=1)
        best_size = sizes[np.arange(len(texts)), best_idx]
        size_deltas = sizes - best_size[:, None]
        # Random variation grows with the square root of the size, so scale the deltas by it.
        weights = np.exp(np.minimum(-4 * size_deltas / np.sqrt(best_size)[:, None], 50))
        size_deltas[np.arange(len(texts)), best_idx] = np.inf
        has_letter = pc.match_substring_regex(texts.strings(), r"\pL").to_numpy(False)
        is_classifiable = has_letter & bool(self._dictionaries)
        bytes_saved = np.where(is_classifiable, size_deltas.min(axis=1).clip(0), 0)
        margin = bytes_saved / (best_size + bytes_saved)
        return {
            "best_lang": languages[np.where(is_classifiable, best_idx, -1)],
            "margin": margin,
            "score": is_classifiable / weights.sum(axis=1),
            "accepted_lang": languages[
                np.where((margin >= self._min_margin) & (bytes_saved > 1), best_idx, -1)
            ],
        }


def _normalise_text(texts: Texts) -> Texts:
    """Lowercase texts and collapse runs of ASCII punctuation, digits and whitespace to a space."""
    lowered = Texts.of(pc.utf8_lower(texts.strings()))
    data = lowered.data
    is_letter = ((data >= ord("a")) & (data <= ord("z"))) | (data >= 0x80)
    follows_letter = np.append(False, is_letter)
    follows_letter[lowered.offsets] = False
    keep_mask = is_letter | follows_letter[:-1]
    offsets = lowered.offsets - np.searchsorted(
        np.flatnonzero(~keep_mask), lowered.offsets
    )
    return Texts(np.where(is_letter, data, np.uint8(ord(" ")))[keep_mask], offsets)
