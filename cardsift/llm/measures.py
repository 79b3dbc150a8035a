"""Document-level text metrics, used by both the quality rules and the quality classifier."""

import string

import numpy as np

from cardsift.llm.texts import HASH_MULTIPLIER, Spans, Texts

# Metric names and what each one counts. Words are delimited by ASCII whitespace.
TEXT_METRICS = {
    "n_words": "words",
    "word_chars": "code points in words",
    "n_symbols": "characters of #*$%&|<>",
    "n_dup_lines": "lines that have a word and equal an earlier line",
    "n_repeat_words": "words in 8-word windows that occur twice or more, the first time included",
    "n_lines": "lines that have a word",
    "dup_line_words": "words in the lines of n_dup_lines",
    "n_letters": "ASCII letters and all characters beyond ASCII",
    "n_capitals": "letters from A to Z",
    "n_digits": "digits from 0 to 9",
    "n_stops": "full stops and question marks",
    "n_commas": "commas",
    "n_exclamations": "exclamation marks",
    "n_broken": "control characters other than white space, and replacement characters",
    "n_distinct_words": "different words",
    "top_word_count": "occurrences of the most frequent word",
    "n_stutters": "words that equal the word before",
    "n_short_words": "words of at most three bytes",
    "longest_word": "bytes of the longest word",
}
SCHEMA = ", ".join(f"{name} long" for name in TEXT_METRICS)

_REPEAT_WINDOW = 8
_WHITESPACE_BYTES = set(b" \t\n\v\f\r")
_UTF8_LEADING_BYTES = {*range(0x80), *range(0xC0, 0x100)}
# The byte values counted by each byte-level metric.
_BYTE_CLASSES = {
    "word_chars": _UTF8_LEADING_BYTES - _WHITESPACE_BYTES,
    "n_symbols": b"#*$%&|<>",
    "n_letters": {*string.ascii_letters.encode(), *range(0xC0, 0x100)},
    "n_capitals": string.ascii_uppercase.encode(),
    "n_digits": string.digits.encode(),
    "n_stops": b".?",
    "n_commas": b",",
    "n_exclamations": b"!",
    "n_broken": {*range(0x20), 0x7F} - _WHITESPACE_BYTES,
}


def measure(texts: Texts) -> dict[str, np.ndarray]:
    """Compute every metric in :data:`TEXT_METRICS` for each text. All are 0 for an empty text."""
    words = texts.words()
    return {
        **_compute_character_metrics(texts),
        **_compute_word_metrics(words),
        **_compute_line_metrics(texts, words),
        **_compute_repetition_metrics(words),
    }


def _compute_character_metrics(texts: Texts) -> dict[str, np.ndarray]:
    bin_indices = (
        np.repeat(np.arange(len(texts)) << 8, np.diff(texts.offsets)) + texts.data
    )
    histogram = np.bincount(bin_indices, minlength=len(texts) << 8).reshape(-1, 256)
    counts = {
        name: histogram[:, list(byte_values)].sum(axis=1)
        for name, byte_values in _BYTE_CLASSES.items()
    }
    lead_positions = np.flatnonzero(texts.data == 0xEF)
    replacement_positions = lead_positions[
        (texts.data[lead_positions + 1] == 0xBF)
        & (texts.data[lead_positions + 2] == 0xBD)
    ]
    counts["n_broken"] += np.diff(np.searchsorted(replacement_positions, texts.offsets))
    return counts


def _compute_word_metrics(words: Spans) -> dict[str, np.ndarray]:
    n_texts = len(words.counts)
    word_lengths = words.ends - words.starts
    # Pack the text index above a 50-bit word hash so that one sort counts the words of all texts.
    keys = words.owners << 50 | (words.hashes >> np.uint64(14)).astype(np.int64)
    distinct_keys, occurrences = np.unique(keys, return_counts=True)
    top_count = np.zeros(n_texts, np.int64)
    max_length = np.zeros(n_texts, np.int64)
    np.maximum.at(top_count, distinct_keys >> 50, occurrences)
    np.maximum.at(max_length, words.owners, word_lengths)
    return {
        "n_words": words.counts,
        "n_distinct_words": np.bincount(distinct_keys >> 50, minlength=n_texts),
        "top_word_count": top_count,
        "n_stutters": words.count(np.flatnonzero(keys[1:] == keys[:-1])),
        "n_short_words": words.count(word_lengths <= 3),
        "longest_word": max_length,
    }


def _compute_line_metrics(texts: Texts, words: Spans) -> dict[str, np.ndarray]:
    lines = texts.runs(texts.data != ord("\n"))
    word_counts = np.searchsorted(words.starts, lines.ends) - np.searchsorted(
        words.starts, lines.starts
    )
    is_duplicate = word_counts > 0
    is_duplicate[
        np.unique(_salt_hashes_by_text(lines.hashes, lines.owners), return_index=True)[
            1
        ]
    ] = False
    dup_line_words = np.bincount(
        lines.owners[is_duplicate], word_counts[is_duplicate], len(texts)
    )
    return {
        "n_lines": lines.count(word_counts > 0),
        "n_dup_lines": lines.count(is_duplicate),
        "dup_line_words": dup_line_words.astype(np.int64),
    }


def _compute_repetition_metrics(words: Spans) -> dict[str, np.ndarray]:
    window_starts, hashes = words.windows(_REPEAT_WINDOW)
    keys = _salt_hashes_by_text(hashes, words.owners[window_starts])
    order = np.argsort(keys)
    duplicate_indices = np.flatnonzero(np.diff(keys[order]) == 0)
    repeat_starts = window_starts[
        order[np.concatenate([duplicate_indices, duplicate_indices + 1])]
    ]
    is_repeated = np.zeros(len(words), bool)
    for offset in range(_REPEAT_WINDOW):
        is_repeated[repeat_starts + offset] = True
    return {"n_repeat_words": words.count(is_repeated)}


def _salt_hashes_by_text(hashes: np.ndarray, text_indices: np.ndarray) -> np.ndarray:
    """Salt hashes with their text index so that they only match within the same text."""
    return hashes + text_indices.astype(np.uint64) * HASH_MULTIPLIER
