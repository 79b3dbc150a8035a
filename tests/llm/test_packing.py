"""Tests that bin completion finds optimal packings and that packing preserves every document."""

import random
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from cardsift.llm.bin_completion import (
    best_fit,
    lower_bound,
    plan_packing,
    sequences_in,
)
from cardsift.llm.packing import assemble_sequences, tokenize_and_split, pack
from cardsift.llm.vocabulary import resolve_tokenizer_path
from cardsift.sources.tables import create_small_dataframe
from tests.comparing import to_sorted_rows
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, make_prose

PIECES_SCHEMA = "doc_id long, piece int, length long"


def brute_force_min_bins(lengths, capacity):
    @cache
    def find_min_bins(n_placed, loads):
        if n_placed == len(lengths):
            return len(loads)
        length = lengths[n_placed]
        return min(
            find_min_bins(
                n_placed + 1,
                tuple(sorted((*loads[:i], load + length, *loads[i + 1 :]))),
            )
            for i, load in enumerate((*loads, 0))
            if load + length <= capacity
        )

    return find_min_bins(0, ())


def assert_valid_packing(plan, lengths, capacity):
    packed_counts = Counter()
    for pattern, repeats in plan:
        assert 0 < sum(length * copies for length, copies in pattern) <= capacity
        for length, copies in pattern:
            packed_counts[length] += copies * repeats
    assert packed_counts == Counter(lengths)


def test_small_instances_are_solved_optimally():
    rng, n_improved = random.Random(1), 0
    for _ in range(400):
        capacity = rng.choice([20, 31])
        min_length, max_length = rng.choice(
            [(1, capacity), (4, capacity // 2), (5, 14)]
        )
        lengths = [
            rng.randint(min_length, max_length) for _ in range(rng.randint(1, 10))
        ]
        counts = np.bincount(lengths, minlength=capacity + 1)

        plan = plan_packing(Counter(lengths), capacity, 10**6)
        greedy_plan = best_fit(counts)

        assert_valid_packing(plan, lengths, capacity)
        assert_valid_packing(greedy_plan, lengths, capacity)
        assert (
            lower_bound(counts)
            <= sequences_in(plan)
            == brute_force_min_bins(lengths, capacity)
        )
        n_improved += sequences_in(plan) < sequences_in(greedy_plan)
    assert n_improved > 5


def test_histogram_best_fit_matches_per_piece_best_fit():
    rng = random.Random(2)
    lengths = [rng.randint(1, 70) for _ in range(2_000)]
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        remaining = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=100,
        )
        if remaining < 100:
            remaining_capacities.remove(remaining)
        remaining_capacities.append(remaining - length)

    assert sequences_in(best_fit(np.bincount(lengths, minlength=101))) == len(
        remaining_capacities
    )


def test_planning_scales_to_billions_of_pieces_and_stays_valid_with_zero_budget():
    histogram = {5: 2 * 10**9, 4: 2 * 10**9, 3: 2 * 10**9}

    greedy_plan, optimized_plan = (
        plan_packing(histogram, 12, budget) for budget in (0, 100)
    )

    assert_valid_packing(greedy_plan, histogram, 12)
    assert sequences_in(greedy_plan) > sequences_in(optimized_plan) == 2 * 10**9


def test_documents_round_trip_through_packed_sequences_without_gaps(spark):
    path = resolve_tokenizer_path("byte_bpe_50k.json")
    tokenizer = Tokenizer.from_file(str(path))
    tokenizer.encode_special_tokens = True
    texts = [
        *EDGE_CASE_TEXTS,
        " the" * 63,
        " the" * 64,
        *(make_prose(n, n) for n in range(1, 90, 3)),
    ]
    docs = make_documents(spark, texts).selectExpr(
        "*", "0 AS piece", "'x' AS length", "1 AS offset"
    )

    packed = pack(tokenize_and_split(docs, path, end_id=2, capacity=64), capacity=64)

    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    reconstructed_ids = defaultdict(list)
    for row in packed.orderBy("doc_id", "piece").collect():
        assert row.start == len(reconstructed_ids[row.doc_id]) and (
            row.piece == 0 or row.length == 64
        )
        ids = np.frombuffer(sequences[row.sequence_id].ids, "<u4")
        reconstructed_ids[row.doc_id] += ids[
            row.offset : row.offset + row.length
        ].tolist()
    expected = [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]
    assert list(reconstructed_ids.values()) == expected
    assert all(len(row.ids) == 4 * row.n_tokens <= 4 * 64 for row in sequences.values())
    assert sorted(sequences) == list(range(len(sequences)))
    assert len(sequences) <= sum(map(len, expected)) / 64 + 2


def test_packs_skewed_lengths_duplicates_and_null_ids_regardless_of_partitioning(spark):
    rows = [(n, 0, 3 if n % 3 else 1 + n % 10) for n in range(3_000)]
    rows += [(None, 0, 3), (1, 0, 3)] * 9
    pieces = create_small_dataframe(spark, rows, PIECES_SCHEMA)

    packed = to_sorted_rows(
        pack(pieces, 10).select("sequence_id", "offset", *pieces.columns)
    )

    sequence_lengths = Counter()
    for sequence_id, offset, _, _, length in packed:
        assert offset == sequence_lengths[sequence_id] <= 10 - length
        sequence_lengths[sequence_id] += length
    assert Counter(row[2:] for row in packed) == Counter(rows)
    repacked = pack(pieces.repartition(5), 10)
    assert (
        to_sorted_rows(repacked.select("sequence_id", "offset", *pieces.columns))
        == packed
    )


def test_packing_with_duplicate_ids_is_independent_of_row_order(spark):
    rows = [(None, 0, 4, bytes([n])) for n in range(20)]

    forward_df, reversed_df = (
        pack(
            create_small_dataframe(spark, input_rows, f"{PIECES_SCHEMA}, ids binary"),
            10,
        )
        for input_rows in (rows, rows[::-1])
    )

    assert to_sorted_rows(forward_df) == to_sorted_rows(reversed_df)


@pytest.mark.parametrize("length", [0, 11, None])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="between 1 and 10"):
        pack(create_small_dataframe(spark, [(1, 0, length)], PIECES_SCHEMA), 10)


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        tokenize_and_split(
            make_documents(spark, ["a"]), resolve_tokenizer_path("word_bpe_49k.json"), 2
        )
