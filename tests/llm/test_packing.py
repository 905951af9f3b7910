"""Test sequence packing plans against their length histograms, and packed pieces against the reference tokenizer."""

from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from larder.llm.packing import assemble_sequences, tokenize_into_pieces, pack_pieces
from larder.llm.patterns import (
    fit_repeat_counts,
    enumerate_full_patterns,
    plan_sequences,
)
from larder.llm.tokenizing import tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    preserves_conflicting_columns,
    generate_text,
    table,
    with_conflicting_columns,
)


def check_contiguous_sequences(packed_rows, capacity):
    sequences = defaultdict(list)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for rows in sequences.values():
        *offsets, end = accumulate((row.length for row in rows), initial=0)
        assert [row.offset for row in rows] == offsets and end <= capacity
    return sequences


@settings(max_examples=25, deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 0, 1, 2, 7, 1000, 10**10]), min_size=1, max_size=40)
)
def test_plan_has_exactly_one_slot_per_piece(counts):
    slots = [0] * (len(counts) + 1)
    for pattern, n_sequences in plan_sequences(np.array([0, *counts])):
        assert sum(length * n_pieces for length, n_pieces in pattern) <= len(counts)
        for length, n_pieces in pattern:
            slots[length] += n_pieces * n_sequences
    assert slots == [0, *counts]


def test_least_squares_finds_packing_missed_by_greedy_best_fit():
    histogram = np.bincount([4] * 100 + [3] * 200, minlength=11)
    patterns = enumerate_full_patterns(histogram)
    assert patterns.T.tolist() == [[4, 3, 3]]
    assert np.allclose(fit_repeat_counts(patterns, histogram), [100])
    assert plan_sequences(histogram) == [(((4, 1), (3, 2)), 100)]


def test_padding_overhead_is_negligible_for_realistic_histogram():
    lengths = np.random.default_rng(1).lognormal(5, 1, 50_000).astype(int) % 512 + 1
    n_sequences = sum(
        count for _, count in plan_sequences(np.bincount(lengths, minlength=513))
    )
    assert n_sequences <= 1.001 * lengths.sum() / 512


def test_packed_pieces_contain_every_token_exactly_once(spark):
    path = tokenizer_file("word_bpe_49k.json")
    rows = [
        (doc_id, generate_text(doc_id, doc_id % 30)) for doc_id in range(120)
    ] + EDGE_CASE_ROWS
    rows += [(500, generate_text(1, 20_000)), (501, "a " * 63), (502, "a " * 64)]
    packed = pack_pieces(
        tokenize_into_pieces(
            with_conflicting_columns(table(spark, rows)), path, capacity=64
        ),
        capacity=64,
    )

    tokenizer = Tokenizer.from_file(path)
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array(
            tokenizer.encode(text or "", add_special_tokens=False).ids + [0], "<u4"
        )
        expected.update(
            (doc_id, start // 64, start, ids[start : start + 64].tobytes())
            for start in range(0, len(ids), 64)
        )
    packed_rows = packed.collect()
    assert (
        Counter(
            (row.doc_id, row.piece, row.start, bytes(row.ids)) for row in packed_rows
        )
        == expected
    )
    expected_sequences = {
        sequence_id: b"".join(row.ids for row in pieces)
        for sequence_id, pieces in check_contiguous_sequences(packed_rows, 64).items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed).collect()
    } == expected_sequences


def test_packs_frequent_length_and_leaves_invalid_lengths_unassigned(spark):
    pieces = table(spark, [(3,)] * 3000 + [(None,), (0,), (11,)], "length bigint")
    packed_rows = pack_pieces(
        with_conflicting_columns(pieces.selectExpr("*", "'old' AS offset")), capacity=10
    ).collect()
    assert preserves_conflicting_columns(packed_rows)
    assert {row.length for row in packed_rows if row.sequence_id is None} == {
        None,
        0,
        11,
    }
    assert (
        len(
            check_contiguous_sequences(
                [row for row in packed_rows if row.length == 3], 10
            )
        )
        == 1000
    )


def test_empty_input_returns_no_pieces(spark):
    assert (
        pack_pieces(
            tokenize_into_pieces(table(spark, []), tokenizer_file("word_bpe_49k.json"))
        ).collect()
        == []
    )
