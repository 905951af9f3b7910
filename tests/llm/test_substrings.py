"""Test substring deduplication against brute-force n-gram counts."""

from collections import Counter

import pytest

from larder.llm.de_bruijn import find_repeated_paths
from larder.llm.runtime import text_key
from larder.llm.substrings import remove_repeats, find_repeated_spans
from larder.sources.scratch import materialize
from tests.llm.brute_force import find_repeated_word_positions
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_near_duplicate,
    preserves_conflicting_columns,
    generate_text,
    table,
    with_conflicting_columns,
    split_words,
)


@pytest.fixture(scope="module")
def rows():
    """Build passages near the window size, boilerplate, near and exact duplicates, and texts with internal repetition."""
    texts = []
    for length in (34, 35, 36, 70):
        passage = generate_text(length, length)
        texts.append(f"{generate_text(1000 + length, 20)} {passage}")
        texts.append(
            passage.replace(" ", " \n") + f"\t{generate_text(2000 + length, 20)}"
        )
    texts += [
        f"{generate_text(seed, seed % 50)} {generate_text(1, 60)} {generate_text(-seed - 5000, seed % 7)}"
        for seed in range(100, 200)
    ]
    texts += (
        [make_near_duplicate(generate_text(2, 400), seed, 3) for seed in range(12)]
        + [generate_text(3, 40)] * 2
        + [generate_text(4, 50)] * 60
    )
    texts += [
        "la " * 35,
        "do " * 36,
        "re mi " * 3000,
        f"{generate_text(5, 40)} between {generate_text(5, 40)}",
    ]
    texts += [
        generate_text(6, 60_000),
        generate_text(6, 60_000)[100_000:101_000],
        generate_text(7, 3000, vocabulary=2),
    ]
    return list(enumerate(texts)) + EDGE_CASE_ROWS


@pytest.mark.parametrize("window", [35, 12, 2])
def test_removes_exactly_the_words_in_repeated_windows(spark, rows, window):
    cleaned = remove_repeats(
        with_conflicting_columns(table(spark, rows)), window=window
    ).collect()
    expected = Counter()
    for (doc_id, text), removed_positions in zip(
        rows, find_repeated_word_positions([text for _, text in rows], window)
    ):
        remaining_words = tuple(
            word
            for position, word in enumerate(split_words(text))
            if position not in removed_positions
        )
        expected[
            doc_id,
            len(remaining_words) + len(removed_positions),
            len(removed_positions),
            remaining_words,
        ] += 1
    assert (
        Counter(
            (row.doc_id, row.n_words, row.n_removed, tuple(split_words(row.text)))
            for row in cleaned
        )
        == expected
    )
    assert {row[:2] for row in cleaned if row.n_removed == 0} <= set(rows)
    assert preserves_conflicting_columns(cleaned)


def test_resolves_edge_hash_collisions_by_comparing_text(spark, rows):
    docs = table(spark, rows)
    span_rows = (
        docs.withColumn("key", text_key())
        .join(find_repeated_spans(docs, edge_bits=6), "key", "left")
        .collect()
    )
    covered_positions = [
        {position for span in row.spans or [] for position in range(*span)}
        for row in span_rows
    ]
    assert covered_positions == find_repeated_word_positions(
        [row.text for row in span_rows], 35
    )


def test_repeated_path_splits_only_at_branch_point(spark):
    passage = generate_text(1, 300).split()
    rows = [
        (b"a", " ".join(passage)),
        (b"b", " ".join(["lead", *passage])),
        (b"c", " ".join([*passage[:100], "away"])),
    ]
    paths = find_repeated_paths(
        table(spark, rows, "key binary, text string"), 35, materialize
    ).collect()
    assert len({row.path for row in paths}) == 2
    assert sorted((bytes(row.key), row.start, row.n_edges) for row in paths) == [
        (b"a", 0, 66),
        (b"a", 66, 200),
        (b"b", 1, 66),
        (b"b", 67, 200),
        (b"c", 0, 66),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeats(table(spark, [])).collect() == []
