"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import pytest

from larder.llm.jaccard import drop_near_duplicates, similarity_groups, similarity_join
from larder.llm.shingles import Shingling
from tests.llm import brute_force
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
    """Build many near duplicates around the threshold, a transitive chain, shared boilerplate and dense random overlaps."""
    base = generate_text(1, 120)
    boilerplate = generate_text(2, 80)
    words = generate_text(3, 500).split()
    long_text = generate_text(4, 30_000)
    rng = random.Random(5)
    texts = [make_near_duplicate(base, seed, 1 + seed % 4) for seed in range(130)]
    texts += [" ".join(words[start : start + 100]) for start in range(0, 400, 7)]
    texts += [
        f"{boilerplate} {generate_text(seed, seed % 25)}" for seed in range(100, 190)
    ]
    texts += [
        generate_text(seed, rng.randrange(1, 40), vocabulary=2)
        for seed in range(200, 350)
    ]
    texts += [generate_text(6, 50)] * 80 + [
        generate_text(6, 50).upper().replace(" ", "\n\t"),
        "É one",
        "é one",
        "é ONE",
    ]
    texts += [
        long_text,
        make_near_duplicate(long_text, 1, 300),
        generate_text(7, 2000),
        generate_text(7, 2100),
        generate_text(7, 2700),
    ]
    return list(zip(rng.sample(range(1000, 5000), len(texts)), texts)) + EDGE_CASE_ROWS


@pytest.mark.parametrize(
    ("shingle", "threshold", "orders"), [(4, "0.85", 3), (5, "0.8", 2), (2, "0.5", 1)]
)
def test_similarity_groups_match_brute_force(spark, rows, shingle, threshold, orders):
    docs = with_conflicting_columns(table(spark, rows))
    actual = similarity_groups(
        docs, shingle=shingle, threshold=float(threshold), orders=orders
    ).collect()
    assert Counter(map(tuple, actual)) == Counter(
        brute_force.find_similarity_groups(rows, shingle, threshold)
    )


@pytest.mark.parametrize(
    ("shingle", "threshold", "orders"), [(4, "0.85", 3), (2, "0.5", 1)]
)
def test_join_finds_all_similar_pairs_of_distinct_texts(
    spark, rows, shingle, threshold, orders
):
    docs = with_conflicting_columns(table(spark, rows))
    members, edges = similarity_join(
        docs, shingle=shingle, threshold=float(threshold), orders=orders
    )
    rows_by_id_desc = sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0), reverse=True
    )
    representative_ids = {
        text: doc_id for doc_id, text in rows_by_id_desc if split_words(text)
    }
    assert Counter(
        map(tuple, members.select("doc_id", "representative_id").collect())
    ) == Counter(
        (doc_id, representative_ids.get(text, doc_id)) for doc_id, text in rows
    )
    expected = [
        (
            *sorted([representative_ids[text_a], representative_ids[text_b]]),
            intersection,
            union,
            intersection / union,
        )
        for text_a, text_b, intersection, union in brute_force.find_similar_texts(
            representative_ids, shingle, threshold
        )
    ]
    assert len(expected) > 1000
    assert sorted(
        map(tuple, edges.drop("text_key_a", "text_key_b").collect())
    ) == sorted(expected)


def test_texts_with_null_or_duplicate_ids_are_paired_by_text_key(spark):
    base = generate_text(1, 200)
    members, edges = similarity_join(
        table(spark, [(None, base), (4, f"{base} x"), (4, f"{base} y"), (5, " ")])
    )
    keys = [row.text_key for row in members.collect()]
    assert keys.count(None) == 1
    pairs = combinations(sorted(filter(None, keys)), 2)
    assert sorted(
        tuple(sorted([row.text_key_a, row.text_key_b])) for row in edges.collect()
    ) == list(pairs)


def test_each_additional_prefix_filter_prunes_more_candidates(spark):
    words = generate_text(1, 6000).split()
    texts = table(
        spark,
        [(start, " ".join(words[start : start + 60])) for start in range(0, 5900, 50)],
        "node long, text string",
    )
    sketches = Shingling.of(texts, 4, Fraction("0.85"), 3).sketches(texts).collect()
    pairs, candidate_counts = list(combinations(sketches, 2)), []
    for prefix in ("prefix", "prefix_1", "prefix_2"):
        pairs = [
            (left, right)
            for left, right in pairs
            if set(left[prefix]) & set(right[prefix])
        ]
        candidate_counts.append(len(pairs))
    assert candidate_counts[0] > candidate_counts[1] > candidate_counts[2]


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{index}" for index in range(46)]
    rows = [(1, words[:23]), (2, words[:20]), (3, words[23:]), (4, words[23:42])]
    actual = similarity_groups(
        table(spark, [(doc_id, " ".join(doc_words)) for doc_id, doc_words in rows]),
        shingle=4,
        threshold=0.85,
    )
    assert sorted(map(tuple, actual.collect())) == [
        (1, 20, 1),
        (2, 17, 1),
        (3, 20, 3),
        (4, 16, 4),
    ]


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    base = generate_text(1, 200)
    rows = [
        (None, base),
        (7, base),
        (3, make_near_duplicate(base, 1, 1)),
        (3, make_near_duplicate(base, 1, 1)),
        *EDGE_CASE_ROWS,
    ]
    docs = with_conflicting_columns(table(spark, rows))
    deduplicated = drop_near_duplicates(docs)
    assert deduplicated.columns == docs.columns and preserves_conflicting_columns(
        deduplicated.collect()
    )
    assert Counter(row[:2] for row in deduplicated.collect()) == Counter(
        {rows[2], *EDGE_CASE_ROWS}
    )


def test_empty_input_returns_no_groups(spark):
    assert similarity_groups(table(spark, [])).collect() == []
    assert [df.collect() for df in similarity_join(table(spark, []))] == [[], []]
