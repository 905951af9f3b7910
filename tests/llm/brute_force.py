"""Brute-force Python reference implementations of the corpus operators, for small inputs."""

import string
from collections import Counter
from fractions import Fraction
from itertools import combinations
from operator import mul

from tests.llm.corpus import split_words

_LOWER_ASCII = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def runs(words: list[str], size: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def extract_shingles(text: str | None, shingle_size: int) -> set[tuple[str, ...]]:
    words = split_words((text or "").translate(_LOWER_ASCII))
    return set(runs(words, min(shingle_size, len(words)))) if words else set()


def find_similar_texts(texts, shingle_size: int, threshold: str) -> list[tuple]:
    """Return (text_a, text_b, intersection size, union size) for all pairs whose shingles meet the Jaccard threshold."""
    pairs = combinations(
        [(text, extract_shingles(text, shingle_size)) for text in texts], 2
    )
    overlaps = [
        (text_a, text_b, len(a & b), len(a) + len(b) - len(a & b))
        for (text_a, a), (text_b, b) in pairs
    ]
    return [
        pair
        for pair in overlaps
        if pair[2] and pair[2] >= Fraction(threshold) * pair[3]
    ]


def find_similarity_groups(rows, shingle_size: int, threshold: str) -> list[tuple]:
    """Compare all pairs and return (doc_id, shingle count, minimum id in the connected component) for each row."""
    shingle_sets = [extract_shingles(text, shingle_size) for _, text in rows]
    groups = [{index} for index in range(len(rows))]
    min_similarity = Fraction(threshold)
    for a, b in combinations(range(len(rows)), 2):
        if groups[a] is not groups[b] and not shingle_sets[a].isdisjoint(
            shingle_sets[b]
        ):
            if len(shingle_sets[a] & shingle_sets[b]) >= min_similarity * len(
                shingle_sets[a] | shingle_sets[b]
            ):
                merged = groups[a] | groups[b]
                for index in merged:
                    groups[index] = merged
    group_ids = [
        min(
            (rows[index][0] for index in group if rows[index][0] is not None),
            default=None,
        )
        for group in groups
    ]
    return [
        (row[0], len(shingles), group_id)
        for row, shingles, group_id in zip(rows, shingle_sets, group_ids)
    ]


def find_repeated_word_positions(texts, window: int) -> list[set[int]]:
    """Return, for each text, the word positions covered by an n-gram that occurs more than once in the corpus."""
    ngrams_per_text = [runs(split_words(text), window) for text in texts]
    counts = Counter(ngram for ngrams in ngrams_per_text for ngram in ngrams)
    repeated_starts = [
        [start for start, ngram in enumerate(ngrams) if counts[ngram] > 1]
        for ngrams in ngrams_per_text
    ]
    return [
        {start + offset for start in starts for offset in range(window)}
        for starts in repeated_starts
    ]


def quality_measures(text: str | None) -> tuple[int, ...]:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    symbol_count = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(find_repeated_word_positions([text], 3)[0]),
    )


def maximal_segments(scores: list[int], offset: int = 0) -> list[tuple[int, int, int]]:
    """Find the maximum-sum segment, preferring the shortest on ties, then recurse on its left and right."""
    spans = combinations(range(len(scores) + 1), 2)
    total, _, start, end = max(
        ((sum(scores[a:b]), a - b, a, b) for a, b in spans), default=(0, 0, 0, 0)
    )
    if total <= 0:
        return []
    left = maximal_segments(scores[:start], offset)
    right = maximal_segments(scores[end:], offset + end)
    return [*left, (offset + start, offset + end, total), *right]


def top_inner_products(queries, candidates, k: int) -> list[tuple]:
    results = []
    for query_id, query in queries:
        scored = [
            (-sum(map(mul, query, vector)), candidate_id)
            for candidate_id, vector in candidates
            if candidate_id != query_id
        ]
        results += [
            (query_id, rank, candidate_id, -neg_score)
            for rank, (neg_score, candidate_id) in enumerate(sorted(scored)[:k], 1)
        ]
    return sorted(results)
