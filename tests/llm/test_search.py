"""Test top-k inner product search against brute-force scoring of all pairs."""

import random

import pytest

from larder.llm.search import quantize, top_inner_products
from tests.llm import brute_force
from tests.llm.corpus import table, with_conflicting_columns

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def run_search(spark, queries, candidates, k, **options):
    input_dfs = (
        with_conflicting_columns(table(spark, rows, VECTORS_SCHEMA))
        for rows in (queries, candidates)
    )
    return sorted(map(tuple, top_inner_products(*input_dfs, k, **options).collect()))


@pytest.mark.parametrize(
    ("largest", "block_values"),
    [(1, 1 << 19), (200, 1 << 19), (200, 1500), (2**28, 1 << 19)],
)
def test_top_k_matches_brute_force(spark, largest, block_values):
    rng = random.Random(largest)
    vectors = [
        [rng.randint(-largest, largest) // (1 + dim // 8) for dim in range(37)]
        for _ in range(1600)
    ]
    rows = list(enumerate(vectors + [vectors[0]] * 800 + [[0] * 37] * 40))
    queries = rows[::30]
    actual = run_search(spark, queries, rows, 5, block_values=block_values)
    assert actual == brute_force.top_inner_products(queries, rows, 5)


def test_skips_invalid_rows_and_returns_all_candidates_when_fewer_than_k(spark):
    valid_rows = [(1, [1, 2]), (2, [3]), (3, []), (4, [1, 1, 9])]
    invalid_rows = [
        (None, [5, 5]),
        (5, None),
        (6, [1, None]),
        (7, [2**40, 1]),
        (1, [1, 2]),
        (2, [4, 4]),
    ]
    assert run_search(
        spark, valid_rows + invalid_rows, valid_rows + invalid_rows, 5
    ) == brute_force.top_inner_products(valid_rows, valid_rows, 5)


def test_empty_queries_or_candidates_return_no_rows(spark):
    assert (
        run_search(spark, [], [(1, [1])], 3)
        == run_search(spark, [(1, [1])], [], 3)
        == []
    )


def test_quantize_rounds_down_and_maps_invalid_values_to_null(spark):
    embeddings = table(
        spark,
        [([0.5, -0.001, float("nan"), float("-inf"), None, 1e30],)],
        "embedding array<float>",
    )
    assert embeddings.select(quantize("embedding", 256)).first()[0] == [
        128,
        -1,
        None,
        None,
        None,
        None,
    ]
