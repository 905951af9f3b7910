"""Test source mixing against hand-computed targets."""

from collections import Counter

import pytest

from larder.llm.mixing import mix_sources, compute_repetition_rates, word_count
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    preserves_conflicting_columns,
    table,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, source string"


@pytest.fixture(scope="module")
def docs(spark):
    """Build sources of 100, 4000, 1000, 0 and 2900 words (in code point order of source name, null last)."""
    sources = ["B"] * 10 + ["a"] * 400 + ["é"] * 100 + [None] * 290
    rows = [
        (doc_id, "word\t" * 10, source) for doc_id, source in enumerate(sources)
    ] + [(-1, None, "😀")]
    return table(spark, rows, SCHEMA)


@pytest.fixture(scope="module")
def rates(docs):
    return compute_repetition_rates(docs, word_count(), (3, 1, 2))


def test_redistributes_excess_budget_from_capped_sources(rates):
    actual = {
        row.source: (row.weight, row.source_size, row.target) for row in rates.collect()
    }
    assert actual == {
        "B": (3, 100, 200),
        "a": (1, 4000, 4900),
        "é": (2, 1000, 2000),
        "😀": (3, 0, 0),
        None: (1, 2900, 4900),
    }


def test_upsampling_follows_rates_regardless_of_partitioning(docs, rates):
    mixed = mix_sources(docs, rates).collect()
    assert set(Counter(row.doc_id for row in mixed).values()) == {1, 2}
    words_by_source = {
        source: 10 * count
        for source, count in Counter(row.source for row in mixed).items()
    }
    assert words_by_source == pytest.approx(
        {"B": 200, "a": 4900, "é": 2000, None: 4900}, rel=0.01
    )
    assert Counter(mix_sources(docs.repartition(5), rates).collect()) == Counter(mixed)


def test_named_weights_downsample_listed_sources_and_drop_others(docs):
    mixed = mix_sources(
        docs,
        compute_repetition_rates(docs, word_count(), {"a": 1, None: 1}, budget=0.25),
    ).collect()
    assert len({row.doc_id for row in mixed}) == len(mixed)
    assert dict(Counter(row.source for row in mixed)) == pytest.approx(
        {"a": 100, None: 100}, abs=4
    )


def test_preserves_edge_case_rows_and_extra_columns(spark):
    rows = [(*row, "web") for row in [*EDGE_CASE_ROWS, (1, "long " * 200_000)]]
    docs = with_conflicting_columns(table(spark, rows, SCHEMA))
    mixed = mix_sources(
        docs, compute_repetition_rates(docs, word_count(), (1,), budget=2)
    )
    assert mixed.columns == docs.columns and preserves_conflicting_columns(
        mixed.collect()
    )
    assert Counter(row[:3] for row in mixed.collect()) == Counter(rows * 2)


def test_empty_input_returns_no_rows(spark):
    docs = table(spark, [], SCHEMA)
    assert (
        mix_sources(
            docs, compute_repetition_rates(docs, word_count(), (3, 1, 2))
        ).collect()
        == []
    )
