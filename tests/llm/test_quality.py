"""Test quality metrics against a Python reference implementation, and the quality model on held-out documents."""

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm.quality import fit_quality, score_quality
from larder.llm.queries import held_out, quality_verdicts, read_table
from larder.llm.training import Sigmoid
from tests.llm.brute_force import quality_measures
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    preserves_conflicting_columns,
    generate_text,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, label int"
FRAGMENTS = [
    *"ab#|é😀\n\n  \t\r\x0b\x1c\x00 ",
    "a b c ",
    "a-rather-long-word-of-many-bytes",
]


@pytest.fixture(scope="module")
def untrained(spark):
    return fit_quality(table(spark, []), table(spark, [], LABELS_SCHEMA))


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(FRAGMENTS), max_size=40).map("".join),
        min_size=1,
    )
)
def test_metrics_match_brute_force(untrained, texts):
    scored = untrained.judge(pa.array(texts, pa.string())).to_pylist()
    assert [tuple(row.values())[:5] for row in scored] == list(
        map(quality_measures, texts)
    )


def test_untrained_model_applies_only_heuristic_rules(spark, untrained):
    def make_repetitive_text(n_unique_words):
        return " ".join(
            [*(f"u{index}" for index in range(n_unique_words)), *["again"] * 30]
        )

    rows = [
        (1, generate_text(1, 49)),
        (2, generate_text(1, 50)),
        (3, make_repetitive_text(30)),
        (4, make_repetitive_text(29)),
        (5, generate_text(2, 300_000)),
    ]
    docs = with_conflicting_columns(
        table(spark, rows + EDGE_CASE_ROWS).selectExpr(
            "*", "'old' AS kept", "'old' AS n_words"
        )
    )
    scored = score_quality(docs, untrained).collect()
    assert [
        row[:2] for row in scored
    ] == rows + EDGE_CASE_ROWS and preserves_conflicting_columns(scored)
    assert [row.doc_id for row in scored if row.kept] == [2, 3, 5]
    assert all(row.kept != row.base_failed for row in scored)
    assert score_quality(table(spark, []), untrained).collect() == []


def test_model_rejects_low_quality_documents_that_pass_rules(spark):
    def make_text(doc_id):
        return generate_text(doc_id, 80, 500).replace(
            " ", "!! " if doc_id % 4 == 0 else " "
        )

    docs = table(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(200)] + EDGE_CASE_ROWS
    )
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(160)] + [
        (900, 1),
        (901, 0),
        (None, 1),
        (905, None),
    ]
    scored = score_quality(
        docs.filter("doc_id BETWEEN 160 AND 199"),
        fit_quality(docs, table(spark, labels, LABELS_SCHEMA)),
    )
    assert all(
        not row.base_failed and row.kept == (row.doc_id % 4 > 0)
        for row in scored.collect()
    )


def test_calibration_recovers_true_probabilities(spark):
    rng = np.random.default_rng(1)
    margins = rng.normal(0, 2, 5000)
    labels = rng.random(5000) < Sigmoid(1.5, -1)(margins)
    fitted = Sigmoid.fit(
        table(
            spark, zip(margins.tolist(), map(int, labels)), "margin double, label int"
        ),
        0.5,
    )
    assert (fitted.slope, fitted.intercept) == pytest.approx((1.5, -1), abs=0.15)


def test_classifies_held_out_documents_accurately(spark, sample):
    labels = (
        read_table(spark, sample, "labels")
        .filter(held_out())
        .selectExpr("doc_id", "quality = 1 AS good")
    )
    predictions = (
        quality_verdicts(spark, sample)
        .filter("NOT base_failed")
        .join(labels, "doc_id")
        .collect()
    )
    for label in (True, False):
        assert (
            np.mean([row.kept == label for row in predictions if row.good == label])
            >= 0.9
        )
