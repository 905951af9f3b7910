"""Toxicity tests: compare the segment search with brute force and evaluate the model on held-out documents."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from larder.llm.arrays import sizes_to_offsets
from larder.llm.queries import read_table, toxicity_scores
from larder.llm.segments import ExtremeValueLaw, maximal_segments
from larder.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from tests.llm import brute_force
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_near_duplicate,
    preserves_conflicting_columns,
    generate_text,
    table,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, label int"
# Nonsense words serve as placeholders for abusive language.
TOXIC_TEXT = "grawlix, snörk blarg"
DUPLICATED_TEXT = " ".join(f"copied{i}" for i in range(300))


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (doc_id, generate_text(doc_id, 100) + f" {TOXIC_TEXT}" * (doc_id % 8 == 0))
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(400)]
    rows += [
        (doc_id, f"{make_near_duplicate(DUPLICATED_TEXT, doc_id, 1)} {TOXIC_TEXT}")
        for doc_id in range(400, 600)
    ] + EDGE_CASE_ROWS
    labels += [(doc_id, 1) for doc_id in range(400, 600)]
    labels += [(None, 1), (900, 0), (901, None), (903, 0), (903, 1), (8, 1)]
    return fit_toxicity(
        with_conflicting_columns(table(spark, rows)),
        table(spark, labels, LABELS_SCHEMA),
    )


@settings(max_examples=300, deadline=None, database=None)
@given(st.lists(st.lists(st.integers(-6, 5), max_size=16), max_size=3))
def test_maximal_segments_matches_brute_force(sequences):
    scores = np.array([score for sequence in sequences for score in sequence], np.int64)
    expected = [
        [i, *segment]
        for i, seq in enumerate(sequences)
        for segment in brute_force.maximal_segments(seq)
    ]
    assert (
        maximal_segments(scores, sizes_to_offsets(list(map(len, sequences)))).tolist()
        == expected
    )


def test_surprisal_follows_gumbel_distribution_and_stays_finite():
    surprisal = ExtremeValueLaw(rate=0.01, decay=1.0).surprise(
        np.array([2.0, 5000.0]), np.array([100, 100])
    )
    assert surprisal == pytest.approx([-np.log(1 - np.exp(-np.exp(-2))), 5000])


def test_finds_all_toxic_passages_in_long_document(spark, model):
    text = f"{generate_text(1, 100_000)} {TOXIC_TEXT.upper()}! {generate_text(2, 100_000)} {TOXIC_TEXT} {generate_text(3, 10)}"
    (row,) = score_toxicity(table(spark, [(1, text)]), model).collect()
    assert row.score > 0.5
    assert [(passage.start, passage.text) for passage in row.passages] == [
        (100_000, TOXIC_TEXT.upper()),
        (200_003, TOXIC_TEXT),
    ]


def test_keeps_edge_case_rows_and_benign_text_from_toxic_near_duplicates(spark, model):
    docs = with_conflicting_columns(
        table(
            spark, [*EDGE_CASE_ROWS, (1, DUPLICATED_TEXT), (2, TOXIC_TEXT)]
        ).selectExpr("*", "'old' AS score")
    )
    scored = score_toxicity(docs, model).collect()
    assert [row.doc_id for row in scored if not 0 <= row.score < 0.3] == [
        2
    ] and preserves_conflicting_columns(scored)
    assert drop_toxic(docs, model).collect() == docs.collect()[:-1]


@pytest.mark.parametrize(
    ("rows", "labels"),
    [([], []), (EDGE_CASE_ROWS, []), (EDGE_CASE_ROWS, [(903, 0), (900, 0)])],
)
def test_drops_no_rows_without_toxic_training_examples(spark, rows, labels):
    docs = table(spark, rows)
    assert drop_toxic(
        docs, fit_toxicity(docs, table(spark, labels, LABELS_SCHEMA))
    ).count() == len(rows)


def test_classifies_held_out_documents(spark, sample):
    labels = read_table(spark, sample, "labels")
    scores = (
        toxicity_scores(spark, sample)
        .filter("held_out")
        .join(labels, "doc_id")
        .collect()
    )
    flagged_ids, toxic_ids = (
        {row.doc_id for row in scores if row[column]}
        for column in ("predicted", "toxic")
    )
    assert len(flagged_ids & toxic_ids) >= 0.9 * len(flagged_ids | toxic_ids) > 0
