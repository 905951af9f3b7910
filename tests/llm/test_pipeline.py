"""Test each corpus pipeline stage on synthetic documents with injected test cases."""

from collections import Counter

import corpus_pipeline
from larder.sources.scratch import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_near_duplicate,
    preserves_conflicting_columns,
    generate_text,
    table,
    with_conflicting_columns,
)

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)


def write_corpus(spark, output_dir, rows, labels):
    rows = [
        (
            doc_id,
            text,
            None,
            [None, "a", "b"][(doc_id or 0) % 3],
            len(text) if text else None,
        )
        for doc_id, text in rows
    ]
    docs = with_conflicting_columns(table(spark, rows, DOCUMENTS_SCHEMA)).selectExpr(
        "*", "'own' AS n_removed", "'own' AS score"
    )
    table(spark, labels, "doc_id bigint, toxic int").write.parquet(
        f"{output_dir}/labels.parquet"
    )
    return materialize(docs, f"{output_dir}/documents.parquet")


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = generate_text(1000, 60)
    clean = {doc_id: generate_text(doc_id, 200) for doc_id in range(150)} | {
        150: generate_text(150, 9000)
    }
    # Use nonsense words as placeholders for toxic language.
    toxic = {
        doc_id: f"{generate_text(doc_id, 200)} grawlix blarg"
        for doc_id in range(200, 240)
    }
    duplicates = {300: clean[1], 301: make_near_duplicate(clean[2], 1, 2)}
    overlapping = {
        400: f"{generate_text(400, 99)} {passage} end",
        401: f"{passage}\n{generate_text(401, 99)}",
        402: passage,
    }
    labels = [(doc_id, 0) for doc_id in range(100)] + [
        (doc_id, 1) for doc_id in range(200, 230)
    ]
    docs = write_corpus(
        spark,
        tmp_path,
        [*(clean | toxic | duplicates | overlapping).items(), *EDGE_CASE_ROWS],
        labels,
    )

    input_dtypes, results = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = materialize(stage(spark, docs, str(tmp_path)))
        results.append(docs.collect())
    non_toxic, deduplicated, repeats_removed, mixed = (
        Counter(row[:2] for row in rows) for rows in results[:4]
    )

    assert non_toxic == Counter(
        [*(clean | duplicates | overlapping).items(), *EDGE_CASE_ROWS]
    )
    assert deduplicated == Counter({*(clean | overlapping).items(), *EDGE_CASE_ROWS})
    assert repeats_removed == Counter(
        {
            *clean.items(),
            (400, f"{generate_text(400, 99)} end"),
            (401, generate_text(401, 99)),
            *EDGE_CASE_ROWS,
        }
    )
    assert all(
        row.n_chars == (len(row.text) if row.text else None) and row.n_removed == "own"
        for row in results[2]
    )
    assert (
        set(mixed) <= set(repeats_removed)
        and max(mixed.values()) == 2
        and preserves_conflicting_columns(results[3])
    )
    assert Counter(row.doc_id for row in results[4] if row.piece == 0) == Counter(
        row.doc_id for row in results[3]
    )
    assert all(
        row.offset + row.length <= 2048 and len(row.ids) == 2 * row.length
        for row in results[4]
    )


def test_empty_input_returns_no_pieces(spark, tmp_path):
    write_corpus(spark, tmp_path, [], [])
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
