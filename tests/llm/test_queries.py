"""Test corpus queries on sample data against SQL or Python references, including under shuffle output loss."""

import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import numpy as np
import pytest
from tokenizers import Tokenizer

from larder.llm import queries, statements
from larder.llm.tokenizing import tokenizer_file
from tests.llm.brute_force import quality_measures
from tests.llm.corpus import split_words
from tests.support import assert_same_rows, losing_shuffle_output, physical_plan, rows


@pytest.fixture(scope="module")
def tables(sample):
    connection = duckdb.connect()
    for name in ("documents", "embeddings"):
        connection.read_parquet(f"{sample}/{name}.parquet").create_view(name)
    return connection


@pytest.fixture(scope="module")
def texts(tables):
    return dict(
        tables.sql("SELECT doc_id, text FROM documents ORDER BY doc_id").fetchall()
    )


def encode_texts(texts, tokenizer_name):
    tokenizer = Tokenizer.from_file(tokenizer_file(tokenizer_name))
    encodings = tokenizer.encode_batch(
        [text or "" for text in texts.values()], add_special_tokens=False
    )
    return {
        doc_id: np.array([*encoding.ids, 0], "<u4")
        for doc_id, encoding in zip(texts, encodings)
    }


@pytest.mark.parametrize(
    "query",
    [
        queries.near_duplicate_groups,
        queries.deduplicated_text_digests,
        queries.nearest_embeddings,
    ],
)
def test_query_matches_reference_sql(spark, sample, tables, query):
    expected = tables.sql(getattr(statements, query.__name__.upper())).to_arrow_table()
    with losing_shuffle_output(spark):
        assert_same_rows(query(spark, sample), expected)


def test_token_shards_match_reference_tokenizer(spark, sample, texts):
    encoded_docs = encode_texts(texts, "byte_bpe_50k.json")
    starts = accumulate(map(len, encoded_docs.values()), initial=0)
    expected = [
        (doc_id, start, len(ids), zlib.crc32(ids))
        for (doc_id, ids), start in zip(encoded_docs.items(), starts)
    ]
    with losing_shuffle_output(spark):
        assert rows(queries.token_shard_digests(spark, sample)) == expected


def test_packing_preserves_all_pieces_and_is_near_optimal(spark, sample, texts):
    expected = [
        (
            doc_id,
            start // 2048,
            start,
            len(ids[start : start + 2048]),
            zlib.crc32(ids[start : start + 2048]),
        )
        for doc_id, ids in encode_texts(texts, "word_bpe_49k.json").items()
        for start in range(0, len(ids), 2048)
    ]
    packed = queries.packed_piece_digests(spark, sample).toArrow()
    assert packed.column_names == [
        "doc_id",
        "piece",
        "start",
        "length",
        "ids_crc32",
        "sequence_id",
        "offset",
    ]
    assert [row[:5] for row in rows(packed)] == expected
    assert (
        len(packed["sequence_id"].unique())
        <= sum(row[3] for row in expected) / 2048 * 1.005
    )


def test_source_mix_approximates_targets_without_python_udfs(spark, sample, texts):
    mix = queries.source_mix(spark, sample)
    assert "Python" not in physical_plan(mix) and "Arrow" not in physical_plan(mix)
    sampled_words = Counter()
    for row in mix.collect():
        assert row.size == len(split_words(texts[row.doc_id])) and row.taken in (
            0,
            row.size,
            2 * row.size,
        )
        sampled_words[row.source, row.source_size, row.target] += row.taken
    assert sum(target for *_, target in sampled_words) == pytest.approx(
        1.5 * sum(size for _, size, _ in sampled_words)
    )
    assert all(
        n_words == pytest.approx(target, rel=0.05)
        for (*_, target), n_words in sampled_words.items()
    )


def test_quality_metrics_match_brute_force(spark, sample, texts):
    expected = [(doc_id, *quality_measures(text)) for doc_id, text in texts.items()]
    assert [
        row[:6] for row in rows(queries.quality_verdicts(spark, sample))
    ] == expected


def test_training_labels_exclude_held_out_split(spark, sample):
    training_ids = [
        row.doc_id
        for row in queries.read_training_labels(spark, sample, "toxic").collect()
    ]
    assert {zlib.crc32(str(doc_id).encode()) % 4 for doc_id in training_ids} == {
        0,
        1,
        3,
    }
