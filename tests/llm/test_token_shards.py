"""Test encoding against the reference tokenizer, and token shard write/read round trips."""

from collections import Counter
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from larder.llm.token_shards import TokenShard, read_token_shards, write_token_shards
from larder.llm.tokenizing import Encoder, tokenizer_file
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    generate_text,
    table,
    with_conflicting_columns,
)

FRAGMENTS = [
    *"aZé1'.<|> \n\t\x00\x1c\x85  　̸́İſΣ×日😀",
    "'s",
    "'ll",
    "  ",
    "<|endoftext|>",
    "the",
]


@pytest.fixture(scope="module", params=["byte_bpe_50k.json", "word_bpe_49k.json"])
def coders(request):
    path = tokenizer_file(request.param)
    return Encoder(Path(path).read_text(encoding="utf-8")), Tokenizer.from_file(path)


@pytest.fixture(scope="module")
def vocabulary():
    return tokenizer_file("byte_bpe_50k.json")


def assert_same_ids(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()), 0)
    actual = [token_ids.tolist() for token_ids in np.split(ids, offsets[1:])[:-1]]
    assert actual == [
        tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
        for text in texts
    ]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(
        st.none()
        | st.text()
        | st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join),
        max_size=6,
    )
)
def test_chunked_encoding_matches_full_text_encoding(coders, texts):
    assert_same_ids(*coders, texts)


def test_falls_back_to_full_text_when_tokenizer_does_not_support_chunking(vocabulary):
    tokenizer = Tokenizer.from_file(vocabulary)
    tokenizer.pre_tokenizer.add_prefix_space = True
    assert_same_ids(
        Encoder(tokenizer.to_str()), tokenizer, ["cut,here.and(there)", "", None]
    )


def test_shards_contain_all_documents_in_id_order(spark, vocabulary, tmp_path):
    rows = (
        [(50 - index, generate_text(index, index * 3)) for index in range(40)]
        + EDGE_CASE_ROWS
        + [(5, generate_text(1, 450_000))]
    )
    output_dir = str(tmp_path / "with space")
    write_token_shards(
        with_conflicting_columns(table(spark, rows)),
        output_dir,
        vocabulary,
        sequence_length=64,
    )
    stored_rows = sorted(
        read_token_shards(spark, output_dir).collect(), key=lambda row: row.start
    )

    tokenizer = Tokenizer.from_file(vocabulary)
    encoded = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids + [0])
        for doc_id, text in rows
    ]
    expected = Counter(
        (doc_id, np.array(ids, "<u4").tobytes()) for doc_id, ids in encoded
    )
    assert Counter((row.doc_id, bytes(row.ids)) for row in stored_rows) == expected
    assert [row.doc_id for row in stored_rows] == [
        None,
        None,
        *sorted(doc_id for doc_id, _ in rows if doc_id is not None),
    ]
    assert [row.start for row in stored_rows] == list(
        accumulate((row.n_tokens for row in stored_rows[:-1]), initial=0)
    )


def test_shard_supports_zero_copy_random_access(spark, vocabulary, tmp_path):
    text = generate_text(2, 250_000)
    (shard,) = write_token_shards(
        table(spark, [(1, text)]), str(tmp_path), vocabulary, sequence_length=100
    ).collect()
    ids = Tokenizer.from_file(vocabulary).encode(text, add_special_tokens=False).ids + [
        0
    ]
    with TokenShard(shard.path) as sequences:
        allocated_before = pa.total_allocated_bytes()
        first = sequences[0]
        last = sequences[len(sequences) - 1]
        assert pa.total_allocated_bytes() <= allocated_before
        assert len(sequences) == shard.n_sequences == -(-len(ids) // 100)
        assert first["input_ids"].to_pylist() == ids[:100]
        assert first["start_mask"].to_pylist() == [True] + [False] * 99
        assert first["doc_ids"].to_pylist() == [1]
        assert len(last["input_ids"]) == 100
        assert (
            last["input_ids"].filter(last["attention_mask"]).to_pylist()
            == ids[(len(sequences) - 1) * 100 :]
        )


def test_ignores_orphan_file_from_failed_task_attempt(spark, vocabulary, tmp_path):
    write_token_shards(table(spark, [(1, "kept")]), str(tmp_path), vocabulary)
    (tmp_path / "shard-000000-lost.arrow").write_bytes(b"cut off")
    assert [
        row.doc_id for row in read_token_shards(spark, str(tmp_path)).collect()
    ] == [1]


def test_empty_input_writes_no_shards(spark, vocabulary, tmp_path):
    assert (
        write_token_shards(table(spark, []), str(tmp_path), vocabulary).collect() == []
    )
    assert read_token_shards(spark, str(tmp_path)).collect() == []
