"""Exact substring deduplication: remove long word sequences that occur more than once in a corpus."""

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.arrays import (
    run_start_mask,
    sizes_to_offsets,
    parent_row_indices,
    row_sums,
    to_binary,
    to_structs,
)
from larder.llm.de_bruijn import find_repeated_paths
from larder.llm.runtime import (
    map_texts,
    spare_name,
    make_text_udf,
    text_key,
    with_struct_fields,
    workspace,
)
from larder.llm.words import Words
from larder.operators.keyed import build_key_filter
from larder.sources.scratch import Materializer, materialize


def remove_repeats(docs: DataFrame, *, window: int = 35) -> DataFrame:
    """Remove from each ``text`` every sequence of ``window`` words that occurs more than once in the corpus.

    Duplicates are detected on the original input, and all occurrences are removed, including the first and those
    within a single document. Words are compared without normalization, regardless of text length. The remaining text
    keeps its whitespace, and a null text stays null. Each row is a separate document regardless of its id, so
    duplicate rows count as repeats of each other. No rows are dropped. Adds ``n_words`` and ``n_removed``, overwriting
    any existing columns with those names. Other columns pass through.
    """
    key_col = spare_name("key")
    spans_col = spare_name("spans")
    repeated_spans = find_repeated_spans(docs, window=window).toDF(key_col, spans_col)
    docs_with_spans = docs.withColumn(key_col, text_key()).join(
        repeated_spans.hint("shuffle_hash"), key_col, "left"
    )
    remove_spans_udf = make_text_udf(
        docs.sparkSession,
        _remove_spans,
        "text string, n_words bigint, n_removed bigint",
    )
    return with_struct_fields(
        docs_with_spans, remove_spans_udf("text", spans_col)
    ).drop(key_col, spans_col)


def find_repeated_spans(
    docs: DataFrame, *, window: int = 35, edge_bits: int = 32
) -> DataFrame:
    """Return the repeated ``spans`` per text ``key`` (see ``text_key``), as ``start`` and ``end`` word indices.

    Texts without repeats are omitted. The de Bruijn graph uses short hashes that can collide, so each occurrence of a
    path is verified with a digest of its source text. If a path's digests differ, its windows are checked
    individually. ``edge_bits`` therefore affects only performance.
    """
    if window < 1:
        raise ValueError("The window must have at least one word")
    texts = docs.select(text_key().alias("key"), "text")
    with workspace(docs.sparkSession) as stage:
        paths = find_repeated_paths(texts, window, stage, edge_bits)
        spans = stage(
            paths.selectExpr(
                "key", "path", "start", f"start + n_edges + {window - 1} AS end"
            )
        )
        digests_differ = F.expr("min(digest) != max(digest)").alias("differ")
        colliding_paths = stage(
            _with_span_digests(texts, spans, stage)
            .groupBy("path")
            .agg(digests_differ)
            .filter("differ")
            .select("path")
        )
        if not colliding_paths.isEmpty():
            verified_windows = _verify_repeated_windows(
                texts, stage(spans.join(colliding_paths, "path")), window, stage
            )
            spans = spans.join(colliding_paths, "path", "left_anti").unionByName(
                verified_windows.select(spans.columns)
            )
        sorted_spans = F.sort_array(F.collect_set(F.struct("start", "end")))
        return materialize(spans.groupBy("key").agg(sorted_spans.alias("spans")))


def _verify_repeated_windows(
    texts: DataFrame, spans: DataFrame, window: int, stage: Materializer
) -> DataFrame:
    """Explode the spans into sliding windows and keep those whose digest occurs more than once."""
    windows = spans.withColumn(
        "start", F.explode(F.sequence("start", F.col("end") - window))
    )
    filtered_texts = build_key_filter(spans.select("key"))(texts)
    window_digests = stage(
        _with_span_digests(
            filtered_texts, windows.withColumn("end", F.col("start") + window), stage
        )
    )
    return window_digests.join(
        stage(window_digests.groupBy("digest").count().filter("count > 1")), "digest"
    )


def _with_span_digests(
    texts: DataFrame, spans: DataFrame, stage: Materializer
) -> DataFrame:
    """Add a SHA-256 ``digest`` of each span's words, emitting the span once per matching row of ``texts``."""

    def compute_digests(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.of(batch["text"])
        rows, starts, ends = _locate_spans(words, batch["spans"])
        data = words.data.tobytes()
        byte_ranges = zip(words.starts[starts].tolist(), words.ends[ends - 1].tolist())
        digests = [
            hashlib.sha256(b" ".join(data[start:end].split())).digest()
            for start, end in byte_ranges
        ]
        span_batch = pa.RecordBatch.from_struct_array(
            batch["spans"].flatten()
        ).append_column("key", batch["key"].take(rows))
        return span_batch.append_column("digest", pa.array(digests, pa.binary()))

    spans_by_key = spans.groupBy("key").agg(
        F.collect_list(F.struct("path", "start", "end")).alias("spans")
    )
    # Materialize before joining so that AQE can split partitions skewed by heavily duplicated texts.
    texts_with_spans = texts.join(stage(spans_by_key).hint("shuffle_hash"), "key")
    return map_texts(
        texts_with_spans,
        compute_digests,
        "path bigint, start bigint, end bigint, key binary, digest binary",
    )


def _locate_spans(
    words: Words, spans: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each span's row index, and its start and end word indices relative to the whole batch."""
    rows = parent_row_indices(pc.list_value_length(spans).fill_null(0).to_numpy())
    flat_spans = spans.flatten()
    return rows, *(
        words.offsets[rows] + flat_spans.field(name).to_numpy()
        for name in ("start", "end")
    )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> pa.Array:
    """Remove the words covered by the spans, along with their trailing whitespace."""
    words = Words.of(texts)
    rows, starts, ends = _locate_spans(words, spans)
    # Spans are sorted by start. Trim the range already covered by earlier spans so that none overlap.
    ends = np.maximum.accumulate(ends)
    starts = np.where(
        run_start_mask(rows), starts, np.maximum(starts, np.roll(ends, 1))
    )
    word_starts = np.append(words.starts, len(words.data))
    text_ends = words.text_offsets[1:] - 1
    byte_starts, byte_ends = (
        np.minimum(word_starts[indices], text_ends[rows]) for indices in (starts, ends)
    )

    run_lengths = np.diff(
        np.column_stack([byte_starts, byte_ends]).ravel(),
        prepend=0,
        append=words.text_offsets[-1],
    )
    keep_mask = np.repeat(np.arange(len(run_lengths)) % 2 == 0, run_lengths)
    keep_mask[text_ends] = False
    span_offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
    sizes = (
        np.diff(words.text_offsets)
        - 1
        - row_sums(byte_ends - byte_starts, span_offsets)
    )
    deduplicated = to_binary(
        words.data[: len(keep_mask)][keep_mask], sizes_to_offsets(sizes)
    ).view(pa.string())
    return to_structs(
        {
            "text": pc.if_else(texts.is_valid(), deduplicated, None),
            "n_words": words.counts,
            "n_removed": row_sums(ends - starts, span_offsets),
        }
    )
