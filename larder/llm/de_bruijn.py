"""Find the repeated non-branching paths in a corpus's de Bruijn graph and locate their occurrences.

Every window of k words is an edge. Edges are bucketed by minimizer (the lowest-ranked shorter n-gram they contain
under a global ordering), so consecutive edges are shuffled together as one run, or *stretch*. Each bucket compacts its
repeated edges into path fragments (``piece``), which joins then merge into full paths (based on Chikhi et al., 2016).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.arrays import (
    GOLDEN_RATIO_64,
    run_start_mask,
    from_binary,
    sizes_to_offsets,
    parent_row_indices,
    mix64,
    to_binary,
    totals_by_key,
)
from larder.llm.commonness import FIRST_COMMON_RANK, broadcast_ngram_frequencies
from larder.llm.runtime import map_partitions, map_texts
from larder.llm.words import Words, ngram_hashes, sliding_minimum
from larder.operators.keyed import with_membership_flag
from larder.sources.scratch import Materializer, staging

_MINIMIZER_WORDS = 6


def find_repeated_paths(
    texts: DataFrame, k: int, stage: Materializer, edge_bits: int = 32
) -> DataFrame:
    """Return ``start`` and ``n_edges`` for every occurrence of a repeated ``path`` in ``texts`` (``key``, ``text``).

    Within a bucket, edges are identified by a hash truncated to ``edge_bits`` bits. Every repeated window lies on a
    path, but a hash collision can give different passages the same path. Identical texts count as repeats, and their
    paths are listed once.
    """
    with staging(texts.sparkSession) as stage_temp:
        stretches = stage_temp(_split_by_minimizer(texts, k, edge_bits))
        text_window = Window.partitionBy("key").orderBy("start")
        previous = F.lag(
            F.struct((F.col("start") + F.col("n_edges")).alias("end"), "count", "piece")
        ).over(text_window)
        extends_previous = (previous["end"] == F.col("start")) & (
            previous["count"] == F.col("count")
        )
        fragments = stage(
            _build_path_fragments(stretches, stage_temp).withColumn(
                "previous", F.when(extends_previous, previous["piece"])
            )
        )

    # A fragment extends a path if it always has the same predecessor and both have the same occurrence count.
    branch_flags = fragments.groupBy("piece").agg(
        F.expr(
            "min(previous) != max(previous) OR count(previous) BETWEEN 1 AND count(*) - 1"
        ).alias("branches")
    )
    fragments = with_membership_flag(
        fragments, stage(branch_flags.filter("branches").select("piece")), "branches"
    )
    path_head = F.when(
        F.col("branches") | F.isnull("previous"),
        F.struct(F.col("piece").alias("path"), "start"),
    )
    running_window = text_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    with_path_head = fragments.withColumn(
        "head", F.last(path_head, ignorenulls=True).over(running_window)
    )
    return with_path_head.groupBy("key", "head.path", "head.start").agg(
        F.sum("n_edges").alias("n_edges")
    )


def _split_by_minimizer(texts: DataFrame, k: int, edge_bits: int) -> DataFrame:
    """Split each text into runs of consecutive edges that share a ``minimizer``.

    Common n-grams rank last, so a frequent phrase is the minimizer only for windows that consist entirely of
    frequent phrases.
    """
    minimizer_size = min(_MINIMIZER_WORDS, k)
    frequencies = broadcast_ngram_frequencies(
        texts, lambda batch: ngram_hashes(Words.of(batch).hashes(), minimizer_size)
    )

    def split_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words.of(batch["text"])
        ngrams = ngram_hashes(words.hashes(), minimizer_size)
        window_starts, window_counts = words.windows(k)
        minimizers = sliding_minimum(
            frequencies.value.ranks(ngrams), k - minimizer_size + 1
        )[window_starts]
        edges = (
            ngram_hashes(ngrams, k, minimizer_size) >> np.uint64(64 - edge_bits)
        ).astype("<u4")[window_starts]
        is_run_start = run_start_mask(minimizers)
        offsets = sizes_to_offsets(window_counts)
        is_run_start[offsets[:-1][window_counts > 0]] = True
        run_starts = np.flatnonzero(is_run_start)
        row_indices = np.searchsorted(offsets, run_starts, side="right") - 1
        return pa.record_batch(
            {
                "key": batch["key"].take(row_indices),
                "start": run_starts - offsets[row_indices],
                "minimizer": minimizers[run_starts],
                "edges": to_binary(edges, np.append(run_starts, len(edges))),
            }
        )

    return map_texts(
        texts, split_batch, "key binary, start bigint, minimizer bigint, edges binary"
    )


def _build_path_fragments(stretches: DataFrame, stage: Materializer) -> DataFrame:
    """Return one row per occurrence of a fragment (``piece``), with its ``n_edges`` and total occurrence ``count``.

    Identical boilerplate stretches are deduplicated into one weighted row before bucketing, and the resulting
    fragments are joined back to each occurrence.
    """
    is_common = F.col("minimizer") >= FIRST_COMMON_RANK
    stretch_hash = F.unhex(
        F.md5(
            F.concat(
                F.col("minimizer").cast("string").cast("binary"), F.lit(b":"), "edges"
            )
        )
    )
    common_counts = (
        stretches.filter(is_common)
        .groupBy("minimizer", "edges")
        .agg(F.count("*").alias("weight"))
    )
    weighted = stretches.filter(~is_common).withColumn("weight", F.lit(1))
    weighted = weighted.unionByName(
        common_counts.withColumns({"key": stretch_hash, "start": F.lit(0)})
    )
    buckets = weighted.repartition("minimizer").sortWithinPartitions("minimizer")
    schema = "key binary, start bigint, n_edges bigint, piece bigint, count bigint, of_shape boolean"
    compacted = stage(
        map_partitions(
            buckets,
            lambda batches: map(_compact_edges, _align_batches_to_buckets(batches)),
            schema,
        )
    )

    common_fragments = compacted.filter("of_shape").withColumnsRenamed(
        {"key": "shape", "start": "skipped"}
    )
    occurrences = (
        stretches.filter(is_common)
        .select("key", "start", stretch_hash.alias("shape"))
        .join(common_fragments, "shape")
    )
    occurrences = occurrences.selectExpr(
        "key", "start + skipped AS start", "n_edges", "piece", "count"
    )
    return (
        compacted.filter("NOT of_shape")
        .drop("of_shape")
        .unionByName(occurrences)
        .distinct()
    )


def _align_batches_to_buckets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by minimizer so that no bucket is split across batches."""
    pending = []
    for batch in batches:
        minimizers = batch["minimizer"].to_numpy()
        if last_bucket_start := np.searchsorted(minimizers, minimizers[-1]):
            yield pa.concat_batches([*pending, batch[:last_bucket_start]])
            pending = []
        pending.append(batch[last_bucket_start:])
    if pending:
        yield pa.concat_batches(pending)


def _compact_edges(stretches: pa.RecordBatch) -> pa.RecordBatch:
    """Compact repeated edges into non-branching fragments, merging two edges only if they always occur together."""
    fingerprints, offsets = from_binary(stretches["edges"], "<u4")
    minimizers = stretches["minimizer"].to_numpy()
    row_indices = parent_row_indices(np.diff(offsets))
    edges = mix64(minimizers.view(np.uint64))[row_indices] + fingerprints
    weights = stretches["weight"].to_numpy()[row_indices]
    counts = totals_by_key(edges, weights)
    positions = np.flatnonzero(counts > 1)
    edges = edges[positions]
    weights = weights[positions]
    counts = counts[positions]
    row_indices = row_indices[positions]

    left = np.flatnonzero((np.diff(positions) == 1) & (np.diff(row_indices) == 0))
    pair_counts = totals_by_key(
        mix64(edges[left]) * GOLDEN_RATIO_64 + edges[left + 1], weights[left]
    )
    is_fragment_start = np.ones(len(positions), bool)
    is_fragment_start[left + 1] = (pair_counts != counts[left]) | (
        pair_counts != counts[left + 1]
    )
    fragment_starts = np.flatnonzero(is_fragment_start)
    row_indices = row_indices[fragment_starts]
    return pa.record_batch(
        {
            "key": stretches["key"].take(row_indices),
            "start": stretches["start"].to_numpy()[row_indices]
            + positions[fragment_starts]
            - offsets[row_indices],
            "n_edges": np.diff(fragment_starts, append=len(positions)),
            "piece": edges[fragment_starts].view(np.int64),
            "count": counts[fragment_starts],
            "of_shape": minimizers[row_indices] >= FIRST_COMMON_RANK,
        }
    )
