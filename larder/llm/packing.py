"""Bin-pack documents into training sequences, splitting only those that exceed the sequence length."""

from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.arrays import parent_row_indices, concat_ranges, to_binary
from larder.llm.patterns import Plan, plan_sequences
from larder.llm.runtime import map_texts, spare_name
from larder.llm.tokenizing import ENCODE_SLICE_BYTES, encoder, broadcast_tokenizer
from larder.session import ensure_min_partitions
from larder.sources.literals import literal_table
from larder.sources.scratch import materialize

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_SLOT_SCHEMA = "length bigint, first_rank bigint, end_rank bigint, each bigint, first_sequence bigint, offset bigint"
_PIECES_PER_GROUP = 256
_MAX_GROUPS_PER_LENGTH = 1 << 16


def tokenize_into_pieces(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int = 2048,
    eos_token_id: int = 0,
    id_type: str = "<u4",
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_token_id``, and split the result into pieces of at most ``capacity`` tokens.

    Each piece has a ``doc_id``, a ``piece`` index, a ``start`` offset in the document, a ``length``, and token ``ids``
    serialized as the NumPy dtype ``id_type``, which must be wide enough for the vocabulary. Null or empty text yields
    one piece containing the EOS token. Rows are split independently, even if their ids are null or duplicated.
    Other columns are ignored.
    """
    tokenizer_broadcast = broadcast_tokenizer(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(batch: pa.RecordBatch) -> pa.RecordBatch:
        token_ids, offsets = encoder(tokenizer_broadcast.value).encode(
            batch["text"], eos_token_id
        )
        piece_counts = -(-np.diff(offsets) // capacity)
        row_indices = parent_row_indices(piece_counts)
        piece_indices = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        piece_offsets = np.append(
            offsets[row_indices] + piece_indices * capacity, len(token_ids)
        )
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(row_indices),
                "piece": piece_indices.astype(np.int32),
                "start": piece_indices * capacity,
                "length": np.diff(piece_offsets),
                "ids": to_binary(
                    token_ids.astype(id_type, casting="safe", copy=False), piece_offsets
                ),
            }
        )

    return map_texts(
        ensure_min_partitions(docs.select(F.col("doc_id").cast("bigint"), "text")),
        tokenize_and_split,
        _PIECE_SCHEMA,
        ENCODE_SLICE_BYTES,
    )


def pack_pieces(pieces: DataFrame, *, capacity: int = 2048) -> DataFrame:
    """Assign each piece a ``sequence_id`` and contiguous ``offset`` so that no sequence exceeds ``capacity``.

    Only the ``length`` histogram is collected to the driver. The resulting packing plan has a slot for every piece,
    and the n-th piece of a given length is assigned the n-th slot of that length. Duplicate rows get separate slots.
    Rows whose length is null or outside [1, ``capacity``] get nulls. The two output columns overwrite existing columns
    of the same name, and other columns pass through.
    """
    spark = pieces.sparkSession
    row_id_col, rank_col, slot_col = map(spare_name, ("row", "rank", "slot"))
    pieces = materialize(pieces.withColumn(row_id_col, F.monotonically_increasing_id()))
    has_valid_length = F.coalesce(F.col("length").between(1, capacity), F.lit(False))
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in (
        pieces.filter(has_valid_length).groupBy("length").count().collect()
    ):
        histogram[length] = count

    # Safe to broadcast: the number of distinct patterns, and so of slot ranges, is bounded by capacity, not data size.
    slot_ranges = F.broadcast(
        _build_slot_ranges(spark, plan_sequences(histogram)).select(
            F.struct("*").alias(slot_col)
        )
    )
    slot_range = F.col(slot_col)
    slot_index = F.col(rank_col) - F.col(slot_col)["first_rank"]
    join_condition = (
        (F.col("length") == slot_range["length"])
        & (slot_index >= 0)
        & (F.col(rank_col) < slot_range["end_rank"])
    )
    position_cols = {
        "sequence_id": slot_range["first_sequence"]
        + F.call_function("div", slot_index, slot_range["each"]),
        "offset": slot_range["offset"]
        + slot_index % slot_range["each"] * slot_range["length"],
    }
    packed_pieces = (
        _rank_within_length(
            pieces.filter(has_valid_length), histogram, row_id_col, rank_col
        )
        .join(slot_ranges, join_condition)
        .withColumns(position_cols)
    )
    invalid_pieces = pieces.filter(~has_valid_length).withColumns(
        dict.fromkeys(position_cols, F.lit(None).cast("bigint"))
    )
    return invalid_pieces.unionByName(packed_pieces.drop(rank_col, slot_col)).drop(
        row_id_col
    )


def assemble_sequences(packed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence, with ordered ``doc_ids`` and ``lengths`` and the concatenated token ``ids``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    concatenated_ids = F.aggregate(
        "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = (
        packed_pieces.filter(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
    )
    array_cols = (
        F.col("parts")[name].alias(f"{name}s") for name in ("doc_id", "length")
    )
    return sequences.select("sequence_id", *array_cols, concatenated_ids.alias("ids"))


def _rank_within_length(
    pieces: DataFrame, histogram: np.ndarray, row_id_col: str, rank_col: str
) -> DataFrame:
    """Assign a zero-based rank within each length. Frequent lengths are salted so they can be ranked in parallel."""
    salt_col = spare_name("group")
    rank_offset_col = spare_name("before")
    salt_counts = np.minimum(histogram // _PIECES_PER_GROUP + 1, _MAX_GROUPS_PER_LENGTH)
    num_salts = F.get(
        F.from_json(F.lit(str(salt_counts.tolist())), "array<int>"),
        F.col("length").cast("int"),
    )
    salted_pieces = pieces.withColumn(
        salt_col, F.pmod(F.xxhash64(row_id_col), num_salts)
    )
    cumulative_count = F.sum(F.count("*")).over(
        Window.partitionBy("length").orderBy(salt_col)
    )
    rank_offsets = salted_pieces.groupBy("length", salt_col).agg(
        (cumulative_count - F.count("*")).alias(rank_offset_col)
    )
    local_rank = (
        F.row_number().over(Window.partitionBy("length", salt_col).orderBy(row_id_col))
        - 1
    )
    return (
        salted_pieces.join(rank_offsets, ["length", salt_col])
        .withColumn(rank_col, F.col(rank_offset_col) + local_rank)
        .drop(salt_col, rank_offset_col)
    )


def _build_slot_ranges(spark: SparkSession, plan: Plan) -> DataFrame:
    """Return one row per (pattern, length), with its rank range and the sequence and offset of its first slot."""
    slot_ranges = []
    next_rank = Counter()
    sequence_id = 0
    for pattern, count in plan:
        offset = 0
        for length, per_sequence in pattern:
            slot_ranges.append(
                (
                    length,
                    next_rank[length],
                    next_rank[length] + count * per_sequence,
                    per_sequence,
                    sequence_id,
                    offset,
                )
            )
            next_rank[length] += count * per_sequence
            offset += length * per_sequence
        sequence_id += count
    return literal_table(spark, slot_ranges, _SLOT_SCHEMA)
