"""Token ids packed into Arrow files of fixed-length sequences, which a trainer can memory-map and index.

A shard is an Arrow IPC file: a stream of record batches followed by a footer with their offsets. Each row is one
sequence, with the fixed-size lists ``input_ids``, ``attention_mask`` (false for the padding at the end of a shard) and
``start_mask`` (true where a document starts), plus the ``doc_ids`` of the documents that start in it. Documents can
cross sequence boundaries. The Parquet table ``index`` lists a folder's shards.
"""

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from larder.llm.arrays import sizes_to_offsets, to_binary, to_lists
from larder.llm.runtime import map_partitions, text_slices
from larder.llm.storage import new_task_attempt_path, create_file, open_file
from larder.llm.tokenizing import ENCODE_SLICE_BYTES, encoder, broadcast_tokenizer
from larder.session import task_count
from larder.sources.files import HadoopFileSystem

_INDEX_SCHEMA = "shard int, file string, n_sequences bigint, n_tokens bigint"
_TOKENS_PER_BATCH = 1 << 19


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    sequence_length: int = 2048,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each ``text``, append ``eos_id``, write the token ids in ``doc_id`` order and return the shard index.

    Each non-empty shuffle partition becomes a shard, so empty input produces no shards. Null texts are treated as
    empty, and long texts span as many sequences as needed. Null ids sort first. Rows with duplicate ids are all kept,
    ordered by text hash. Other columns are ignored. Fails if ``folder`` already contains an index.
    """
    spark = docs.sparkSession
    tokenizer_broadcast = broadcast_tokenizer(spark, tokenizer_path)
    filesystem = HadoopFileSystem(spark, folder)
    filesystem.make_folder()
    output_folder = filesystem.folder

    def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if (first_batch := next(batches, None)) is None:
            return
        text_encoder = encoder(tokenizer_broadcast.value)
        path = new_task_attempt_path(output_folder, ".arrow")
        with create_file(path) as sink:
            writer = _ShardWriter(sink, text_encoder.id_type, sequence_length)
            for batch in chain([first_batch], batches):
                for row_slice in text_slices(batch["text"], ENCODE_SLICE_BYTES):
                    writer.add(
                        batch["doc_id"][row_slice],
                        *text_encoder.encode(batch["text"][row_slice], eos_id),
                    )
            writer.finish(eos_id)
        yield pa.record_batch(
            {
                "shard": pa.array([TaskContext.get().partitionId()], pa.int32()),
                "file": [path.rpartition("/")[2]],
                "n_sequences": [-(-writer.n_tokens // sequence_length)],
                "n_tokens": [writer.n_tokens],
            }
        )

    keyed_docs = docs.select(
        F.col("doc_id").cast("bigint"), "text", F.xxhash64("text").alias("tie")
    )
    sorted_docs = keyed_docs.repartitionByRange("doc_id", "tie").sortWithinPartitions(
        "doc_id", "tie"
    )
    map_partitions(sorted_docs, write_shard, _INDEX_SCHEMA).write.parquet(
        filesystem.locate("index")
    )
    return shard_index(spark, folder)


def shard_index(spark: SparkSession, folder: str) -> DataFrame:
    """Return each shard's ``path``, sizes and global offsets (``first_sequence`` and ``first_token``)."""
    filesystem = HadoopFileSystem(spark, folder)
    preceding_shards = Window.orderBy("shard").rowsBetween(
        Window.unboundedPreceding, -1
    )
    return (
        spark.read.schema(_INDEX_SCHEMA)
        .parquet(filesystem.locate("index"))
        .select(
            F.concat(F.lit(f"{filesystem.folder}/"), "file").alias("path"),
            "n_sequences",
            "n_tokens",
            F.coalesce(F.sum("n_sequences").over(preceding_shards), F.lit(0)).alias(
                "first_sequence"
            ),
            F.coalesce(F.sum("n_tokens").over(preceding_shards), F.lit(0)).alias(
                "first_token"
            ),
        )
    )


def read_token_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Read each document's ``doc_id``, global ``start`` offset, ``n_tokens`` and ``ids`` (little-endian uint32)."""

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                with TokenShard(entry["path"]) as shard:
                    yield from shard.documents(entry["first_token"])

    shards = (
        shard_index(spark, folder)
        .select("path", "first_token")
        .repartition(task_count(spark))
    )
    return map_partitions(
        shards, read_shards, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


class TokenShard:
    """Random-access reader for the sequences in one shard. Reads from the local filesystem are zero-copy."""

    def __init__(self, path: str):
        self._source = open_file(path)
        self._file = pa.ipc.open_file(self._source)
        self._batch_rows = self._file.get_batch(0).num_rows

    def __enter__(self) -> "TokenShard":
        return self

    def __exit__(self, *_) -> None:
        self._source.close()

    def __len__(self) -> int:
        last_batch_idx = self._file.num_record_batches - 1
        return (
            last_batch_idx * self._batch_rows
            + self._file.get_batch(last_batch_idx).num_rows
        )

    def __getitem__(self, index: int) -> dict[str, pa.Array]:
        """Return a sequence's token ids, masks and document ids as views into the file."""
        if not 0 <= index < len(self):
            raise IndexError(index)
        batch_idx, row_idx = divmod(index, self._batch_rows)
        batch = self._file.get_batch(batch_idx)
        return {name: batch[name][row_idx].values for name in batch.schema.names}

    def documents(self, first_token: int) -> Iterator[pa.RecordBatch]:
        """Reassemble documents from the packed sequences, buffering each batch's last document until it is complete."""
        doc_ids = pa.array([], pa.int64())
        starts = np.empty(0, np.int64)
        pending_ids = []
        tokens_read = 0
        for batch_idx in range(self._file.num_record_batches):
            batch = self._file.get_batch(batch_idx)
            new_starts = (
                np.flatnonzero(
                    batch["start_mask"].flatten().to_numpy(zero_copy_only=False)
                )
                + tokens_read
            )
            pending_ids.append(
                batch["input_ids"]
                .flatten()
                .to_numpy()[: batch["attention_mask"].flatten().true_count]
            )
            tokens_read += len(pending_ids[-1])
            doc_ids = pa.concat_arrays([doc_ids, batch["doc_ids"].flatten()])
            starts = np.append(starts, new_starts)
            if batch_idx == self._file.num_record_batches - 1:
                starts = np.append(starts, tokens_read)
            if num_complete := len(starts) - 1:
                token_ids = np.concatenate(pending_ids, dtype="<u4")
                offsets = starts - starts[0]
                yield pa.record_batch(
                    {
                        "doc_id": doc_ids[:num_complete],
                        "start": starts[:-1] + first_token,
                        "n_tokens": np.diff(starts),
                        "ids": to_binary(token_ids, offsets),
                    }
                )
                doc_ids = doc_ids[num_complete:]
                starts = starts[-1:]
                pending_ids = [token_ids[offsets[-1] :]]


class _ShardWriter:
    """Packs a stream of tokenized documents into record batches with a fixed number of sequences."""

    def __init__(self, sink: pa.NativeFile, id_type: np.dtype, length: int):
        mask_type = pa.list_(pa.bool_(), length)
        self._schema = pa.schema(
            {
                "input_ids": pa.list_(pa.from_numpy_dtype(id_type), length),
                "attention_mask": mask_type,
                "start_mask": mask_type,
                "doc_ids": pa.list_(pa.int64()),
            }
        )
        self._file = pa.ipc.new_file(sink, self._schema)
        self._length = length
        self._batch_tokens = max(_TOKENS_PER_BATCH // length, 1) * length
        self._ids = np.empty(0, id_type)
        self._begins = np.empty(0, bool)
        self._doc_ids = pa.array([], pa.int64())
        self.n_tokens = 0

    def add(
        self, doc_ids: pa.Array, token_ids: np.ndarray, offsets: np.ndarray
    ) -> None:
        start_mask = np.zeros(len(token_ids), bool)
        start_mask[offsets[:-1]] = True
        self._ids, self._begins = np.append(self._ids, token_ids), np.append(
            self._begins, start_mask
        )
        self._doc_ids = pa.concat_arrays([self._doc_ids, doc_ids])
        self.n_tokens += len(token_ids)
        while len(self._ids) >= self._batch_tokens:
            self._write(self._batch_tokens, 0)

    def finish(self, pad_id: int) -> None:
        if len(self._ids):
            self._write(len(self._ids), pad_id)
        self._file.close()

    def _write(self, num_tokens: int, pad_id: int) -> None:
        padding = (0, -num_tokens % self._length)
        input_ids = np.pad(self._ids[:num_tokens], padding, constant_values=pad_id)
        attention_mask = np.pad(np.ones(num_tokens, bool), padding)
        start_mask = np.pad(self._begins[:num_tokens], padding)
        doc_offsets = sizes_to_offsets(
            np.count_nonzero(start_mask.reshape(-1, self._length), axis=1)
        )
        columns = [
            pa.FixedSizeListArray.from_arrays(pa.array(values), self._length)
            for values in (input_ids, attention_mask, start_mask)
        ]
        self._file.write_batch(
            pa.record_batch(
                [*columns, to_lists(self._doc_ids[: doc_offsets[-1]], doc_offsets)],
                self._schema,
            )
        )
        self._ids, self._begins, self._doc_ids = (
            self._ids[num_tokens:],
            self._begins[num_tokens:],
            self._doc_ids[doc_offsets[-1] :],
        )
