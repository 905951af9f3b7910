"""Runtime support for the corpus operators: code distribution to executors, Arrow batching and scratch tables."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import larder
from larder.sources.files import HadoopFileSystem
from larder.sources.scratch import Materializer, scratch_path, staging

# Sized so that the arrays built from one slice of text fit in the CPU cache.
SLICE_BYTES = 1 << 19
# Per-row overhead added to the text size, to bound the row count of a slice of very short texts.
_ROW_BYTES = 256

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_PREPARED_APP_IDS: set[str] = set()


def prepare_workers(spark: SparkSession) -> None:
    """Ship the library to the executors and limit the Arrow batch size unless it is already configured."""
    if spark.conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_KEY, "4m")
    sc = spark.sparkContext
    package_dir = Path(larder.__file__).parent
    # If the package is not a directory, it was imported from an archive that spark-submit already distributed.
    if sc.applicationId in _PREPARED_APP_IDS or not package_dir.is_dir():
        return
    zip_buffer = io.BytesIO()
    with zipfile.ZipFile(zip_buffer, "w") as archive:
        for module_path in package_dir.rglob("*.py"):
            archive.writestr(
                module_path.relative_to(package_dir.parent).as_posix(),
                module_path.read_bytes(),
            )
    fs = HadoopFileSystem(spark, scratch_path(spark, "code"))
    fs.write_bytes("larder-code.zip", zip_buffer.getvalue())
    sc.addPyFile(fs.locate("larder-code.zip"))
    _PREPARED_APP_IDS.add(sc.applicationId)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer whose scratch tables are deleted on exit. Shuffle files are cleaned up after each write."""
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP_KEY)
    spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        with staging(spark) as stage:
            yield stage
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, previous_setting)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches, producing batches that match ``schema``."""
    prepare_workers(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_texts(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to batch slices containing about ``slice_bytes`` of ``text``, split on row boundaries."""

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in text_slices(batch["text"], slice_bytes):
                yield func(batch[row_slice])

    return map_partitions(df, process_partition, schema)


def make_text_udf(
    spark: SparkSession, func: Callable[..., pa.Array], return_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` as an Arrow UDF whose first argument is a text column. Columns not passed to it stay in the JVM."""
    prepare_workers(spark)

    def process_batch(*columns: pa.Array) -> pa.Array:
        row_slices = text_slices(columns[0], SLICE_BYTES)
        return pa.concat_arrays(
            [
                func(*(column[row_slice] for column in columns))
                for row_slice in row_slices
            ]
        )

    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for a filter on its result.
    return F.arrow_udf(process_batch, return_type).asNondeterministic()


def text_slices(texts: pa.Array, slice_bytes: int) -> list[slice]:
    """Return consecutive row slices of about ``slice_bytes`` each. Individual texts are never split."""
    sizes = (
        pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + _ROW_BYTES
    )
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // slice_bytes, prepend=-1)
    ).tolist()
    return [slice(start, end) for start, end in zip(starts, [*starts[1:], len(texts)])]


def spare_name(purpose: str) -> str:
    """Generate a unique temporary column name that cannot collide with the caller's columns."""
    return f"{purpose}_{uuid4().hex}"


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a column, replacing any column of the same name."""
    temp_col = spare_name("fields")
    df = df.withColumn(temp_col, struct)
    return df.withColumns(
        {field: F.col(temp_col)[field] for field in df.schema[temp_col].dataType.names}
    ).drop(temp_col)


def text_key(text_col: str = "text") -> Column:
    """Return a 12-byte content hash of the text, so operators do not need unique ids. Null is treated as empty."""
    return F.unhex(F.substring(F.md5(F.coalesce(text_col, F.lit(""))), 1, 24))
