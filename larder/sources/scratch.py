"""Scratch space for intermediate tables, in the shared folder that ``spark.checkpoint.dir`` names.

Tables written here survive the loss of any executor. Each application works in a subfolder of its own,
which is removed when the application ends.
"""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from larder.sources.files import OwnedFolder

Materializer = Callable[[DataFrame], DataFrame]

_APPLICATION_FOLDERS: dict[tuple[str, str], str] = {}


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a new, unique path in scratch storage."""
    return f"{_get_application_folder(spark)}/{prefix}-{uuid4().hex}"


def materialize(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Write a DataFrame to a new Parquet path, in scratch storage by default, and read it back.

    Besides truncating the lineage, this gives the optimizer accurate size statistics, so the table is broadcast
    only if it is small, and enables column pruning downstream.
    """
    path = path or scratch_path(rows.sparkSession, "table")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a ``materialize`` function whose tables are deleted on exit. Later reads must not depend on them."""
    folder = OwnedFolder(spark, _get_application_folder(spark), "stage")
    try:
        yield lambda rows: materialize(rows, folder.locate(f"table-{uuid4().hex}"))
    finally:
        folder.remove()


@contextmanager
def staged(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize a DataFrame and delete its files on exit, so long-running streams do not leak storage."""
    with staging(rows.sparkSession) as stage:
        yield stage(rows)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured unless Spark runs in local mode."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if not context.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share"
        )
    return f"file://{tempfile.gettempdir()}"


def _get_application_folder(spark: SparkSession) -> str:
    """Return the application's scratch folder. All sessions share it, since each micro-batch has its own session."""
    parent = get_shared_folder(spark)
    app_id = spark.sparkContext.applicationId
    if (parent, app_id) not in _APPLICATION_FOLDERS:
        folder = OwnedFolder(spark, parent, "larder")
        folder.remove_on_exit()
        _APPLICATION_FOLDERS[parent, app_id] = folder.folder
    return _APPLICATION_FOLDERS[parent, app_id]
