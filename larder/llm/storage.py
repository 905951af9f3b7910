"""Direct file I/O from Spark tasks, in a directory shared by all executors.

Each task attempt writes to a unique file name and returns that name as a row. Spark commits the rows of only one
attempt, so files orphaned by a lost executor are never listed or read.
"""

from uuid import uuid4

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext


def new_task_attempt_path(folder: str, suffix: str) -> str:
    """Return a unique output path for the current task attempt."""
    return f"{folder}/shard-{TaskContext.get().partitionId():06d}-{uuid4().hex}{suffix}"


def create_file(path: str) -> pa.NativeFile:
    """Open a file for writing without compression, regardless of its extension."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_output_stream(fs_path, compression=None, buffer_size=1 << 20)


def open_file(path: str) -> pa.NativeFile:
    """Open a file for random access. Files on the local filesystem are memory-mapped."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(use_mmap=True), "/" + path.removeprefix(
            "file:"
        ).lstrip("/")
    return fs.FileSystem.from_uri(path.replace("s3a://", "s3://", 1))
