"""Folder and small-file operations on any file system accessible to the Spark session."""

from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper for the Hadoop file system containing ``folder``. Paths are relative to it, or fully qualified."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._path_class(str(folder))
        self._system = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.folder: str = self._system.makeQualified(path).toString()
        if self.folder.startswith("file:"):
            # Avoid checksum sidecar files, which cannot be replaced atomically with their data file.
            self._system = self._system.getRawFileSystem()

    def locate(self, path: str) -> str:
        """Resolve a path to a fully qualified URI."""
        return path if ":/" in path else f"{self.folder}/{path}"

    def exists(self, path: str = ".") -> bool:
        """Return whether a file or folder exists."""
        return self._system.exists(self._path(path))

    def names(self, path: str = ".") -> list[str]:
        """Return the sorted names of a folder's non-hidden entries, or an empty list if it does not exist."""
        if not self.exists(path):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(path))
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def size(self, path: str = ".") -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def make_folder(self, path: str = ".") -> None:
        """Create a folder and its parents if they do not exist."""
        self._system.mkdirs(self._path(path))

    def read_text(self, path: str) -> str:
        """Read a small text file into a string."""
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Write a new text file."""
        self.write_bytes(path, text.encode())

    def write_bytes(self, path: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        stream = self._system.create(self._path(path), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()

    def switch_text(self, path: str, text: str) -> None:
        """Replace a small file by renaming a temporary file over it, so readers never see a partial write."""
        temp_path = f"_{uuid4().hex}"
        self.write_text(temp_path, text)
        if not self._system.rename(self._path(temp_path), self._path(path)):
            # HDFS requires the OVERWRITE option to rename over an existing file.
            rename_enum = getattr(
                self._spark._jvm, "org.apache.hadoop.fs.Options$Rename"
            )
            options = self._spark.sparkContext._gateway.new_array(rename_enum, 1)
            options[0] = rename_enum.OVERWRITE
            context_class = getattr(
                self._spark._jvm, "org.apache.hadoop.fs.FileContext"
            )
            context = context_class.getFileContext(
                self._system.getUri(), self._system.getConf()
            )
            context.rename(self._path(temp_path), self._path(path), options)

    def _path(self, path: str) -> JavaObject:
        return self._path_class(self.locate(path))


class OwnedFolder(HadoopFileSystem):
    """A uniquely named folder created by this process. These are the only folders the process may delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self.make_folder()

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.delete(self._path(self.folder), True)

    def remove_on_exit(self) -> None:
        """Delete the folder when the application exits."""
        self._system.deleteOnExit(self._path(self.folder))
