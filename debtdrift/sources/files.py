"""File utilities for any Hadoop-compatible file system accessible to Spark."""

import uuid

from pyspark.sql import SparkSession


class HadoopFiles:
    """Small-file I/O through the Hadoop FileSystem for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self, path: str) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self.exists(directory):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._fs.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith("."))

    def size(self, path: str) -> int:
        """Return the total size of a file or directory tree in bytes."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def modified_at(self, path: str) -> float:
        """Return the modification time in seconds since the epoch."""
        return self._fs.getFileStatus(self._path(path)).getModificationTime() / 1000

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._fs.create(self._path(path), True)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def create_new(self, path: str, text: str) -> bool:
        """Atomically create a file containing ``text``. Return False if it already exists."""
        temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}"
        self.write_text(temp_path, text)
        if not self.exists(path) and self._fs.rename(
            self._path(temp_path), self._path(path)
        ):
            return True
        self._fs.delete(self._path(temp_path), False)
        return False

    def temporary_folder(self, parent_dir: str, prefix: str) -> str:
        """Create a uniquely named directory that is deleted when the application exits."""
        temp_dir = f"{parent_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._path(temp_dir))
        self._fs.deleteOnExit(self._path(temp_dir))
        return temp_dir
