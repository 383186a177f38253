"""Basic file operations on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class HadoopPath:
    """A path on a Hadoop file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._spark = spark
        self._handle = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._handle.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._handle)

    def names(self) -> list[str]:
        """List the entry names in the directory, or return an empty list if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._system.listStatus(self._handle)
        ]

    def subfolders(self, depth: int) -> list[str]:
        """List the relative paths of ``<column>=<value>`` partition directories at ``depth``."""
        statuses = self._system.globStatus(self._handle.suffix("/*=*" * depth)) or []
        return [
            "/".join(status.getPath().toString().split("/")[-depth:])
            for status in statuses
        ]

    def read_text(self) -> str:
        """Read the entire file as UTF-8 text."""
        stream = self._system.open(self._handle)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file with UTF-8 encoded text."""
        self.create(text.encode())

    def create(self, content: bytes) -> None:
        """Create the file atomically by writing to a temporary file and renaming it."""
        temp_path = HadoopPath(self._spark, f"{self.path}.{uuid.uuid4().hex}")._handle
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._handle):
            raise FileExistsError(f"Another writer has created {self.path}")


class ManagedFolder(HadoopPath):
    """A new directory with a random suffix. Only managed directories support deletion."""

    def __init__(self, spark: SparkSession, prefix: str):
        super().__init__(spark, f"{prefix}-{uuid.uuid4().hex}")
        self._system.mkdirs(self._handle)

    def remove(self) -> None:
        """Delete the directory recursively."""
        self._system.delete(self._handle, True)
