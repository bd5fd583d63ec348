"""File operations that Spark's readers and writers do not provide, for any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a local disk, HDFS or an object store. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._jvm = spark._jvm
        self._path_class = self._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_class(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def uri(self) -> str:
        """Return the fully qualified URI, which does not depend on the working directory."""
        return self._files.makeQualified(self._path).toString()

    def names(self, suffix: str = "") -> list[str]:
        """List the names of files and subdirectories that end in ``suffix``."""
        if not self._files.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return [name for name in names if name.endswith(suffix)]

    def has(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically by renaming a temporary file. Return False if the target already exists."""
        target_path = self._child(name)
        temp_path = self._child(f"_{uuid4().hex}.pending")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self._files.exists(target_path) and self._files.rename(
            temp_path, target_path
        )

    def _child(self, name: str):
        return self._path_class(self._path, name)


class TemporaryFolder(Folder):
    """Context manager that creates a unique directory and deletes it on exit. The library deletes nothing else."""

    def __init__(self, spark: SparkSession, parent: str) -> None:
        self.path = f"{parent}/temporary-{uuid4().hex}"
        super().__init__(spark, self.path)

    def __enter__(self) -> TemporaryFolder:
        self._files.mkdirs(self._path)
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._files.delete(self._path, True)
