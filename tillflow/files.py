"""Path abstraction over the Hadoop file system that Spark is configured to use."""

from __future__ import annotations

from pyspark.sql import SparkSession


class StoragePath:
    """File system operations that the DataFrame reader and writer do not provide."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> StoragePath:
        return StoragePath(self.spark, f"{self.path}/{name}")

    @property
    def parent(self) -> StoragePath:
        return StoragePath(self.spark, self._path.getParent().toString())

    @property
    def uri(self) -> str:
        """The fully qualified URI, for readers that do not use Spark's default file system."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def is_mounted(self) -> bool:
        """Return whether the path is on the local file system (``file`` scheme)."""
        return self._system.getUri().getScheme() == "file"

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        names = (
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Write a new file, failing if it already exists."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def rename(self, target: StoragePath) -> None:
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.path} to {target.path}")

    def modified_millis(self) -> int:
        return self._system.getFileStatus(self._path).getModificationTime()

    def set_modified_millis(self, millis: int) -> None:
        self._system.setTimes(self._path, millis, -1)

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._system.deleteOnExit(self._path)
