"""Path operations on any file system that Spark supports: HDFS, an object store or a local disk."""

from __future__ import annotations

from pyspark.sql import SparkSession

PARQUET_CODEC = "zstd"

# Temporary folders created by this application, which are therefore safe to delete.
_TEMP_PATHS: set[str] = set()


class HadoopPath:
    """A file or folder accessed through the session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        jvm_path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._system = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(jvm_path)
        self.uri: str = self._path.toString()

    def __truediv__(self, child: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self.uri}/{child}")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def names(self) -> list[str]:
        """List a folder's entry names in sorted order. A file returns its own name; a missing path returns []."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )

    def touch(self) -> None:
        """Create a marker file. It is empty, so readers can never see a partial write."""
        self._system.createNewFile(self._path)

    def move_to(self, target: HadoopPath) -> None:
        """Rename to `target`, which must be on the same file system and must not already exist."""
        self._system.mkdirs(target._path.getParent())
        if target.exists() or not self._system.rename(self._path, target._path):
            raise OSError(f"cannot move {self.uri} to {target.uri}")

    def create_temporary(self) -> None:
        """Create a new folder that is deleted when the application exits."""
        if self.exists():
            raise FileExistsError(self.uri)
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)
        _TEMP_PATHS.add(self.uri)

    def remove_temporary(self) -> None:
        """Delete a folder created by `create_temporary` in this application. Other paths raise `PermissionError`."""
        if self.uri not in _TEMP_PATHS:
            raise PermissionError(
                f"{self.uri} is not a temporary folder of this application"
            )
        _TEMP_PATHS.remove(self.uri)
        self._system.cancelDeleteOnExit(self._path)
        self._system.delete(self._path, True)
