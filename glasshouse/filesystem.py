"""Directory listing and marker files on any Hadoop-compatible file system: HDFS, object store or local disk."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._fs = self._hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified, PyArrow-compatible URI, for tasks that open files directly."""
        return (
            self._fs.makeQualified(self._hadoop_path)
            .toUri()
            .toASCIIString()
            .replace("s3a://", "s3://", 1)
        )

    @property
    def mounted_path(self) -> str | None:
        """The local file system path, or None on HDFS or an object store."""
        qualified_uri = self._fs.makeQualified(self._hadoop_path).toUri()
        return qualified_uri.getPath() if qualified_uri.getScheme() == "file" else None

    def exists(self) -> bool:
        return self._fs.exists(self._hadoop_path)

    def child_names(self) -> list[str]:
        """List the names of this directory's direct children. Return an empty list if it doesn't exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._hadoop_path)
        ]

    def matching_files(self) -> list[tuple[str, int]]:
        """Return the full path and modification time (epoch milliseconds) of each file matching this glob."""
        statuses = self._fs.globStatus(self._hadoop_path) or []
        return [
            (status.getPath().toString(), status.getModificationTime())
            for status in statuses
            if status.isFile()
        ]

    def read_text(self) -> str:
        stream = self._fs.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. The file must not already exist."""
        temp_path = self._hadoop_path.suffix(".draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._hadoop_path):
            raise OSError(f"could not create {self.path}")

    def move_to(self, target: Location) -> None:
        """Move this directory to `target`, which must not already exist."""
        self._fs.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._fs.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"could not move {self.path} to {target.path}")


class TemporaryFolder(Location):
    """A directory created on initialization and deleted by `remove` or on exit.

    This is the only kind of directory the library deletes.
    """

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)
        self._fs.mkdirs(self._hadoop_path)
        self._fs.deleteOnExit(self._hadoop_path)

    def remove(self) -> None:
        self._fs.delete(self._hadoop_path, True)
        self._fs.cancelDeleteOnExit(self._hadoop_path)
