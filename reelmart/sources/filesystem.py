"""File utilities for any file system that Spark can access."""

from uuid import uuid4

from pyspark.sql import SparkSession


class SharedPath:
    """A local, HDFS or object-store path, accessed using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme, normalized for comparison."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def existing(self) -> str:
        """Return the absolute path, raising `FileNotFoundError` if it does not exist."""
        if not self.exists():
            raise FileNotFoundError(self.absolute())
        return self.absolute()

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        return [
            status.getPath().toString()
            for status in self._files.globStatus(self._path) or []
        ]

    def total_bytes(self) -> int:
        """Return the total size of all files under the paths matching this glob pattern."""
        return sum(
            self._files.getContentSummary(status.getPath()).getLength()
            for status in self._files.globStatus(self._path) or []
        )

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create the file atomically by writing a temporary file and renaming it."""
        temp_path = self._path.suffix(f".{uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._files.rename(temp_path, self._path):
            raise OSError(f"could not create {self.absolute()}")


class OwnFolder(SharedPath):
    """A new, uniquely named directory. These are the only paths that the library deletes."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        self.location = f"{parent}/{prefix}-{uuid4().hex}"
        super().__init__(spark, self.location)

    def remove(self) -> None:
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)
