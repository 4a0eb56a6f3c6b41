"""Directory listing and small text file I/O through the Hadoop FileSystem API."""

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on a local file system, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
        self._path = self._path_type(path)
        self._files = self._path.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def names(self) -> list[str]:
        """Return the sorted entry names, excluding those that Spark treats as hidden."""
        if not self._files.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def full_path(self) -> str:
        """Return the fully qualified path, which is independent of the working directory."""
        return self._files.makeQualified(self._path).toString()

    def has(self, name: str) -> bool:
        """Return whether the named entry exists."""
        return self._files.exists(self._path_type(self._path, name))

    def read_text(self, name: str) -> str:
        """Return the contents of a file as a string."""
        stream = self._files.open(self._path_type(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._path_type(self._path, f"_draft-{uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        target = self._path_type(self._path, name)
        if self.has(name) or not self._files.rename(temp_path, target):
            raise FileExistsError(target.toString())

    def move(self, name: str, target: str) -> None:
        """Move an entry within the same file system. Raise ``FileExistsError`` if the target exists."""
        destination = self._path_type(target)
        self._files.mkdirs(destination.getParent())
        if self._files.exists(destination) or not self._files.rename(
            self._path_type(self._path, name), destination
        ):
            raise FileExistsError(target)
