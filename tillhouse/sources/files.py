"""File and directory operations on any file system that Spark is configured to access."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Location:
    """A path on a Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def _hadoop_path(self):
        return getattr(self.spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")(
            self.path
        )

    def _call(self, method_name: str, *args):
        path = self._hadoop_path()
        file_system = path.getFileSystem(
            self.spark.sparkContext._jsc.hadoopConfiguration()
        )
        return getattr(file_system, method_name)(path, *args)

    def absolute(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._call("makeQualified").toString()

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._call("exists")

    def names(self) -> list[str]:
        """Return the sorted names of the directory's entries, or an empty list if it does not exist."""
        if not self.exists():
            return []
        # Transfer the listing as a single string to avoid three Py4J calls per entry.
        jvm = self.spark.sparkContext._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._call("listStatus")
        )
        listing = getattr(jvm, "scala.Predef").genericWrapArray(paths).mkString("\0")
        return sorted(path.rpartition("/")[2] for path in listing.split("\0") if path)

    def subfolders(self) -> list[Location]:
        """Return the immediate subdirectories."""
        return [
            self / status.getPath().getName()
            for status in self._call("listStatus")
            if status.isDirectory()
        ]

    def size(self) -> int:
        """Return the total size in bytes of all files at or under this path."""
        return self._call("getContentSummary").getLength()

    def touch(self) -> None:
        """Create an empty file, failing if it already exists."""
        self._call("create", False).close()
