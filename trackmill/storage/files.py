"""File and directory operations on any file system Spark supports (HDFS, object stores, local disk)."""

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed through a Spark session's Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def hadoop(self):
        """Return the Hadoop ``FileSystem`` and ``Path`` objects."""
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path

    def uri(self) -> str:
        """Return the fully qualified URI, using the default file system's scheme if the path has none."""
        fs, path = self.hadoop()
        return fs.makeQualified(path).toString()

    def exists(self) -> bool:
        fs, path = self.hadoop()
        return fs.exists(path)

    def size(self) -> int:
        """Return the size in bytes, summed recursively for a directory."""
        fs, path = self.hadoop()
        return fs.getContentSummary(path).getLength()

    def names(self) -> list[str]:
        """Return the sorted names of the directory's immediate children, or an empty list if it does not exist."""
        fs, path = self.hadoop()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def make_folder(self) -> None:
        fs, path = self.hadoop()
        fs.mkdirs(path)

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file, failing if it already exists."""
        fs, path = self.hadoop()
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def move_to(self, target: "Location") -> None:
        """Publish a completed file or directory by renaming it to ``target``, failing if the target exists."""
        fs, path = self.hadoop()
        if target.exists() or not fs.rename(path, target.hadoop()[1]):
            raise FileExistsError(f"cannot move {self.path} to {target.path}")
