"""Directory operations on any Hadoop-compatible file system: HDFS, an object store or a local disk."""

from pyspark.sql import SparkSession


class Folder:
    """A path on a file system accessible to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def child(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def create(self) -> "Folder":
        self._files.mkdirs(self._path)
        return self

    def names(self) -> list[str]:
        """Return the names of the immediate children, or an empty list if the directory does not exist."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        ]

    def numbers(self, column: str) -> list[int]:
        """Return the integer partition values of the entries named ``column=N``."""
        return [
            int(name.removeprefix(f"{column}="))
            for name in self.names()
            if name.startswith(f"{column}=")
        ]

    def mounted_path(self) -> str:
        """Return the local file system path, for use outside Spark."""
        uri = self._files.makeQualified(self._path).toUri()
        if uri.getScheme() != "file":
            raise ValueError(f"{self.path} is not on a mounted file system")
        return uri.getPath()

    def rename_to(self, target: "Folder") -> "Folder":
        """Rename the directory to ``target``, which must not already exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.path} to {target.path}")
        return target

    def remove(self) -> None:
        """Delete the directory recursively. Use only for directories created by the running job."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Delete the directory on application exit. Use only for directories created by this application."""
        self._files.deleteOnExit(self._path)
