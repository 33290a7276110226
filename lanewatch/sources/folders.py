"""Folder operations using the Hadoop FileSystem API, which supports any file system Spark can write to."""

from pyspark.sql import SparkSession


class Folder:
    """A folder that may not exist yet. `folder / name` returns a subfolder."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._location().getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._location())

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same location outside Hadoop."""
        return self._files.makeQualified(self._location()).toUri().toASCIIString()

    def is_on_local_disk(self) -> bool:
        return self._files.getUri().getScheme() == "file"

    def create(self) -> None:
        self._files.mkdirs(self._location())

    def size(self) -> int:
        """Return the total size of all files in bytes, or 0 if the folder does not exist."""
        return (
            self._files.getContentSummary(self._location()).getLength()
            if self.exists()
            else 0
        )

    def numbers(self, partition_key: str) -> list[int]:
        """Return N for each `partition_key=N` subfolder, in ascending order."""
        entries = (
            self._files.globStatus(self._hadoop_path(f"{self.path}/{partition_key}=*"))
            or []
        )
        return sorted(
            int(entry.getPath().getName().partition("=")[2]) for entry in entries
        )

    def _location(self):
        return self._hadoop_path(self.path)


class OwnedFolder(Folder):
    """A folder created by this instance. Only owned folders can be moved or deleted."""

    def __init__(self, spark: SparkSession, path: str):
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(self.path)
        self.create()

    def publish(self, target: Folder) -> None:
        """Atomically rename this folder to `target`. An existing target is never overwritten."""
        self._rename(self, target)
        self.path = target.path

    def publish_part(self, name: str, target: Folder) -> None:
        """Rename the subfolder `name` to `target`, with the same guarantees as `publish`."""
        self._rename(self / name, target)

    def remove(self) -> None:
        self._files.delete(self._location(), True)

    def _rename(self, source: Folder, target: Folder) -> None:
        self._files.mkdirs(target._location().getParent())
        if target.exists() or not self._files.rename(
            source._location(), target._location()
        ):
            raise OSError(f"could not rename {source.path} to {target.path}")
