"""Hadoop file system operations that Spark's readers and writers do not provide."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on any Hadoop-compatible file system. No method deletes or overwrites data."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._location = spark._jvm.org.apache.hadoop.fs.Path(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self._location.getName()

    def exists(self) -> bool:
        return self._system.exists(self._location)

    def create(self) -> None:
        self._system.mkdirs(self._location)

    def is_file(self) -> bool:
        return self._system.isFile(self._location)

    def names(self, prefix: str) -> list[str]:
        """Return the sorted entry names that start with `prefix`, or an empty list if the directory is missing."""
        entries = self._system.globStatus(self._location.suffix(f"/{prefix}*")) or []
        return sorted(entry.getPath().getName() for entry in entries)

    def entry_count(self) -> int:
        return len(self._system.listStatus(self._location))

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories, or 0 if the path does not exist."""
        return (
            self._system.getContentSummary(self._location).getLength()
            if self.exists()
            else 0
        )

    def first_data_file(self) -> str | None:
        """Return the name of the first non-hidden file in an unordered recursive listing, or None."""
        files = self._system.listFiles(self._location, True)
        while files.hasNext():
            name = files.next().getPath().getName()
            if not name.startswith(("_", ".")):
                return name
        return None

    def rename_to(self, target: "Folder") -> None:
        """Rename this directory to `target`, which must not already exist."""
        renamed = not target.exists() and self._system.rename(
            self._location, target._location
        )
        # If a concurrent writer created the target, Hadoop moves the directory *into* it instead of failing.
        if not renamed or (target / self.name).exists():
            raise FileExistsError(
                f"could not publish {target.path}; is another job writing it?"
            )

    def stamp(self, name: str, epoch_millis: int) -> None:
        """Set the modification time of a file in this directory."""
        self._system.setTimes(self._location.suffix(f"/{name}"), epoch_millis, -1)

    def modified_at(self, name: str) -> int:
        """Return the modification time of a file in this directory, in epoch milliseconds."""
        return self._system.getFileStatus(
            self._location.suffix(f"/{name}")
        ).getModificationTime()
