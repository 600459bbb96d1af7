"""Output tables stored as directories of Parquet files.

Each write goes to a hidden staging directory and is committed by renaming it. Readers therefore never
see a partial write, an interrupted job leaves the table unchanged, and nothing is ever overwritten.
"""

import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from datetime import date
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txn_risk.session import create_small_dataframe
from txn_risk.sources.files import Folder

Schema = StructType | str | None


@contextmanager
def publishing(parent: Folder, name: str) -> Iterator[str]:
    """Yield a hidden staging path and rename it to `parent/name` if the block succeeds."""
    staging_dir = parent / f"_pending-{uuid.uuid4().hex}"
    yield staging_dir.path
    staging_dir.rename_to(parent / name)


class AppendTable:
    """An append-only table stored as `load=<name>` directories. Appends are idempotent per load name."""

    def __init__(self, spark: SparkSession, path: str):
        self.folder = Folder(spark, path)

    def has(self, load_name: str) -> bool:
        return (self.folder / _format_load_dir(load_name)).exists()

    def append(self, rows: DataFrame, load_name: str | None = None) -> str:
        """Append `rows` unless a load with this name already exists, and return the load's path."""
        load_name = load_name or uuid.uuid4().hex
        if not self.has(load_name):
            with publishing(self.folder, _format_load_dir(load_name)) as path:
                rows.write.parquet(path)
        return f"{self.folder.path}/{_format_load_dir(load_name)}"

    def read(self, schema: Schema = None) -> DataFrame:
        """Read all loads. Return an empty DataFrame if `schema` is given and the table does not exist yet."""
        if schema is not None and not self.folder.exists():
            return create_small_dataframe(self.folder.spark, [], schema)
        reader = _create_reader(self.folder.spark, schema).option(
            "recursiveFileLookup", True
        )
        return reader.parquet(self.folder.path)


class VersionedTable:
    """A table stored as full snapshots in `version=<n>` directories. The highest version is current."""

    def __init__(self, spark: SparkSession, path: str, file_format: str = "parquet"):
        self.folder = Folder(spark, path)
        self.file_format = file_format

    def versions(self) -> list[int]:
        return sorted(int(name.split("=")[1]) for name in self.folder.names("version="))

    def path_of(self, version: int | None = None) -> str:
        """Return the path of `version`, defaulting to the current version."""
        if version is None:
            version = max(self.versions(), default=None)
        if version is None:
            raise FileNotFoundError(f"nothing has been written to {self.folder.path}")
        return f"{self.folder.path}/version={version}"

    def next_version(self):
        """Return a context manager that yields the staging path for the next version."""
        return publishing(self.folder, f"version={max(self.versions(), default=0) + 1}")

    def replace(self, rows: DataFrame, *partition_by: str) -> DataFrame:
        """Write `rows` as the next version and return a DataFrame backed by the written files."""
        with self.next_version() as path:
            rows.write.partitionBy(*partition_by).save(path, self.file_format)
        return self.read(rows.schema).select(*rows.columns)

    def read(self, schema: Schema = None, version: int | None = None) -> DataFrame:
        return _create_reader(self.folder.spark, schema).load(
            self.path_of(version), self.file_format
        )


def resolve_current_path(spark: SparkSession, path: str) -> str:
    """Return the current version's path if `path` is a `VersionedTable`, otherwise `path` itself."""
    table = VersionedTable(spark, path)
    return table.path_of() if table.versions() else str(path)


class PartitionedTable:
    """A table partitioned by one column, with dynamic partition overwrite semantics."""

    def __init__(self, spark: SparkSession, path: str, partition_column: str):
        self.writes = VersionedTable(spark, path)
        self.column = partition_column

    def replace_partitions(self, rows: DataFrame, days: Iterable[date] = ()) -> None:
        """Replace the partitions present in `rows`, plus those for `days` even if they are now empty."""
        with self.writes.next_version() as path:
            rows.write.partitionBy(self.column).parquet(path)
            for day in days:
                Folder(rows.sparkSession, f"{path}/{self.column}={day}").create()

    def read(self, schema: Schema = None) -> DataFrame:
        """Read each partition from the latest version that contains it."""
        root, paths, seen = self.writes.folder, [], set()
        for version in reversed(self.writes.versions()):
            version_dir = root / f"version={version}"
            partitions = set(version_dir.names(f"{self.column}="))
            if partitions & seen:
                paths += [f"{version_dir.path}/{name}" for name in partitions - seen]
            else:
                paths.append(version_dir.path)
            seen |= partitions
        reader = _create_reader(root.spark, schema).option("basePath", root.path)
        return reader.parquet(*paths).drop("version")


class UpsertTable:
    """A merge-on-read table with one current row per key, for streams that update a few keys at a time.

    Rewriting the table for every micro-batch would cost more the longer the stream runs. Instead,
    batches are appended and `merge_fn` reduces them to one row per key at read time; it must accept
    its own output as input. Once the appended batches are at least as large as the compacted data,
    the table is compacted into a new version, which bounds both read and write amplification.
    """

    _COMBINED = "combined"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        weigh_every: int = 50,
    ):
        self.stored = VersionedTable(spark, path)
        self.spark = spark
        self.combine = merge_fn
        self.weigh_every = weigh_every

    def upsert(self, rows: DataFrame, load_name: str) -> None:
        """Upsert `rows`, skipping a load that was already applied in either of the last two versions."""
        recent_tables = [
            self._loads(version) for version in self.stored.versions()[-2:] or [1]
        ]
        if any(table.has(load_name) for table in recent_tables):
            return
        current_table = recent_tables[-1]
        current_table.append(rows, load_name)
        if current_table.folder.entry_count() % self.weigh_every == 0:
            compacted_dir = current_table.folder / _format_load_dir(self._COMBINED)
            if current_table.folder.size() >= 2 * compacted_dir.size():
                with self.stored.next_version() as path:
                    AppendTable(self.spark, path).append(
                        self.read(rows.schema), self._COMBINED
                    )

    def read(self, schema: Schema = None) -> DataFrame:
        return self.combine(self._loads().read(schema))

    def _loads(self, version: int | None = None) -> AppendTable:
        return AppendTable(self.spark, self.stored.path_of(version))


def _create_reader(spark: SparkSession, schema: Schema):
    return spark.read if schema is None else spark.read.schema(schema)


def _format_load_dir(load_name: str) -> str:
    return f"load={quote(load_name, safe='')}"
