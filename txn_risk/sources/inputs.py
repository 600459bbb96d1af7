"""Batch and streaming readers for the input tables, using their declared schemas."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from txn_risk.schemas import INPUT_TABLE_SCHEMAS
from txn_risk.sources.files import Folder
from txn_risk.sources.tables import resolve_current_path

MAX_FILE_AGE = "36500d"
"""Copied files often keep their original modification times, and by default Spark skips files over a week old."""


def get_input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table under `data_dir`."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read a Parquet file, directory or job output using the schema of the input table `table_name`."""
    schema = StructType.fromDDL(INPUT_TABLE_SCHEMAS[table_name])
    return (
        spark.read.schema(schema)
        .parquet(resolve_current_path(spark, path))
        .select(*schema.names)
    )


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table from `data_dir`."""
    return read_table(spark, get_input_path(data_dir, table_name), table_name)


def stream_files(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Read a Parquet directory or single file as a stream.

    Files from the same write are unordered, so by default a micro-batch reads all unprocessed files. Set
    `files_per_batch` only if older files contain earlier rows, as in a replay, or if order does not matter.
    """
    source = Folder(spark, path)
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, maxFileAge=MAX_FILE_AGE
    )
    if files_per_batch:
        # Disable the listing cache, whose leftover files would make some batches smaller than requested.
        reader = reader.options(maxFilesPerTrigger=files_per_batch, maxCachedFiles=0)
    # The file stream source requires a directory or glob, so pass a single file as a glob.
    glob_pattern = re.sub(r"[^/]+$", r"{\g<0>}", source.path)
    return reader.parquet(glob_pattern if source.is_file() else source.path)
