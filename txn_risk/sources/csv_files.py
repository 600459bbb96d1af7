"""Read CSV exports as text lines and restore CSV files from archived lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    lit,
    lpad,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    struct,
    url_decode,
    url_encode,
)

from txn_risk.session import materialize
from txn_risk.sources.files import Folder
from txn_risk.sources.inputs import MAX_FILE_AGE

LINES_PER_PART = 500_000

# A large export is stored as an `export=<URL-encoded name>` directory of part files, each with the header.
_EXPORT = "export"


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a CSV file or export directory as input for `parse_exports`.

    The result is materialised to keep line numbers stable: a second scan could split the files into
    different blocks, for example after executor loss.
    """
    return materialize(with_line_order(_load_lines(spark.read, Folder(spark, path))))


def stream_lines(
    spark: SparkSession, path: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream the lines of new files in a directory. Apply `with_line_order` to each micro-batch."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _load_lines(reader.option("maxFileAge", MAX_FILE_AGE), Folder(spark, path))


def with_line_order(lines: DataFrame) -> DataFrame:
    """Add a `line_no` sort key that preserves each file's line order when its blocks are read in parallel."""
    sort_key = struct("block_start", monotonically_increasing_id().alias("row"))
    return lines.withColumn("line_no", sort_key).drop("block_start")


def restore_exports(
    lines: DataFrame, output_dir: str, lines_per_part: int = LINES_PER_PART
) -> None:
    """Write archived lines (`file_name`, `line_no`, `line_text`) to a new directory of CSV files.

    Each export is split into part files that repeat its header, so large exports are written in parallel.
    """
    lines_with_part = lines.withColumn(
        "part_no", floor(col("line_no") / lines_per_part)
    )
    is_header = col("line_no") == 1
    headers = (
        lines_with_part.select("file_name", "part_no")
        .distinct()
        .join(lines.filter(is_header), "file_name")
    )
    output_lines = lines_with_part.filter(~is_header).unionByName(headers)
    (
        output_lines.withColumn(_EXPORT, url_encode("file_name"))
        .withColumn("part_no", lpad("part_no", 12, "0"))
        .repartition(_EXPORT, "part_no")
        .sortWithinPartitions(_EXPORT, "part_no", "line_no")
        .select(_EXPORT, "part_no", "line_text")
        .write.partitionBy(_EXPORT, "part_no")
        .text(output_dir)
    )


def _load_lines(reader, source: Folder) -> DataFrame:
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    if source.names(f"{_EXPORT}="):
        reader = reader.schema(f"value string, {_EXPORT} string, part_no string")
        file_name = coalesce(url_decode(_EXPORT), lit(""))
    # Split on LF and CRLF only, because a bare carriage return can appear inside a quoted field.
    return reader.text(source.path, lineSep="\n").select(
        file_name.alias("file_name"),
        col("_metadata.file_path").alias("part"),
        col("_metadata.file_block_start").alias("block_start"),
        regexp_replace("value", r"\r\z", "").alias("line_text"),
    )
