"""Parse CSV exports and upsert them into the payment history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from txn_risk.functions.csv_fields import decode_line, parse_header
from txn_risk.functions.validation import (
    failure_reasons,
    presence_checks,
    transaction_checks,
)
from txn_risk.operators.joins import join_lookup
from txn_risk.operators.messages import accepted, rejected
from txn_risk.operators.rows import with_column_evaluated_once, last_by
from txn_risk.schemas import HISTORICAL_TRANSACTION_FIELDS, TRANSACTION_FIELDS


def parse_exports(lines: DataFrame) -> DataFrame:
    """Parse each non-blank data line into typed columns using its file's header.

    `lines` has `file_name`, `line_text` and a `line_no` that increases within each file. If an export
    spans several files, each with its own header, `part` identifies the file. Adds the payment
    history fields and `errors`. A line is malformed if its quoting is invalid or its field count
    differs from the header's.

    Spark's CSV reader is unsuitable: it applies one column order to all files and accepts unclosed quotes.
    """
    source_col = "part" if "part" in lines.columns else "file_name"
    data_lines = join_lookup(
        lines, _parse_headers(lines, source_col), [source_col], ["line_no"]
    ).filter((col("line_no") != col("header_no")) & col("line_text").rlike(r"\S"))
    decoded = with_column_evaluated_once(
        data_lines,
        "record",
        decode_line(col("line_text"), col("layout"), HISTORICAL_TRANSACTION_FIELDS),
    )
    checks = {**presence_checks(["trans_num"]), **transaction_checks()}
    flattened = decoded.select(
        *lines.columns, isnull("record").alias("is_malformed"), "record.*"
    )
    return flattened.withColumn("errors", failure_reasons(checks, col("is_malformed")))


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return invalid lines with their file name and rejection reason."""
    return rejected(parsed).select(
        "file_name", "line_text", col("errors").alias("reason")
    )


def get_latest_export_records(parsed: DataFrame) -> DataFrame:
    """Return the latest valid record for each payment, by file name, part and line number."""
    order_cols = [
        name for name in ("file_name", "part", "line_no") if name in parsed.columns
    ]
    valid_records = accepted(parsed).select(*HISTORICAL_TRANSACTION_FIELDS, *order_cols)
    return last_by(valid_records, ["trans_num"], order_cols).select(
        *HISTORICAL_TRANSACTION_FIELDS, "file_name"
    )


def upsert_export_records(history: DataFrame, export_records: DataFrame) -> DataFrame:
    """Insert new payments and update existing ones, keeping the current label if the new one is null.

    `action` and `source_file` record how a row differs from the original history. Records older
    than the row's `source_file` are ignored, so the merge is idempotent.
    """
    changes = export_records.select("trans_num", struct("*").alias("change"))
    should_apply = col("change.file_name") >= coalesce("source_file", lit(""))
    action = (
        when(col("action").isNull(), "inserted")
        .when(should_apply & (col("action") == "kept"), "updated")
        .otherwise(col("action"))
    )

    def merge_column(target_col: str, source_col: str):
        return coalesce(
            when(should_apply, col("change")[source_col]), target_col
        ).alias(target_col)

    return history.join(changes, "trans_num", "full").select(
        "trans_num",
        *[merge_column(name, name) for name in (*TRANSACTION_FIELDS, "is_fraud")],
        action.alias("action"),
        merge_column("source_file", "file_name"),
    )


def _parse_headers(lines: DataFrame, source_col: str) -> DataFrame:
    """Return each file's header line number and the position of each known column."""
    if source_col == "part":
        lines = lines.filter(col("line_no.block_start") == 0)
    headers = lines.groupBy(source_col).agg(
        F.min(struct("line_no", "line_text")).alias("header")
    )
    layout = parse_header(col("header.line_text"), HISTORICAL_TRANSACTION_FIELDS)
    return headers.select(
        source_col, col("header.line_no").alias("header_no"), layout.alias("layout")
    )
