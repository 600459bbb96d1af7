"""Incrementally ingest CSV exports from a landing directory."""

from pyspark.sql import DataFrame, SparkSession

from txn_risk.operators.exports import parse_exports, rejected_lines
from txn_risk.operators.messages import accepted
from txn_risk.schemas import HISTORICAL_TRANSACTION_FIELDS
from txn_risk.session import cached
from txn_risk.sources.csv_files import stream_lines, with_line_order
from txn_risk.sources.tables import AppendTable
from txn_risk.streaming.runner import StreamOptions, run_stream

LOADED_FIELDS = {"file_name": "string", **HISTORICAL_TRANSACTION_FIELDS}


def load_exports(
    spark: SparkSession, input_dir: str, output_dir: str, options: StreamOptions
) -> None:
    """Append the valid lines of every new file to `output/transactions`.

    Every other line that is not blank goes to `output/quarantine` with its file and the reason.
    The checkpoint remembers the files, so running again loads none of them twice.
    """
    transactions = AppendTable(spark, f"{output_dir}/transactions")
    quarantine = AppendTable(spark, f"{output_dir}/quarantine")

    def process_batch(lines: DataFrame, load_name: str) -> None:
        with cached(parse_exports(with_line_order(lines))) as parsed:
            transactions.append(accepted(parsed).select(*LOADED_FIELDS), load_name)
            quarantine.append(rejected_lines(parsed), load_name)

    run_stream(
        stream_lines(spark, input_dir, options.batch_size), options, process_batch
    )
