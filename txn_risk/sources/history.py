"""Read labelled transactions from a Parquet table or CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from txn_risk.operators.exports import (
    get_latest_export_records,
    parse_exports,
    rejected_lines,
)
from txn_risk.operators.transactions import filter_dataset
from txn_risk.schemas import HISTORICAL_TRANSACTION_FIELDS
from txn_risk.session import cached, materialize
from txn_risk.sources.csv_files import read_lines
from txn_risk.sources.files import Folder
from txn_risk.sources.tables import VersionedTable, resolve_current_path


def read_history(
    spark: SparkSession,
    path: str,
    dataset: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """Read the id, ten fields and label of each transaction from Parquet or CSV at `path`.

    A Parquet table with a `dataset` column is filtered to `dataset`; any other input is assumed to
    contain only that dataset. CSV columns are matched by name against each file's header. CSV input is
    deduplicated to the last line per transaction, and rejected lines are written to `quarantine`, if set.
    """
    path = resolve_current_path(spark, path)
    if not (Folder(spark, path).first_data_file() or "").endswith(".parquet"):
        with cached(parse_exports(read_lines(spark, path))) as parsed:
            if quarantine:
                VersionedTable(spark, quarantine).replace(rejected_lines(parsed))
            return materialize(
                get_latest_export_records(parsed).select(*HISTORICAL_TRANSACTION_FIELDS)
            )
    df = spark.read.parquet(path)
    if dataset and "dataset" in df.columns:
        df = filter_dataset(df, dataset)
    return df.select(
        *[
            col(name).try_cast(dtype)
            for name, dtype in HISTORICAL_TRANSACTION_FIELDS.items()
        ]
    )
