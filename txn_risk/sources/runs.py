"""Track training and evaluation runs."""

import uuid
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, create_map, lit

from txn_risk.functions.metrics import OUTCOMES
from txn_risk.functions.times import utc_now
from txn_risk.operators.evaluation import METRICS
from txn_risk.schemas import to_ddl
from txn_risk.session import create_small_dataframe
from txn_risk.sources.tables import AppendTable, VersionedTable

METRICS_SCHEMA = to_ddl(
    {name: "bigint" if name in OUTCOMES else "double" for name in METRICS}
)


class RunTable:
    """An append-only table with one row per run, containing its name, parameters and nine metrics."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.table = AppendTable(spark, path)

    def record(self, runs: Iterable[tuple[str, Mapping, Mapping]]) -> DataFrame:
        """Append runs given as (name, parameters, metrics) tuples."""
        records = [
            {
                "run_name": name,
                "parameters": _stringify_parameters(parameters),
                **metrics,
            }
            for name, parameters, metrics in runs
        ]
        schema = f"run_name string, parameters map<string, string>, {METRICS_SCHEMA}"
        return self._append(create_small_dataframe(self.spark, records, schema))

    def record_figures(
        self, metrics_df: DataFrame, name: Column, parameters: Mapping
    ) -> DataFrame:
        """Append each row of `metrics_df` as a run and return the stored rows."""
        entries = [
            lit(text)
            for entry in _stringify_parameters(parameters).items()
            for text in entry
        ]
        parameters_col = (
            create_map(*entries).cast("map<string, string>").alias("parameters")
        )
        return self._append(
            metrics_df.select(name.alias("run_name"), parameters_col, *METRICS)
        )

    def read(self) -> DataFrame:
        return self.table.read()

    def _append(self, runs: DataFrame) -> DataFrame:
        run_id = uuid.uuid4().hex
        df = runs.select(
            lit(run_id).alias("run_id"), utc_now().alias("recorded_at"), "*"
        )
        return self.spark.read.schema(df.schema).parquet(self.table.append(df, run_id))


def write_report(
    spark: SparkSession, path: str, threshold: float, metrics: Mapping
) -> None:
    """Write an evaluation report as JSON, with the confusion matrix as [[tn, fp], [fn, tp]]."""
    report = create_small_dataframe(spark, [metrics], METRICS_SCHEMA).select(
        lit(float(threshold)).alias("decision_threshold"),
        *[name for name in METRICS if name not in OUTCOMES],
        array(array("tn", "fp"), array("fn", "tp")).alias("confusion_matrix"),
    )
    VersionedTable(spark, path, "json").replace(report)


def _stringify_parameters(parameters: Mapping) -> dict[str, str]:
    return {name: str(value) for name, value in parameters.items()}
