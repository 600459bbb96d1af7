"""The model registry: a table with one row per model version, each with an optional alias."""

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import assert_true, col, lit, nullif, size, when

from txn_risk.models.preprocessing import MAX_MODEL_PARTS
from txn_risk.models.stored import FraudModel
from txn_risk.schemas import MODEL_REGISTRY_SCHEMA
from txn_risk.session import create_small_dataframe
from txn_risk.sources.inputs import read_table
from txn_risk.sources.tables import VersionedTable


@dataclass(frozen=True)
class Registry:
    """An immutable model registry. Updates return a new registry, which `save` writes as a full snapshot."""

    rows: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "Registry":
        """Read a registry from a Parquet table or a directory written by `save`."""
        return cls(read_table(spark, path, "model_registry"))

    @classmethod
    def of(cls, spark: SparkSession, *models: FraudModel) -> "Registry":
        return cls(
            create_small_dataframe(
                spark, [model.to_record() for model in models], MODEL_REGISTRY_SCHEMA
            )
        )

    def save(self, path: str) -> "Registry":
        """Write this registry as the next table version at `path` and return a registry backed by that version."""
        return Registry(VersionedTable(self.rows.sparkSession, path).replace(self.rows))

    def load(self, alias: str) -> FraudModel:
        """Load a model by alias."""
        return self._load_one(col("model_alias") == alias, f"alias {alias!r}")

    def load_version(self, version: int) -> FraudModel:
        """Load a model by version, even if it no longer has an alias."""
        return self._load_one(col("model_version") == version, f"version {version}")

    def load_all(self, condition: Column | None = None) -> list[FraudModel]:
        """Load all models in ascending version order, optionally filtered by `condition`."""
        df = self.rows if condition is None else self.rows.filter(condition)
        within_limit = size("terms") + size("nodes") <= MAX_MODEL_PARTS
        validated = df.withColumn(
            "fits",
            assert_true(
                within_limit, f"a model has over {MAX_MODEL_PARTS} terms and nodes"
            ),
        )
        return sorted(
            map(FraudModel.from_record, validated.collect()),
            key=lambda model: model.version,
        )

    def last_version(self) -> int:
        return self.rows.agg(F.max("model_version")).first()[0] or 0

    def register(self, model: FraudModel) -> tuple["Registry", FraudModel]:
        """Register a model as the next version and point its alias at that version."""
        version = self.last_version() + 1
        model = replace(model, version=version)
        updated = Registry(
            self.rows.unionByName(Registry.of(self.rows.sparkSession, model).rows)
        )
        return updated.with_alias(model.alias, version), model

    def with_alias(self, alias: str, version: int) -> "Registry":
        """Reassign `alias` to `version`. The previously aliased model can still be loaded by version."""
        current_alias = col("model_alias")
        new_alias = when(col("model_version") == version, alias).otherwise(
            nullif(current_alias, lit(alias))
        )
        return Registry(self.rows.withColumn("model_alias", new_alias))

    def _load_one(self, condition: Column, description: str) -> FraudModel:
        models = self.load_all(condition)
        if len(models) != 1:
            raise LookupError(
                f"expected one model with {description}, found {len(models)}"
            )
        return models[0]
