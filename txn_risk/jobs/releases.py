"""Jobs that register models and promote them to production."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from txn_risk.functions.times import utc_now
from txn_risk.models.learners import FitResult, Learner, TrainingSet
from txn_risk.models.stored import CANDIDATE, PRODUCTION, FraudModel
from txn_risk.operators.model_analysis import is_improvement, compute_model_metrics
from txn_risk.operators.transactions import examples
from txn_risk.session import create_small_dataframe
from txn_risk.sources.registry import Registry
from txn_risk.sources.tables import AppendTable

CONVERSION_TOLERANCE = 1e-6

PROMOTION_AUDIT_SCHEMA = (
    "model_version bigint, model_name string, alias_before string, alias_after string, "
    "average_precision double, f1 double, promoted boolean"
)


def train_and_register(
    train: DataFrame,
    learner: Learner,
    registry: Registry,
    output: str,
    name: str | None = None,
) -> FraudModel:
    """Fit a model, register it as the new candidate, and save the registry to `output`."""
    training_set = TrainingSet.from_history(train)
    fit = learner.fit(training_set)
    check_conversion(fit, training_set.rows)
    updated_registry, model = registry.register(
        replace(fit.model, name=name or learner.name, alias=CANDIDATE)
    )
    updated_registry.save(output)
    return model


def check_conversion(fit: FitResult, df: DataFrame) -> None:
    """Raise unless the stored model's scores match the fitted model's within `CONVERSION_TOLERANCE`."""
    if fit.with_fitted_score is None:
        return
    scored = fit.with_fitted_score(df).withColumn("stored_score", fit.model.score())
    max_abs_diff = scored.agg(
        F.max(F.abs(col("fitted_score") - col("stored_score")))
    ).first()[0]
    if not max_abs_diff <= CONVERSION_TOLERANCE:
        raise RuntimeError(
            f"the stored model's scores are up to {max_abs_diff} from the fitted model's"
        )


def promote_if_better(test: DataFrame, registry: Registry, output: str) -> DataFrame:
    """Promote the candidate if it outperforms the production model on the held-out payments.

    The resulting registry is saved to `output/registry` in one write, so both aliases change atomically.
    The decision is logged to `output/audit`, and one that is already logged is not applied again.
    Returns every model with its alias before and after.
    """
    spark = test.sparkSession
    models_by_alias = {
        m.alias: m
        for m in registry.load_all(col("model_alias").isin(CANDIDATE, PRODUCTION))
    }
    metrics = (
        dict(
            zip(
                models_by_alias,
                compute_model_metrics(examples(test), list(models_by_alias.values())),
            )
        )
        if len(models_by_alias) == 2
        else {}
    )
    promoted = bool(metrics) and is_improvement(metrics[CANDIDATE], metrics[PRODUCTION])
    alias_changes = {CANDIDATE: PRODUCTION, PRODUCTION: None} if promoted else {}
    records = [
        {
            "model_version": version,
            "model_name": name,
            "alias_before": alias,
            "alias_after": alias_changes.get(alias, alias),
            "promoted": promoted,
            **metrics.get(alias, {}),
        }
        for version, name, alias in registry.rows.select(
            "model_version", "model_name", "model_alias"
        ).collect()
    ]
    decision = create_small_dataframe(spark, records, PROMOTION_AUDIT_SCHEMA)
    if metrics:
        candidate_version = models_by_alias[CANDIDATE].version
        production_version = models_by_alias[PRODUCTION].version
        audit_key = f"{candidate_version}-{'replaces' if promoted else 'yields-to'}-{production_version}"
        audit_table = AppendTable(spark, f"{output}/audit")
        if not audit_table.has(audit_key):
            updated_registry = (
                registry.with_alias(PRODUCTION, candidate_version)
                if promoted
                else registry
            )
            updated_registry.save(f"{output}/registry")
            audit_table.append(decision.withColumn("decided_at", utc_now()), audit_key)
    return decision
