"""Feature attribution for flagged payments, using exact Shapley values relative to a baseline payment."""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_get,
    col,
    explode,
    lit,
    min_by,
    sequence,
    struct,
    when,
)

from txn_risk.functions.metrics import meets_threshold
from txn_risk.models.stored import FraudModel
from txn_risk.operators.ordering import running_sums
from txn_risk.schemas import (
    FEATURE_FIELDS,
    FEATURES,
    NUMERIC_FEATURES,
    SCORE,
    TEXT_FEATURES,
    to_ddl,
)
from txn_risk.session import (
    run_concurrently,
    materialize,
    get_shuffle_partitions,
    create_small_dataframe,
)

CONTRIBUTION_TOLERANCE = 1e-9


def compute_baseline_payment(payments: DataFrame) -> dict:
    """Return the lower median of each numeric feature and the mode of each text feature (lowest on ties)."""

    def count_values(names: tuple[str, ...]) -> DataFrame:
        return (
            payments.unpivot([], list(names), "feature", "value")
            .groupBy("feature", "value")
            .count()
        )

    def collect_medians() -> list:
        ranked = running_sums(
            count_values(NUMERIC_FEATURES), ["feature"], ["value"], ["count"]
        )
        return (
            ranked.filter("2 * running_count >= total_count")
            .groupBy("feature")
            .agg(F.min("value"))
            .collect()
        )

    modes = (
        count_values(TEXT_FEATURES)
        .groupBy("feature")
        .agg(min_by("value", struct(-col("count"), "value")))
    )
    baseline = dict(
        row
        for rows in run_concurrently(
            payments.sparkSession, collect_medians, modes.collect
        )
        for row in rows
    )
    if not baseline:
        raise ValueError("there are no payments to take the typical one from")
    return {
        name: int(baseline[name]) if dtype == "int" else baseline[name]
        for name, dtype in FEATURE_FIELDS.items()
    }


def alert_reasons(
    payments: DataFrame, model: FraudModel, baseline: Mapping
) -> DataFrame:
    """Compute each feature's `contribution` to a flagged payment's margin, relative to `base_margin`.

    Eight features give only 256 coalitions, so all are scored, using baseline values for absent features.
    Coalitions are generated and aggregated in the same task, without a shuffle. `trans_num` must be unique.
    """
    spark = payments.sparkSession
    (base_margin,) = (
        create_small_dataframe(spark, [baseline], to_ddl(FEATURE_FIELDS))
        .select(model.margin())
        .first()
    )
    scored = materialize(
        payments.select(
            "trans_num", struct(*FEATURES).alias("own"), model.score().alias(SCORE)
        )
    )
    flagged = scored.filter(meets_threshold(model.threshold)).repartition(
        get_shuffle_partitions(spark), "trans_num"
    )

    def is_in_coalition(name: str) -> Column:
        return bit_get("switched", lit(FEATURES.index(name))) == 1

    coalitions = flagged.withColumn(
        "switched", explode(sequence(lit(0), lit(2 ** len(FEATURES) - 1)))
    )
    coalitions = coalitions.withColumns(
        {
            name: when(is_in_coalition(name), col("own")[name]).otherwise(
                lit(baseline[name])
            )
            for name in FEATURES
        }
    )

    # The fraction of permutations in which exactly a given set of k other features precedes a feature.
    shapley_weights = lit(
        [
            1 / (len(FEATURES) * math.comb(len(FEATURES) - 1, k))
            for k in range(len(FEATURES))
        ]
    )

    def compute_contribution(name: str) -> Column:
        size = bit_count("switched")
        weight = when(is_in_coalition(name), shapley_weights[size - 1]).otherwise(
            -shapley_weights[size]
        )
        can_contribute = (col("own")[name] != lit(baseline[name])) & (
            name in model.features_read
        )
        total = F.sum(when(can_contribute, weight * col("margin")))
        return (
            when(F.abs(total) >= CONTRIBUTION_TOLERANCE, total)
            .otherwise(0.0)
            .alias(name)
        )

    totals = (
        coalitions.withColumn("margin", model.margin())
        .groupBy("trans_num", SCORE)
        .agg(*map(compute_contribution, FEATURES))
    )
    unpivoted = totals.unpivot(
        ["trans_num", SCORE], list(FEATURES), "feature", "contribution"
    )
    return unpivoted.select(
        "trans_num",
        "feature",
        "contribution",
        lit(base_margin).alias("base_margin"),
        SCORE,
    )
