"""Cost-sensitive evaluation. F1 weights all frauds equally, but a large one costs more to miss."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, struct

from txn_risk.functions.metrics import sum_where
from txn_risk.functions.times import truncate_to_day
from txn_risk.operators.calibration import apply_calibration
from txn_risk.operators.ordering import running_sums
from txn_risk.schemas import DECISION, LABEL, SCORE


def min_cost_thresholds(predictions: DataFrame, review_cost: float) -> DataFrame:
    """Return the threshold that minimises cost for each model, preferring the higher one on ties.

    Each flagged payment costs `review_cost`, and each fraud that is not flagged costs its `amt`.
    `unflagged_cost` is the baseline cost of flagging nothing.
    """
    totals_by_score = predictions.groupBy("model_name", SCORE).agg(
        count("*").alias("rows"), sum_where(col(LABEL) == 1, "amt").alias("stolen")
    )
    missed_fraud_amount = col("total_stolen") - col("running_stolen")
    candidate = struct(
        (col("running_rows") * review_cost + missed_fraud_amount).alias("cost"),
        col("running_rows").alias("reviewed"),
        col(SCORE).alias("threshold"),
    )
    return (
        running_sums(totals_by_score, ["model_name"], [desc(SCORE)], ["rows", "stolen"])
        .groupBy("model_name")
        .agg(
            F.min(candidate).alias("best"),
            F.max("total_stolen").alias("unflagged_cost"),
        )
        .select(
            "model_name",
            "best.threshold",
            "best.reviewed",
            "best.cost",
            "unflagged_cost",
        )
    )


def expected_losses(predictions: DataFrame, calibration_steps: DataFrame) -> DataFrame:
    """Return the expected fraud count and loss among unflagged payments, per model and day.

    Uses calibrated probabilities instead of labels, so estimates are available weeks before fraud reports arrive.
    """
    unflagged = predictions.filter(~col(DECISION)).select(
        "model_name", "scored_at", SCORE, "amt"
    )
    return (
        apply_calibration(unflagged, calibration_steps)
        .groupBy("model_name", truncate_to_day("scored_at").alias("day"))
        .agg(
            count("*").alias("passed"),
            F.sum("probability").alias("expected_frauds"),
            F.sum(col("probability") * col("amt")).alias("expected_loss"),
        )
    )
