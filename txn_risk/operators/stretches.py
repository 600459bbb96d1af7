"""Reduce score cardinality by merging consecutive non-fraud scores.

AUC metrics depend only on how each fraud score ranks against the other scores, so all rows between two
adjacent fraud scores can share one score. Fraud is rare, which leaves few distinct scores to aggregate and sort.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    desc,
    get,
    lag,
    size,
    sort_array,
    when,
)

from txn_risk.operators.ordering import with_rank_in_array
from txn_risk.operators.rows import with_column_evaluated_once
from txn_risk.schemas import LABEL, SCORE
from txn_risk.session import materialize, get_shuffle_partitions

BANDS_PER_PARTITION = 16


def with_merged_scores(scored: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Replace each run of non-fraud scores in a group with the run's maximum. Labels must be 0 or 1.

    Runs are computed per score band, so no task sorts a whole group. Rows on a band boundary keep their
    score and are not shuffled. All columns are materialised, so select the required ones first.
    """
    banded = _with_band(materialize(scored))
    # Sort fraud first among equal scores, so that tied rows have it in their window frame.
    band_window = Window.partitionBy(*keys, "band").orderBy(desc(SCORE), desc(LABEL))
    cumulative_window = band_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    last_fraud_score = F.min(when(col(LABEL) == 1, col(SCORE))).over(cumulative_window)
    keeps_score = col("at_fraud") | lag("at_fraud", default=True).over(band_window)
    merged = (
        banded.filter(col("band").isNotNull())
        .withColumn("at_fraud", last_fraud_score.eqNullSafe(col(SCORE)))
        .withColumn("kept_score", when(keeps_score, col(SCORE)))
        .withColumn(SCORE, F.min("kept_score").over(cumulative_window))
    )
    boundary_rows = banded.filter(col("band").isNull())
    return merged.select(*scored.columns).unionByName(
        boundary_rows.select(*scored.columns)
    )


def _with_band(scored: DataFrame) -> DataFrame:
    """Add `band`, the index of a score range with few rows; null for boundary or missing scores.

    Boundaries are sampled from the scores, as in range partitioning, so a very frequent score becomes a
    boundary. They only affect how work is distributed: the resulting metrics are the same for any boundaries.
    """
    num_bands = BANDS_PER_PARTITION * get_shuffle_partitions(scored.sparkSession)
    sampled = scored.sample(fraction=num_bands / max(num_bands, scored.count()), seed=0)
    boundaries = materialize(sampled.agg(sort_array(collect_set(SCORE)).alias("edges")))
    num_boundaries = boundaries.select(size("edges")).first()[0]
    ranked = with_rank_in_array(
        scored.withColumn("edges", boundaries.scalar()),
        "edges",
        SCORE,
        num_boundaries,
        "edges_reached",
    )
    is_boundary = get("edges", col("edges_reached") - 1).eqNullSafe(col(SCORE))
    return with_column_evaluated_once(
        ranked, "band", when(~is_boundary, col("edges_reached"))
    ).select(*scored.columns, "band")
