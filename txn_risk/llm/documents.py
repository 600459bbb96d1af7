"""Helpers shared by all corpus operators for reading a table of documents.

A document has an integer `doc_id` and a `text`. Operators select the columns they need before
adding their own, so extra input columns never cause name collisions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    create_map,
    lit,
    make_valid_utf8,
    max_by,
    octet_length,
    shiftrightunsigned,
    struct,
    to_json,
    when,
    xxhash64,
)

from txn_risk.session import materialize, create_small_dataframe

MAX_STRATA = 10_000


def sanitize_text(column: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings and invalid bytes with U+FFFD."""
    return make_valid_utf8(coalesce(col(column).cast("string"), lit("")))


def named(name: str) -> Column:
    """Return a quoted column reference, so that the name may contain dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def texts(docs: DataFrame) -> DataFrame:
    """Select `doc_id` and a sanitized, non-null `text`."""
    return docs.select(col("doc_id").cast("long"), sanitize_text().alias("text"))


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Return one row per `doc_id`, for operators that use it as a key.

    Rows with a null ID are dropped. Among duplicates, the row whose text sorts last is kept. Uniqueness is
    checked on the IDs alone first, so full rows are not shuffled if the IDs are already unique.
    """
    docs = docs.filter(col("doc_id").isNotNull())
    if not docs.groupBy("doc_id").count().filter("count > 1").count():
        return docs
    tiebreak_columns = [
        name
        for name, dtype in docs.dtypes
        if name not in ("doc_id", "text") and dtype != "void"
    ]
    sort_key = struct(
        sanitize_text(), to_json(struct("doc_id", *map(named, tiebreak_columns)))
    )
    return (
        docs.groupBy("doc_id")
        .agg(max_by(struct("*"), sort_key).alias("row"))
        .select("row.*")
    )


def in_fold(num_folds: int, fold: int) -> Column:
    """Return whether the CRC-32 of the ID string modulo `num_folds` equals `fold`. False for a null ID."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def bounded_sample(
    df: DataFrame, max_rows: int, max_bytes: int, stratify_by: str | None = None
) -> DataFrame:
    """Deterministically sample up to `max_rows` distinct, untruncated rows with at most `max_bytes` of `text` in total.

    The added `ticket` column is a pseudorandom sort key. Rows that exceed the remaining budget are skipped, and
    sampling continues until none fits. With `stratify_by`, each stratum is sampled about equally often and has
    its own byte budget, so that rare classes are represented. Unused budget is reallocated to the other strata.
    """
    sample_key = shiftrightunsigned(xxhash64(*map(named, df.columns)), 11) / 2.0**53
    size, strata = octet_length("text"), []
    if stratify_by:
        strata = (
            df.groupBy(stratify_by)
            .agg(F.count("*"), F.min(when(size > 0, size)))
            .limit(MAX_STRATA + 1)
            .collect()
        )
        if len(strata) > MAX_STRATA:
            raise ValueError(
                f"{stratify_by} has over {MAX_STRATA} values; is it really a class label?"
            )
        if strata:
            sample_key *= _map_lookup(
                col(stratify_by), {value: count for value, count, _ in strata}
            )
    df = df.withColumn("ticket", sample_key).filter(size <= max_bytes)
    stratum = col(stratify_by) if stratify_by else lit(0)
    candidates = materialize(
        df.select("ticket", size.alias("size"), stratum.alias("pool")).distinct()
    )

    def join_sampled_keys(
        sampled_keys: dict[float, int], left_df: DataFrame, how: str
    ) -> DataFrame:
        keys_df = create_small_dataframe(
            df.sparkSession, [{"ticket": key} for key in sampled_keys], "ticket double"
        )
        return left_df.join(
            broadcast(keys_df), left_df["ticket"] == keys_df["ticket"], how
        )

    sampled = {}
    if strata:
        sampled = _sample_within_budget(
            candidates,
            max_rows,
            _allocate_byte_budgets(
                {value: min_size or 0 for value, _, min_size in strata}, max_bytes
            ),
        )
        candidates = join_sampled_keys(sampled, candidates, "left_anti").withColumn(
            "pool", lit(0)
        )
    sampled |= _sample_within_budget(
        candidates, max_rows - len(sampled), {0: max_bytes - sum(sampled.values())}
    )
    return join_sampled_keys(sampled, df, "left_semi").distinct()


def _allocate_byte_budgets(min_sizes: dict, max_bytes: int) -> dict:
    """Reserve bytes for each stratum's shortest text while the budget allows, then split the remainder equally."""
    reserved = {}
    for size, stratum in sorted((size, stratum) for stratum, size in min_sizes.items()):
        reserved[stratum] = size if size <= max_bytes else 0
        max_bytes -= reserved[stratum]
    return {
        stratum: size + max_bytes // len(reserved) for stratum, size in reserved.items()
    }


def _sample_within_budget(
    candidates: DataFrame, max_rows: int, budgets: dict
) -> dict[float, int]:
    """Map `ticket` to `size` for the first `max_rows` candidates that fit the remaining budget of their `pool`."""
    sampled = {}
    budgets = dict(budgets)
    last_key = -1.0
    while len(sampled) < max_rows:
        eligible = candidates.filter(
            (col("ticket") > last_key)
            & (col("size") <= _map_lookup(col("pool"), budgets))
        )
        batch = eligible.orderBy("ticket").take(max_rows)
        for sample_key, size, stratum in batch:
            if size <= budgets[stratum] and len(sampled) < max_rows:
                sampled[sample_key] = size
                budgets[stratum] -= size
        if len(batch) < max_rows:
            break
        last_key = batch[-1].ticket
    return sampled


def _map_lookup(key: Column, mapping: dict) -> Column:
    return create_map(*[lit(x) for pair in mapping.items() for x in pair])[key]
