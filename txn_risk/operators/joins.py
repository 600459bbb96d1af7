"""Salted and broadcast joins for data with skewed join keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
    when,
    xxhash64,
)

from txn_risk.session import materialize, get_shuffle_partitions

MAX_BROADCAST_BYTES = 32 * 2**20
HOT_KEY_SHARE = 0.01


def salted_join(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join `facts` to a `lookup` with few rows per key, salting hot keys to reduce skew.

    A single pass finds at most 100 candidates, including every key above `HOT_KEY_SHARE` of the facts.
    Fact rows for these keys are salted across the shuffle partitions by a hash of `spread_by`, and only
    their lookup rows are replicated. Unlike a random salt, a hash is deterministic across task retries.
    `how` must be inner, left, left_semi or left_anti.
    """
    key_hash = xxhash64(*keys)
    hot_key_hashes = (
        facts.select(key_hash.alias("key"))
        .stat.freqItems(["key"], HOT_KEY_SHARE)
        .first()[0]
    )
    num_salts = when(
        key_hash.isin(hot_key_hashes), get_shuffle_partitions(facts.sparkSession)
    ).otherwise(1)
    salted_facts = facts.withColumn("salt", pmod(F.hash(*spread_by), num_salts))
    salted_lookup = lookup.withColumn("salt", explode(sequence(lit(0), num_salts - 1)))
    return salted_facts.join(salted_lookup, [*keys, "salt"], how).drop("salt")


def join_lookup(
    facts: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Join `facts` to a lookup table that is usually small.

    Broadcasts the lookup if its estimated size is within `max_broadcast_bytes`, which avoids
    shuffling `facts`. Otherwise falls back to `salted_join`.
    """
    lookup = materialize(lookup)
    estimated_bytes = (
        lookup.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    if estimated_bytes <= max_broadcast_bytes:
        return facts.join(broadcast(lookup), list(keys), how)
    return salted_join(facts, lookup, keys, spread_by, how)
