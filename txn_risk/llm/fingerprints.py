"""Document fingerprints as bottom-k sketches (Broder, 1997), using only built-in Spark functions.

A sketch is the ascending array of the k smallest distinct hashes of a text's shingles. It is a uniform
sample that is consistent across texts, so sketches can be compared, or merged into the sketch of a union.
A sketch of fewer than k hashes covers all shingles, so its estimates are exact.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_intersect,
    array_join,
    array_union,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    element_at,
    explode_outer,
    get,
    least,
    lit,
    lower,
    lpad,
    regexp_extract_all,
    row_number,
    size,
    sort_array,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from txn_risk.functions.binding import bind_once
from txn_risk.llm.documents import named, sanitize_text
from txn_risk.llm.shingles import index_sequence, shingle_hash, hash_words

SKETCH_SIZE = 128
SHINGLE_WORDS = 5
SHINGLES_PER_PART = 4096

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
MAX_HASH = 2**63 - 1


def compute_fingerprints(
    docs: DataFrame, k: int = SKETCH_SIZE, width: int = SHINGLE_WORDS
) -> DataFrame:
    """Return each row's `doc_id`, `sketch` and estimated number of `distinct_shingles`.

    There is one output row per input row, regardless of its ID. Null text produces an empty sketch.
    """
    sketches = docs.select("doc_id", sketch(sanitize_text(), k, width).alias("sketch"))
    return sketches.withColumn(
        "distinct_shingles", estimate_distinct_count(col("sketch"), k)
    )


def sketch(text: Column, k: int = SKETCH_SIZE, width: int = SHINGLE_WORDS) -> Column:
    """Compute the sketch of all `width`-word shingles. A shorter text is one shingle; one without words has none.

    Words are split on ASCII whitespace and not normalized. A long text is sketched in chunks, so
    only one chunk's hashes are sorted at a time.
    """

    def build_sketch(hashes: Column) -> Column:
        num_shingles = size(hashes) - (width - 1)

        def merge_chunk(acc: Column, chunk_start: Column) -> Column:
            starts = index_sequence(
                least(num_shingles - chunk_start + 1, lit(SHINGLES_PER_PART)),
                chunk_start,
            )
            return merge_sketches(
                acc,
                transform(starts, lambda start: shingle_hash(hashes, start, width)),
                k,
            )

        merged = aggregate(
            index_sequence(num_shingles, step=SHINGLES_PER_PART),
            array().cast("array<long>"),
            merge_chunk,
        )
        return when(
            size(hashes).between(1, width - 1), array(xxhash64(hashes))
        ).otherwise(merged)

    return bind_once(
        hash_words(regexp_extract_all(text, lit(WORD_PATTERN), 0)), build_sketch
    )


def merge_sketches(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Merge two sketches into the sketch of the union of their shingle sets."""
    return F.slice(sort_array(array_union(left, right)), 1, k)


def merge_groups(
    sketches: DataFrame, keys: Sequence[str], k: int = SKETCH_SIZE
) -> DataFrame:
    """Return one merged `sketch` per group of `keys`, such as a source or a multi-part work.

    Spark also applies the rank limit before the shuffle, so each task shuffles at most k hashes per group. Null
    keys form their own group, and a group of null or empty sketches produces an empty sketch.
    """
    group = struct(*map(named, keys)).alias("group")
    hashes = sketches.select(group, explode_outer("sketch").alias("hash")).distinct()
    rank = row_number().over(
        Window.partitionBy("group").orderBy(asc_nulls_last("hash"))
    )
    bottom_k = hashes.withColumn("rank", rank).filter(col("rank") <= k)
    return (
        bottom_k.groupBy("group")
        .agg(sort_array(collect_list("hash")).alias("sketch"))
        .select("group.*", "sketch")
    )


def estimate_jaccard(left: Column, right: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the Jaccard similarity from two sketches. Returns 1 if both are empty."""

    def compute_jaccard(threshold: Column) -> Column:
        intersection_size = size(array_intersect(left, right))
        return bind_once(
            intersection_size,
            lambda n: try_divide(
                n, _count_up_to(left, threshold) + _count_up_to(right, threshold) - n
            ),
        )

    return coalesce(
        bind_once(_common_hash_threshold(left, right, k), compute_jaccard), lit(1.0)
    )


def containment(query: Column, target: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the fraction of `query`'s shingles contained in `target`. Returns 1 if `query` is empty.

    Returns null if `target` is so much larger that no hash of `query` falls within the range its sketch covers.
    """
    sample_size = bind_once(
        _common_hash_threshold(query, target, k),
        lambda threshold: _count_up_to(query, threshold),
    )
    return when(size(query) == 0, 1.0).otherwise(
        try_divide(size(array_intersect(query, target)), sample_size)
    )


def estimate_distinct_count(sketch_col: Column, k: int = SKETCH_SIZE) -> Column:
    """Estimate the number of distinct shingles, with a relative error of about 1 / sqrt(k)."""
    hash_space_fraction = element_at(sketch_col, k) / 2.0**64 + 0.5
    return when(size(sketch_col) < k, size(sketch_col).cast("double")).otherwise(
        try_divide(lit(k - 1), hash_space_fraction)
    )


def to_hex(sketch_col: Column) -> Column:
    """Encode the sketch as 16 hexadecimal digits per hash."""
    return lower(
        array_join(transform(sketch_col, lambda value: lpad(F.hex(value), 16, "0")), "")
    )


def _common_hash_threshold(left: Column, right: Column, k: int) -> Column:
    """Return the hash value up to which both sketches contain all of their texts' shingles."""
    return least(get(left, k - 1), get(right, k - 1), lit(MAX_HASH))


def _count_up_to(sketch_col: Column, threshold: Column) -> Column:
    return size(F.filter(sketch_col, lambda value: value <= threshold))
